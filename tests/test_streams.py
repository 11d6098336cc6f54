"""Streaming tests for restarts, late data and failures. Each `drain` is a separate query run."""

import json
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, now

from tests.support.building import (
    at,
    bar,
    get_data_file_mtimes,
    append_data_file,
    create_df,
    tick_message,
    trade_message,
)
from tests.support.comparing import (
    assert_same_table,
    collect_records,
    run_named_sql,
    collect_tuples,
)
from tickloom import schemas
from tickloom.operators.ticks import parse_valid_ticks
from tickloom.operators.trades import parse_valid_trades
from tickloom.sources import topics
from tickloom.sources.dataset import Dataset
from tickloom.sources.landing import read_pairs
from tickloom.streaming import alerts, lane, live_prices, windows
from tickloom.streaming.archive import TradeArchive
from tickloom.streaming.runner import drain, start_stream
from tickloom.streaming.settlement import SettlingArchive
from tickloom.streaming.sinks import StreamTable


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends messages to a source table and drains a query over it."""

    def append_and_drain(table, messages, make_writer):
        if messages:
            append_data_file(tmp_path / "inbox", table, messages)
        stream = Dataset(spark, str(tmp_path / "inbox")).stream(table)
        return drain(make_writer(stream), str(tmp_path / "progress"))

    return append_and_drain


def fail_once_after(monkeypatch, target, method):
    """Make the next write succeed and then raise, simulating a crash before checkpointing."""
    original = getattr(target, method)

    def write_then_fail(*args):
        original(*args)
        monkeypatch.undo()
        raise OSError("lost the connection")

    monkeypatch.setattr(target, method, write_then_fail)


def test_window_state_survives_restarts_and_late_ticks_are_dropped(run, warehouse):
    def run_batch(*ticks):
        messages = [tick_message(*tick) for tick in ticks]
        return run(
            "tick_messages",
            messages,
            lambda stream: lane.build_bar_writer(stream, lake),
        )

    lake = warehouse.bar_lake
    run_batch(
        (1, "10:00:20", 100),
        (2, "10:00:05", 102),
        (3, "10:00:59.999", 98),
        (4, "10:01:00", 104),
    )
    assert run_batch((5, "10:00:30", 104)).late_groups == 0
    assert lake.read().isEmpty()

    run_batch((6, "10:01:10", 106))
    initial_mtimes = get_data_file_mtimes(lake.path)
    late_report = run_batch((7, "10:00:40", 999))
    assert (late_report.input_rows, late_report.late_groups) == (1, 1)
    run_batch((8, "10:02:10", 110))

    assert collect_tuples(
        lake.read(), "window_end", "record_count", "open_price", "close_price"
    ) == [
        (at("10:01"), 4, 100, 104),
        (at("10:02"), 2, 104, 106),
    ]
    mtimes = get_data_file_mtimes(lake.path)
    assert initial_mtimes and initial_mtimes.items() <= mtimes.items()
    assert run_batch().input_rows == 0
    assert get_data_file_mtimes(lake.path) == mtimes


def test_max_lead_rejects_future_ticks_without_advancing_watermark(
    spark, run, warehouse, tmp_path
):
    lake = warehouse.bar_lake
    max_lead = timedelta(seconds=10)

    def run_batch(*messages):
        report = run(
            "tick_messages",
            messages,
            lambda s: lane.build_bar_writer(s, lake, max_lead=max_lead),
        )
        stream = Dataset(spark, str(tmp_path / "inbox")).stream("tick_messages")
        drain(
            lane.build_future_tick_writer(stream, warehouse.rejected_ticks, max_lead),
            warehouse.progress,
        )
        return report.set_aside, report.late_groups

    metadata = {"received_at": at("10:00:20"), "message_key": "key"}
    far_future, just_over_limit = (
        tick_message(seq, timestamp, 9) | metadata
        for seq, timestamp in [(2, "2036-04-15T10:00"), (3, "10:00:30.001")]
    )
    assert run_batch(
        tick_message(1, "10:00:30", 1) | metadata, far_future, just_over_limit
    ) == (2, 0)
    assert run_batch(
        tick_message(4, "10:00:40", 2), tick_message(5, "10:01:10", 3)
    ) == (0, 0)
    assert run_batch(tick_message(6, "10:00:50", 4)) == (0, 1)
    assert collect_tuples(lake.read(), "window_end", "record_count", "price_usd") == [
        (at("10:01"), 2, 2)
    ]
    reason = {"reason": "dated_after_arrival"}
    assert collect_records(warehouse.rejected_ticks.read(), "seq") == [
        far_future | reason,
        just_over_limit | reason,
    ]


def test_pre_epoch_windows_close_and_unsupported_durations_raise(run, warehouse):
    lake = warehouse.bar_lake
    timestamps = ["0001-01-01T00:00:10", "1969-12-31T23:50:10", "1969-12-31T23:55:00"]
    ticks = [
        tick_message(seq, timestamp, 1) for seq, timestamp in enumerate(timestamps)
    ]
    run("tick_messages", ticks, lambda stream: lane.build_bar_writer(stream, lake))
    assert collect_tuples(lake.read(), "window_start") == [
        (at(timestamp[:16]),) for timestamp in timestamps[:2]
    ]
    with pytest.raises(ValueError, match="17 minutes"):
        run(
            "tick_messages",
            [],
            lambda stream: lane.build_bar_writer(stream, lake, "17 minutes"),
        )


def test_running_stream_logs_late_ticks(spark, tmp_path, warehouse, caplog):
    append_data_file(tmp_path, "tick_messages", [tick_message(1, "10:05", 1)])
    stream = Dataset(spark, str(tmp_path)).stream("tick_messages")
    writer = lane.build_bar_writer(stream, warehouse.bar_lake)
    query = start_stream(writer, warehouse.progress, "0 seconds")
    try:
        query.processAllAvailable()
        late_df = create_df(spark, schemas.TICK_MESSAGES, [tick_message(2, "10:00", 1)])
        late_df.write.mode("append").parquet(str(tmp_path / "tick_messages.parquet"))
        deadline = time.monotonic() + 60
        while "late ticks" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        query.stop()
    assert "dropped 1 groups of late ticks" in caplog.text


def test_bars_are_written_as_json_lines_partitioned_by_window_end(run, warehouse):
    ticks = [tick_message(1, "23:59:30", 1), tick_message(2, "2026-04-16T00:00:10", 1)]
    run(
        "tick_messages",
        ticks,
        lambda stream: lane.build_bar_writer(stream, warehouse.bar_lake),
    )
    (name,) = get_data_file_mtimes(warehouse.bar_lake.path)
    assert name.startswith("year=2026/month=04/day=16/hour=00/")
    record = json.loads(Path(warehouse.bar_lake.path, name).read_text())
    assert list(record) == schemas.BARS.names
    assert record["window_end"] == "2026-04-16T00:00:00.000000+00:00"


def test_pipeline_resumes_without_losing_or_duplicating_bars(
    spark, tmp_path, warehouse
):
    def run_batch(*trades):
        if trades:
            append_data_file(
                tmp_path, "trade_messages", [trade_message(*trade) for trade in trades]
            )
        feed = Dataset(spark, str(tmp_path)).stream("trade_messages")
        lane.StreamLane(feed, read_pairs(spark), warehouse).drain()
        return collect_tuples(
            warehouse.bars.read(), "event_timestamp", "record_count", "price_usd"
        )

    first_bar = (at("10:59"), 1, 1.0)
    second_bar = (at("11:00"), 2, 3.0)
    assert run_batch((1, "10:58:10", 1), (2, "10:59:30", 2)) == [first_bar]
    assert run_batch((3, "10:59:20", 3), (4, "11:00:10", 4)) == [first_bar, second_bar]
    assert run_batch() == [first_bar, second_bar]
    assert collect_tuples(warehouse.tick_topic.read(), "seq") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert warehouse.bars.partitions() == ["2026-04-15-10", "2026-04-15-11"]


def test_pipeline_processes_new_data_while_running(spark, tmp_path, warehouse):
    append_data_file(tmp_path, "trade_messages", [trade_message(1, "10:00:10", 1)])
    feed = Dataset(spark, str(tmp_path)).stream("trade_messages")
    writers = lane.StreamLane(feed, read_pairs(spark), warehouse).stages
    queries = [
        start_stream(writer, checkpoint_dir, "100 milliseconds")
        for checkpoint_dir, writer in writers.items()
    ]
    try:
        queries[0].processAllAvailable()
        new_trades_df = create_df(
            spark, schemas.TRADE_MESSAGES, [trade_message(2, "10:01:10", 2)]
        )
        new_trades_df.write.mode("append").parquet(
            str(tmp_path / "trade_messages.parquet")
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_tuples(warehouse.bars.read(), "event_timestamp", "price_usd") == [
        (at("10:01"), 1.0)
    ]


def test_bar_loader_ignores_uncommitted_files(run, warehouse):
    lake = warehouse.bar_lake
    ticks = [tick_message(1, "10:00", 1), tick_message(2, "10:02", 1)]
    run("tick_messages", ticks, lambda stream: lane.build_bar_writer(stream, lake))
    committed_file = Path(lake.path, *get_data_file_mtimes(lake.path))
    committed_file.with_name("part-of-a-lost-task.json").write_text(
        committed_file.read_text()
    )

    drain(lane.build_bar_loader(lake.stream_lines(), warehouse), warehouse.progress)
    assert warehouse.bars.read().count() == 1


def test_bar_loader_is_idempotent_on_replay(warehouse, monkeypatch):
    line = json.dumps(bar("10:00"), default=lambda timestamp: timestamp.isoformat())
    folder = Path(warehouse.bar_lake.path, "2026/04/15/10")
    folder.mkdir(parents=True)
    # The truncated line is synthetic test data.
    (folder / "a.jsonl").write_text(f"{line}\r\n\n{line[:20]}\n{line}\n")

    def load():
        drain(
            lane.build_bar_loader(warehouse.bar_lake.stream_lines(), warehouse),
            warehouse.progress,
        )

    fail_once_after(monkeypatch, warehouse.bars, "append_batch")
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        load()
    (folder / "b.jsonl").write_text(line)
    load()
    load()

    source_files = [
        Path(path).name
        for (path,) in collect_tuples(warehouse.bars.read(), "source_file")
    ]
    assert source_files == ["a.jsonl", "a.jsonl", "b.jsonl"]
    (rejected,) = collect_records(warehouse.rejected_bar_lines.read())
    assert (Path(rejected["source_file"]).name, rejected["line"]) == (
        "a.jsonl",
        line[:20],
    )


def test_bar_loader_reads_target_tables_only_on_replay(warehouse, monkeypatch):
    line = json.dumps(bar("10:00"), default=lambda timestamp: timestamp.isoformat())
    folder = Path(warehouse.bar_lake.path)
    tables = (warehouse.bars, warehouse.rejected_bar_lines)
    folder.mkdir(parents=True)

    def load(*names):
        for name in names:
            # The malformed line is synthetic test data.
            (folder / name).write_text(f"{line}\nbroken")
        drain(
            lane.build_bar_loader(warehouse.bar_lake.stream_lines(), warehouse),
            warehouse.progress,
        )

    load("first.jsonl")
    with monkeypatch.context() as patch:
        for table in tables:
            patch.setattr(table, "read", None)
            patch.setattr(table, "scan", None)
        load("second.jsonl")
    fail_once_after(monkeypatch, warehouse.bars, "append")
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        load("third.jsonl")
    load()
    assert [table.read().count() for table in tables] == [3, 3]


def test_live_prices_keep_latest_price_and_count_each_tick_once(
    run, warehouse, monkeypatch
):
    table = warehouse.live_prices

    def run_batch(*ticks):
        run(
            "tick_messages",
            [tick_message(*tick) for tick in ticks],
            lambda stream: live_prices.build_live_price_updater(
                parse_valid_ticks(stream), table
            ),
        )
        return collect_tuples(table.read(), *schemas.LIVE_PRICES.names)

    other_coin_rows = [(f"coin{i}", 1, at("09:00"), 1, 1, 1) for i in range(9)]
    other_coin_ticks = [(20 + i, "09:00", 1, f"coin{i}") for i in range(9)]
    assert run_batch((5, "10:00", 7), (6, "10:01", -1), *other_coin_ticks) == [
        ("bitcoin", 7, at("10:00"), 7, 7, 1),
        *other_coin_rows,
    ]
    fail_once_after(monkeypatch, table, "upsert")
    with pytest.raises(StreamingQueryException):
        run_batch((9, "2020-01-01T00:00", 9), (4, "10:00", 3))
    assert run_batch() == [("bitcoin", 7, at("10:00"), 3, 9, 3), *other_coin_rows]


def test_archive_deduplicates_redelivered_trades_across_restarts(
    spark, run, warehouse, monkeypatch
):
    archive = TradeArchive(warehouse)

    def run_batch(*messages):
        run(
            "trade_messages",
            messages,
            lambda stream: archive.writer(
                parse_valid_trades(stream, read_pairs(spark))
            ),
        )
        return [seq for (seq,) in collect_tuples(archive.trades.read(), "seq")]

    duplicates = [trade_message(2, "10:00", 1, t=7), trade_message(1, "10:00", 1, t=7)]
    assert run_batch(*duplicates, trade_message(3, "10:00", 1)) == [1, 3]
    fail_once_after(monkeypatch, archive.trades, "append")
    with pytest.raises(StreamingQueryException):
        run_batch(
            trade_message(4, "11:00", 1, "ETHUSDT", t=7), trade_message(7, "11:00", 1)
        )
    assert run_batch(
        trade_message(8, "2027-01-01T00:00", 5, t=7), trade_message(9, "12:00", 1, t=3)
    ) == [1, 3, 4, 7, 9]


def test_archive_searches_only_hours_with_overlapping_id_ranges(spark, warehouse):
    def create_trades_df(*ids_and_times):
        rows = [
            (trade_id, "P", trade_id, "p", 1.0, at(timestamp))
            for trade_id, timestamp in ids_and_times
        ]
        return create_df(spark, schemas.ARCHIVED_TRADES, rows)

    archive = TradeArchive(warehouse)
    archive.add(create_trades_df((1, "08:00"), (2, "09:00"), (3, "10:00")))
    batch_ranges_df = create_df(
        spark, archive.id_ranges.schema, [("P", True, "2026-04-15-15", 3, 4)]
    )
    assert archive.hours_to_search(batch_ranges_df) == ["2026-04-15-10"]


def test_id_range_table_does_not_grow_with_batch_count(spark, warehouse, monkeypatch):
    archive = TradeArchive(warehouse)
    monkeypatch.setattr(archive.trades, "read", None)
    for trade_id in range(3):
        trade = (trade_id, "P", trade_id, "p", 1.0, at("08:00"))
        archive.add(create_df(spark, schemas.ARCHIVED_TRADES, [trade]))
    assert collect_tuples(archive.id_ranges.read(), "least", "greatest") == [(0, 2)]
    assert collect_tuples(archive.highest_ids.read(), "pair", "highest") == [("P", 2)]
    assert len(get_data_file_mtimes(archive.id_ranges.path)) == 1


def test_batch_is_scanned_once_for_id_ranges_and_once_for_trades(spark, warehouse):
    def make_trade_rows(*ids):
        return [
            (trade_id, "P", trade_id, "p", 1.0, at("08:00"), 1.0, None)
            for trade_id in ids
        ]

    rows_read = spark.sparkContext.accumulator(0)
    counting_rdd = spark.sparkContext.parallelize(make_trade_rows(2, 3, 4), 1).map(
        lambda r: rows_read.add(1) or r
    )
    archive = TradeArchive(warehouse)
    archive.add(create_df(spark, schemas.ARCHIVED_TRADES, make_trade_rows(1, 3)))
    archive.add(spark.createDataFrame(counting_rdd, schemas.ARCHIVED_TRADES))
    assert collect_tuples(archive.trades.read(), "seq") == [(1,), (2,), (3,), (4,)]
    assert rows_read.value == 2 * 3


def test_archive_handles_new_pairs_duplicates_and_null_ids_in_later_batches(
    spark, warehouse
):
    archive = TradeArchive(warehouse)

    def add_batch(*trades):
        rows = [
            (seq, pair, trade_id, None, 1.0, at("08:00"))
            for seq, pair, trade_id in trades
        ]
        archive.add(create_df(spark, schemas.ARCHIVED_TRADES, rows))
        return [seq for (seq,) in collect_tuples(archive.trades.read(), "seq")]

    assert add_batch((1, "P", 5)) == [1]
    second_batch = [(2, "P", 5), (3, "P", 4), (4, "P", 9), (5, "Q", 5), (6, "P", None)]
    assert add_batch(*second_batch, *second_batch) == [1, 3, 4, 5, 6]
    assert add_batch() == add_batch(*second_batch, (7, "Q", 5)) == [1, 3, 4, 5, 6]
    assert collect_tuples(
        archive.id_ranges.read(), "pair", "has_id", "least", "greatest"
    ) == [
        ("P", False, 6, 6),
        ("P", True, 4, 9),
        ("Q", True, 5, 5),
    ]


def test_batch_with_old_and_new_ids_reads_only_matching_partition(
    spark, warehouse, monkeypatch
):
    def create_trades_df(*ids_and_times):
        rows = [
            (trade_id, "P", trade_id, "p", 1.0, at(timestamp))
            for trade_id, timestamp in ids_and_times
        ]
        return create_df(spark, schemas.ARCHIVED_TRADES, rows)

    archive = TradeArchive(warehouse)
    partitions_read = []
    archive.add(create_trades_df((1, "08:00"), (2, "09:00"), (3, "10:00")))
    original_read = archive.trades.read
    monkeypatch.setattr(
        archive.trades,
        "read",
        lambda hours: partitions_read.extend(hours) or original_read(hours),
    )
    archive.add(create_trades_df((1, "11:00"), (4, "11:00")))
    assert partitions_read == ["2026-04-15-08"]


def test_late_trade_recomputes_only_its_daily_rollup(
    spark, run, warehouse, monkeypatch
):
    archive = SettlingArchive(warehouse)
    previous_day = "2026-04-14"

    def run_batch(*messages):
        run(
            "trade_messages",
            messages,
            lambda stream: archive.writer(
                parse_valid_trades(stream, read_pairs(spark))
            ),
        )

    run_batch(
        trade_message(1, f"{previous_day}T23:00", 10, t=1, q=2),
        trade_message(2, "09:00", 20, t=5, q=1),
    )
    current_day_file = max(get_data_file_mtimes(archive.days.path).items())
    late = trade_message(3, f"{previous_day}T08:00", 4, t=0, q=0.5) | {
        "received_at": at("09:01")
    }
    duplicate = trade_message(4, f"{previous_day}T23:30", 99, t=1, q=2)
    zero_quantity = trade_message(5, "09:02", 1, q=0)
    fail_once_after(monkeypatch, archive.hours, "replace_partitions")
    with pytest.raises(StreamingQueryException):
        run_batch(late, duplicate, zero_quantity)
    run_batch()
    assert collect_tuples(archive.days.read(), *schemas.TRADE_METRICS.names) == [
        (4, 10, 4, 10, 2, 2.5, 22, 1),
        (20, 20, 20, 20, 1, 1, 20, 0),
    ]
    assert current_day_file in get_data_file_mtimes(archive.days.path).items()


def test_alerts_compare_against_window_closed_in_previous_run(
    run, warehouse, monkeypatch
):
    table = warehouse.alerts

    def run_batch(*ticks):
        run(
            "tick_messages",
            [tick_message(*tick) for tick in ticks],
            lambda stream: alerts.build_alert_writer(parse_valid_ticks(stream), table),
        )
        return collect_tuples(
            table.read(), "direction", "seq", "prior_low", "prior_high"
        )

    assert (
        run_batch((1, "10:00:10", 100), (2, "10:00:50", 101), (3, "10:01:40", 110))
        == []
    )
    fail_once_after(monkeypatch, table, "append_batch")
    with pytest.raises(StreamingQueryException):
        run_batch((4, "10:01:05", 102), (5, "10:01:50", 99), (6, "10:02:10", 100))
    assert run_batch() == [("down", 5, 100, 101), ("up", 4, 100, 101)]


def test_gap_of_exactly_one_minute_extends_session(run, tmp_path):
    tables = []

    def make_writer(stream):
        sessions = windows.sessionize_ticks(parse_valid_ticks(stream))
        tables.append(StreamTable(sessions, str(tmp_path / "sessions"), "last_at"))
        return tables[-1].writer()

    run("tick_messages", [tick_message(1, "10:00:00", 1)], make_writer)
    later_ticks = [
        (2, "10:01:00", 2),
        (3, "10:02:00.001", 3),
        (4, "10:03:10.001", 4, "other"),
    ]
    run("tick_messages", [tick_message(*tick) for tick in later_ticks], make_writer)
    assert collect_tuples(tables[-1].read(), "open_price", "close_price", "ticks") == [
        (1, 2, 2),
        (3, 3, 1),
    ]


def test_hourly_volatility_matches_reference_sql_across_multiple_runs(
    spark, run, tmp_path, awkward
):
    tables = []

    def make_writer(stream):
        volatility_df = windows.compute_hourly_volatility(parse_valid_ticks(stream))
        tables.append(
            StreamTable(volatility_df, str(tmp_path / "hours"), "window_hour")
        )
        return tables[-1].writer()

    messages_by_seq = {
        row["seq"]: row
        for row in collect_records(Dataset(spark, awkward).read("tick_messages"))
    }
    sorted_messages = [
        messages_by_seq[row["seq"]]
        for row in collect_records(run_named_sql(awkward, "ticks"), "event_timestamp")
    ]
    for start in range(0, len(sorted_messages), 300):
        run("tick_messages", sorted_messages[start : start + 300], make_writer)
    assert_same_table(
        tables[-1].read(), run_named_sql(awkward, "stream_hourly_volatility")
    )


def test_kafka_rows_carry_seq_in_header_with_offset_fallback(spark):
    sent_df = topics.to_kafka_rows(
        create_df(spark, schemas.TOPIC_RECORDS, [(b"a", b"{}", 2**40)])
    )
    headerless_df = sent_df.withColumn("headers", lit(None))
    received_df = sent_df.unionByName(headerless_df).withColumns(
        {"offset": lit(12), "timestamp": now()}
    )
    assert collect_tuples(
        topics.from_kafka_rows(received_df), "seq", "message_key", "body"
    ) == [
        (12, "a", "{}"),
        (2**40, "a", "{}"),
    ]
