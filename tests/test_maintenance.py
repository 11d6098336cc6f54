"""Test that maintenance jobs rewrite only affected data, account for every row and are idempotent."""

import math

import pytest

from tests.support.building import (
    at,
    bar,
    get_data_file_mtimes,
    create_df,
    to_epoch_millis,
    response,
    trade_message,
)
from tests.support.comparing import assert_same_rows, collect_records, collect_tuples
from tickloom import schemas
from tickloom.jobs import maintenance
from tickloom.sources.dataset import Dataset
from tickloom.sources.landing import read_coins, read_pairs

TICKS_SCHEMA = "seq long, symbol string, price_usd double, event_timestamp timestamp"


def test_replay_rewrites_only_affected_hour_partitions(spark, warehouse):
    existing_bars = [
        bar("09:30"),
        bar("10:01"),
        bar("10:01", 5.0),
        bar("10:01", symbol="Bitcoin"),
        bar("10:30", -1.0),
    ]
    warehouse.bars.append(create_df(spark, schemas.BARS, existing_bars))
    first_hour_file = min(get_data_file_mtimes(warehouse.bars.path).items())
    ticks_df = create_df(
        spark,
        TICKS_SCHEMA,
        [(1, "bitcoin", 7.0, at("10:00:30")), (2, "bitcoin", 8.0, at("11:00"))],
    )

    for expected_origin in ("inserted", "replaced"):
        merged_df = maintenance.replay_ticks(warehouse, ticks_df)
        assert collect_tuples(merged_df, "event_timestamp", "price_usd", "origin") == [
            (at("09:30"), 100, "kept"),
            (at("10:01"), 7, "replaced"),
            (at("10:01"), 100, "kept"),
            (at("10:30"), -1, "kept"),
            (at("11:01"), 8, expected_origin),
        ]
    assert first_hour_file in get_data_file_mtimes(warehouse.bars.path).items()


def test_compaction_records_reason_for_each_dropped_row(spark, warehouse):
    retained_bar = bar("10:00", 2.0, record_count=9, avg_price=math.nan)
    rows = [
        retained_bar,
        retained_bar | {"symbol": "Bitcoin"},
        bar("10:00", 3.0),
        bar("10:01", 0.0),
        bar("10:02"),
    ]
    result = maintenance.compact_bars(
        warehouse, create_df(spark, schemas.BARS, rows + rows[1:4])
    )
    assert collect_tuples(result.bars, "price_usd", "avg_price", "copies") == [
        (2, None, 5),
        (100, 100, 1),
    ]
    assert collect_tuples(result.set_aside, "price_usd", "reason", "copies") == [
        (0, "unusable_price", 2),
        (2, "exact_repeat", 2),
        (3, "conflicting_bar", 2),
    ]


def test_compaction_reconciles_row_counts_and_is_idempotent(spark, warehouse, awkward):
    bars_df = Dataset(spark, awkward).read("minute_bars")
    first_run = maintenance.compact_bars(warehouse, bars_df)
    compacted_rows = collect_records(first_run.bars.drop("copies"))
    assert (
        len(compacted_rows)
        + sum(row["copies"] for row in collect_records(first_run.set_aside))
        == bars_df.count()
    )
    second_run = maintenance.compact_bars(warehouse, first_run.bars)
    assert_same_rows(collect_records(second_run.bars.drop("copies")), compacted_rows)
    assert second_run.set_aside.isEmpty()


def test_compaction_result_excludes_previous_runs(spark, warehouse):
    def compact(*time_bounds):
        result = maintenance.compact_bars(
            warehouse, warehouse.bars.scan(), *map(at, time_bounds)
        )
        return collect_tuples(result.bars, "price_usd"), collect_tuples(
            result.set_aside, "reason"
        )

    warehouse.bars.append(
        create_df(spark, schemas.BARS, [bar("09:30", 1), *[bar("10:01", 2)] * 2])
    )
    assert compact() == ([(1,), (2,)], [("exact_repeat",)])
    first_hour_file = min(get_data_file_mtimes(warehouse.compact_bars.path).items())
    maintenance.replay_ticks(
        warehouse, create_df(spark, TICKS_SCHEMA, [(1, "bitcoin", 7.0, at("10:00:30"))])
    )
    assert compact("10:00", "11:00") == ([(7,)], [])
    assert first_hour_file in get_data_file_mtimes(warehouse.compact_bars.path).items()
    with pytest.raises(ValueError, match="on the hour"):
        compact("10:30")


def test_repeated_candle_upsert_changes_only_reported_action(spark, warehouse):
    existing_rows = [
        ("BTC", at(time), None, 2.0, 1.0, 2.0) for time in ("2026-04-14T10:00", "10:00")
    ]
    warehouse.candle_history.append(
        create_df(spark, schemas.CANDLE_HISTORY, existing_rows)
    )
    first_day_file = min(get_data_file_mtimes(warehouse.candle_history.path).items())
    body = [[to_epoch_millis(at(time)), 1, 2, 1, 2] for time in ("10:00", "10:30")]
    responses_df = create_df(
        spark, schemas.CANDLE_RESPONSES, [response(1, body, coin_id="bitcoin")]
    )

    for expected_actions in (["updated", "inserted"], ["unchanged", "unchanged"]):
        history = collect_records(
            maintenance.upsert_candles(warehouse, responses_df, read_coins(spark)),
            "candle_time",
        )
        assert [row["action"] for row in history] == ["kept", *expected_actions]
        assert [row["open"] for row in history] == [None, 1, 1]
    assert first_day_file in get_data_file_mtimes(warehouse.candle_history.path).items()


def test_trade_quarantine_preserves_messages_and_is_idempotent(spark, warehouse):
    unknown_pair_message = trade_message(2, "10:00", 1, "XRPUSDT") | {"channel": "xrp"}
    messages_df = create_df(
        spark,
        schemas.TRADE_MESSAGES,
        [trade_message(1, "10:00", 1), unknown_pair_message],
    )
    for _ in range(2):
        maintenance.quarantine_trades(warehouse, messages_df, read_pairs(spark))
    assert collect_records(warehouse.rejected_trades.read()) == [
        unknown_pair_message | {"outcome": "unknown_pair"}
    ]
