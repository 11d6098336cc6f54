"""Tests for incremental mart refreshes and post-refresh data quality assertions."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.building import (
    DAY,
    at,
    bar,
    get_data_file_mtimes,
    append_data_file,
    create_df,
    response,
    trade_message,
)
from tests.support.comparing import assert_same_rows, collect_records, collect_tuples
from tickloom import schemas
from tickloom.jobs.feeds import run_volatility_pipeline
from tickloom.jobs.refresh import (
    Refresh,
    refresh_marts,
    refresh_price_mart,
    refresh_volatility_mart,
    refresh_warehouse,
    run_steps,
)
from tickloom.quality import rules
from tickloom.sources.dataset import Dataset
from tickloom.sources.landing import read_coins, read_pairs
from tickloom.streaming.lane import StreamLane

NOW = at("07:20")


def append_bars(warehouse, *times):
    """Append bars at the given times and return the updated raw tables."""
    warehouse.bars.append(
        create_df(warehouse.spark, schemas.BARS, [bar(time) for time in times])
    )
    return warehouse.raw_tables(read_coins(warehouse.spark))


def read_mart_times(warehouse):
    return [
        f"{time:%H:%M}"
        for (time,) in collect_tuples(warehouse.price_mart.read(), "event_timestamp")
    ]


@pytest.mark.parametrize(
    ("whole_hours", "remaining"),
    [
        (True, ["04:30", "05:10", "05:50", "06:30"]),
        (False, ["04:30", "05:50", "06:30"]),
    ],
)
def test_refresh_overwrites_only_partitions_in_lookback_window(
    warehouse, whole_hours, remaining
):
    raw = append_bars(warehouse, "04:30", "05:10", "05:50", "06:30")
    assert refresh_price_mart(warehouse, raw, Refresh(NOW)) is None
    mtimes_before = get_data_file_mtimes(warehouse.price_mart.path)

    refresh_price_mart(warehouse, raw, Refresh(NOW, whole_hours=whole_hours))
    assert read_mart_times(warehouse) == remaining
    unchanged_files = (
        mtimes_before.items() & get_data_file_mtimes(warehouse.price_mart.path).items()
    )
    assert [name.split("/")[0] for name, _ in unchanged_files] == [
        "part_hour=2026-04-15-04"
    ]


@pytest.mark.parametrize(
    ("catch_up", "stored"),
    [
        (True, ["00:30", "01:10", "01:50", "03:00", "06:00"]),
        (False, ["00:30", "01:10", "06:00"]),
    ],
)
def test_long_outage_is_backfilled_only_with_catch_up(warehouse, catch_up, stored):
    refresh_price_mart(warehouse, append_bars(warehouse, "00:30", "01:10"))
    raw = append_bars(warehouse, "01:50", "03:00", "06:00")
    refresh_price_mart(warehouse, raw, Refresh(NOW, catch_up=catch_up))
    assert read_mart_times(warehouse) == stored


def test_full_refresh_rebuilds_old_partitions_and_keeps_those_expired_from_source(
    spark, warehouse
):
    raw = append_bars(warehouse, "00:30", "01:30", "06:00")
    refresh_price_mart(warehouse, raw)
    bars_df = create_df(spark, schemas.BARS, [bar("01:45"), bar("06:00")])
    refresh_price_mart(warehouse, replace(raw, bars=bars_df), Refresh(NOW, full=True))
    assert read_mart_times(warehouse) == ["00:30", "01:45", "06:00"]


def test_failed_full_refresh_leaves_mart_unchanged(spark, warehouse):
    raw = append_bars(warehouse, "00:30")
    refresh_price_mart(warehouse, raw)
    bars_df = create_df(
        spark, schemas.BARS, [bar("00:40"), bar("00:50", event_timestamp=None)]
    )
    with pytest.raises(Exception, match="Required column event_timestamp"):
        refresh_price_mart(
            warehouse, replace(raw, bars=bars_df), Refresh(NOW, full=True)
        )
    assert read_mart_times(warehouse) == ["00:30"]


def test_incremental_volatility_refresh_matches_full_refresh(spark, warehouse):
    early_candle = ("BTC", f"{DAY}T00:00:00", 100.0, 110.0, 95.0, 105.0, DAY)
    warehouse.candles.append(create_df(spark, schemas.CANDLES, [early_candle]))
    refresh_marts(warehouse, append_bars(warehouse, "00:30", "01:10"))
    raw = append_bars(warehouse, "01:50", "07:00")

    summary_df = refresh_marts(warehouse, raw, Refresh(NOW)).filter(
        "mart = 'volatility_mart'"
    )
    assert collect_tuples(
        summary_df, "mart_hour", "row_count", "bar_count", "rewritten"
    ) == [
        (at("00:00"), 1, 1, False),
        (at("01:00"), 1, 2, True),
        (at("07:00"), 1, 1, True),
    ]
    incremental_rows = collect_records(warehouse.volatility_mart.read())
    refresh_volatility_mart(warehouse, raw, Refresh(NOW, full=True))
    assert_same_rows(
        incremental_rows, collect_records(warehouse.volatility_mart.read())
    )


def test_incremental_refresh_prunes_older_candle_partitions(spark, warehouse):
    times = [
        f"{DAY}T00:00:00",
        "2026-04-14T23:30:00-01:00",
        "2026-04-14T23:30:00",
        "noon",
    ]
    candles = [("BTC", time, 100.0, 110.0, 95.0, 105.0, DAY) for time in times]
    warehouse.candles.append(create_df(spark, schemas.CANDLES, candles))
    refresh_volatility_mart(warehouse, append_bars(warehouse, "01:10"))
    for name in get_data_file_mtimes(warehouse.candles.path):
        if DAY not in name:
            # Corrupt the out-of-range files so the refresh fails if it reads them.
            Path(warehouse.candles.path, name).write_text("not parquet")
    refresh_volatility_mart(warehouse, append_bars(warehouse, "07:00"), Refresh(NOW))
    assert collect_tuples(warehouse.volatility_mart.read(), "total_candles") == [
        (2,),
        (2,),
    ]


def test_run_steps_runs_only_requested_steps(warehouse):
    raw = append_bars(warehouse, "06:30")
    assert run_steps(warehouse, raw, ["volatility_mart"]) is None
    assert warehouse.price_mart.is_empty() and warehouse.assertion_reports.is_empty()

    mtimes_before = get_data_file_mtimes(warehouse.volatility_mart.path)
    raw = append_bars(warehouse, "07:10")
    report_df = run_steps(
        warehouse, raw, ["assertions"], models=["staged_bars", "volatility_mart"]
    )
    assert set(collect_tuples(report_df, "model", "row_count")) == {
        ("staged_bars", 2),
        ("volatility_mart", 1),
    }
    assert get_data_file_mtimes(warehouse.volatility_mart.path) == mtimes_before
    with pytest.raises(ValueError, match="no step or model tests"):
        run_steps(warehouse, raw, ["tests"])


def test_empty_warehouse_fails_only_row_count_assertions(spark, warehouse):
    summary_df = refresh_warehouse(
        warehouse, warehouse.raw_tables(read_coins(spark)), Refresh(NOW)
    )
    assert collect_tuples(summary_df, "model", "assertions", "failed_assertions") == [
        ("price_mart", 9, 1),
        ("staged_bars", 14, 0),
        ("staged_candles", 14, 0),
        ("staged_markets", 11, 0),
        ("volatility_mart", 14, 1),
    ]
    assert warehouse.assertion_reports.read().count() == 62
    views = {table.name for table in spark.catalog.listTables() if table.isTemporary}
    assert {model for (model,) in collect_tuples(summary_df, "model")} <= views


def test_every_rule_type_can_fail_and_nulls_fail_only_not_null(spark):
    model_df = create_df(
        spark, "coin string, size long", [("A", 1), ("B", 5), ("B", 6), (None, None)]
    )
    accepted_df = create_df(spark, "ticker string", [("B",), ("B",), (None,)])
    suite = (
        rules.not_null("coin")
        + rules.between(1, 5, "size")
        + rules.row_count_between(1, 3)
    )
    suite += rules.accepted_values("coin", accepted_df) + rules.accepted_values(
        "size", ["1"]
    )
    assert collect_tuples(
        rules.evaluate_rules(model_df, suite),
        "column_name",
        "rule",
        "failures",
        "row_count",
    ) == [
        ("*", "row_count", 1, 4),
        ("coin", "accepted_values", 1, 4),
        ("coin", "not_null", 1, 4),
        ("size", "accepted_values", 2, 4),
        ("size", "between", 1, 4),
    ]


def test_streaming_and_batch_pipelines_are_idempotent(spark, warehouse, tmp_path):
    append_data_file(
        tmp_path,
        "trade_messages",
        [trade_message(1, "10:00:10", 100), trade_message(2, "10:02", 1)],
    )
    candles = [response(1, [[1776247200000, 100, 110, 95, 105]], coin_id="bitcoin")]

    def run_and_collect():
        pipeline = StreamLane(
            Dataset(spark, str(tmp_path)).stream("trade_messages"),
            read_pairs(spark),
            warehouse,
        )
        run_volatility_pipeline(
            warehouse,
            pipeline,
            create_df(spark, schemas.CANDLE_RESPONSES, candles),
            read_coins(spark),
        )
        return [
            collect_records(table.read())
            for table in (warehouse.bars, warehouse.candles, warehouse.volatility_mart)
        ]

    tables = run_and_collect()
    assert [row["composite_volatility_score"] for row in tables[-1]] == [5.0]
    assert run_and_collect() == tables
