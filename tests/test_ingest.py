"""Test daily batch ingestion under reruns, backfills and failures."""

import pytest
from pyspark.sql.functions import col, left, lit, raise_error, when

from tests.support.building import DAY, get_data_file_mtimes, create_df, response
from tests.support.comparing import collect_tuples
from tickloom import schemas
from tickloom.jobs import ingest
from tickloom.sources.landing import read_coins

PREVIOUS_DAY = "2026-04-14"
CANDLE = [1776247200000, 1, 2, 0.5, 1.5]
REPORT_COLUMNS = (
    "branch",
    "snapshot_date",
    "candidate_rows",
    "appended_rows",
    "table_rows",
    "status",
)


def create_market_responses_df(spark, *days_and_coins):
    rows = [
        response(i, [{"id": coin, "symbol": coin[:3], "current_price": 1}], day)
        for i, (day, coin) in enumerate(days_and_coins)
    ]
    return create_df(spark, schemas.MARKET_RESPONSES, rows)


def candles(spark, *days_and_bodies):
    rows = [
        response(i, body, day, coin_id="bitcoin")
        for i, (day, body) in enumerate(days_and_bodies)
    ]
    return create_df(spark, schemas.CANDLE_RESPONSES, rows)


@pytest.mark.parametrize(("skip_loaded", "stored"), [(True, 2), (False, 3)])
def test_rerun_overwrites_lake_day_partition(spark, warehouse, skip_loaded, stored):
    coins_df = read_coins(spark)
    ingest.ingest_markets(
        warehouse, create_market_responses_df(spark, (DAY, "bitcoin")), coins_df
    )
    rerun_df = create_market_responses_df(spark, (DAY, "bitcoin"), (DAY, "solana"))
    load_result = ingest.ingest_markets(
        warehouse, rerun_df, coins_df, skip_loaded=skip_loaded
    )
    assert load_result.table_rows == stored
    assert collect_tuples(warehouse.market_lake.read(), "symbol") == [
        ("BIT",),
        ("SOL",),
    ]
    assert all(
        path.startswith("year=2026/month=04/day=15/")
        for path in get_data_file_mtimes(warehouse.market_lake.path)
    )


def test_rerun_recovers_from_partial_write(spark, warehouse, monkeypatch):
    previous_day_candle = [CANDLE[0] - 86_400_000, *CANDLE[1:]]
    responses_df = candles(spark, (DAY, [previous_day_candle, CANDLE, CANDLE]))
    original_append = warehouse.candles.append

    def append_one_day_then_fail(df, **options):
        original_append(
            df.filter(col("candle_time").startswith(PREVIOUS_DAY)), **options
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.candles, "append", append_one_day_then_fail)
        ingest.ingest_candles(warehouse, responses_df, read_coins(spark))
    assert warehouse.candles.read().count() == 1

    revised_df = candles(spark, (DAY, [previous_day_candle, [*CANDLE[:4], 1.75]]))
    for batch_df in (responses_df, revised_df, revised_df):
        ingest.ingest_candles(warehouse, batch_df, read_coins(spark))
        stored_df = warehouse.candles.read().withColumn(
            "day", left("candle_time", lit(10))
        )
        assert collect_tuples(stored_df, "day", "close") == [
            (PREVIOUS_DAY, 1.5),
            (DAY, 1.5),
            (DAY, 1.5),
        ]


def test_candle_quarantine_is_idempotent(spark, warehouse):
    responses_df = candles(spark, (DAY, [CANDLE, None, CANDLE]))
    for _ in range(2):
        assert (
            ingest.ingest_candles(warehouse, responses_df, read_coins(spark)).table_rows
            == 1
        )
    rejected_df = warehouse.rejected_candles.read()
    assert collect_tuples(
        rejected_df, "position", "coin_id", "snapshot_date", "reason"
    ) == [
        (1, "bitcoin", DAY, "bad_candle"),
        (2, "bitcoin", DAY, "after_bad_candle"),
    ]


def test_raises_when_all_candles_are_rejected(spark, warehouse):
    with pytest.raises(ingest.NoCandlesError):
        ingest.ingest_candles(
            warehouse, candles(spark, (DAY, [None, CANDLE])), read_coins(spark)
        )
    assert warehouse.rejected_candles.read().count() == 2


def test_failed_branch_does_not_block_other_branch(spark, warehouse):
    response_dfs = (
        create_market_responses_df(spark, (PREVIOUS_DAY, "bitcoin"), (DAY, "bitcoin")),
        candles(spark, (DAY, [])),
    )
    report_df = ingest.run_daily_ingest(
        warehouse, *response_dfs, read_coins(spark), days=[DAY]
    )
    assert collect_tuples(report_df, *REPORT_COLUMNS) == [
        ("candles", DAY, 0, 0, 0, "failed"),
        ("markets", DAY, 1, 1, 1, "ok"),
    ]

    backfill_report_df = ingest.run_daily_ingest(
        warehouse, *response_dfs, read_coins(spark)
    )
    assert collect_tuples(
        backfill_report_df.filter("branch = 'markets'"), *REPORT_COLUMNS
    ) == [
        ("markets", PREVIOUS_DAY, 1, 1, 1, "ok"),
        ("markets", DAY, 1, 0, 1, "ok"),
    ]


def test_unreadable_day_does_not_block_other_days(spark, warehouse, tmp_path):
    path = str(tmp_path / "listings")
    create_market_responses_df(
        spark, (PREVIOUS_DAY, "bitcoin"), (DAY, "bitcoin")
    ).write.parquet(path)
    read_error_expr = when(
        col("snapshot_date") == PREVIOUS_DAY, raise_error("unreadable")
    )
    markets_df = spark.read.parquet(path).withColumn(
        "body", read_error_expr.otherwise(col("body"))
    )
    report_df = ingest.run_daily_ingest(
        warehouse,
        markets_df,
        candles(spark, (PREVIOUS_DAY, [CANDLE])),
        read_coins(spark),
    )
    assert collect_tuples(report_df, *REPORT_COLUMNS) == [
        ("candles", PREVIOUS_DAY, 1, 1, 1, "ok"),
        ("markets", PREVIOUS_DAY, 0, 0, 0, "failed"),
        ("markets", DAY, 1, 1, 1, "ok"),
    ]


def test_partition_overwrite_leaves_other_partitions_untouched(spark, warehouse):
    def create_markets_df(*days_and_symbols):
        records = [
            {"snapshot_date": day, "symbol": symbol} for day, symbol in days_and_symbols
        ]
        return create_df(spark, schemas.MARKETS, records)

    lake = warehouse.market_lake
    lake.replace_days(
        create_markets_df(
            ("2026-04-13", "A"),
            (PREVIOUS_DAY, "A"),
            (PREVIOUS_DAY, "B"),
            ("2026-02-30", "A"),
        )
    )
    untouched_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(lake.path).items()
        if "day=13" in path
    }

    summary_df = ingest.overwrite_day_partitions(
        lake, create_markets_df((PREVIOUS_DAY, "C"), (DAY, "A"), (DAY, "A"), (DAY, "a"))
    )
    assert [
        row[1:]
        for row in collect_tuples(
            summary_df, "snapshot_date", "row_count", "symbols", "state"
        )
    ] == [
        (1, 1, "kept"),
        (1, 1, "replaced"),
        (3, 2, "added"),
    ]
    assert (
        untouched_mtimes
        and untouched_mtimes.items() <= get_data_file_mtimes(lake.path).items()
    )
