"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.support.building import at, bar, get_data_file_mtimes, create_df
from tests.support.comparing import assert_same_table, run_named_sql, collect_tuples
from tickloom import schemas
from tickloom.jobs.dashboard import Dashboard
from tickloom.operators import dashboard, marts
from tickloom.operators.lookup import BROADCAST_BYTES_SETTING, lookup_join
from tickloom.operators.staging import stage_bars
from tickloom.operators.trades import deduplicate_trades
from tickloom.plans.catalog import discover_queries
from tickloom.plans.inputs import Inputs
from tickloom.session import configure
from tickloom.sources.landing import read_coins
from tickloom.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final AQE plan."""

    def run_and_explain(df):
        df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def shuffles_of(capsys):
    """Return a function that lists the input columns of each shuffle in a DataFrame's plan."""

    def get_shuffle_columns(df):
        df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        return [re.findall(r"(\w+)#\d+", columns) for columns in exchange_inputs]

    return get_shuffle_columns


@pytest.fixture
def crowded(spark):
    """Return a session with auto-broadcast off and a 16 KB partition size and skew threshold."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


@pytest.mark.parametrize(
    "name",
    [
        "event_time_bars",
        "trade_flow_bars",
        "approx_feed_latency",
        "top_markets_per_day",
    ],
)
def test_messages_are_parsed_once_without_python_udfs(spark, sample, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, sample))
    assert plan.count("from_json(") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "name",
    [
        "bar_price_direction",
        "filled_minute_prices",
        "rolling_price_bands",
        "price_momentum",
        "realized_volatility",
        "max_drawdown",
        "macd_trend",
        "market_beta",
        "multi_width_bars",
    ],
)
def test_series_queries_scan_bars_once_and_use_only_equi_joins(
    spark, sample, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, sample))
    assert plan.count("FileScan") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)


def test_live_prices_uses_predicate_pushdown_column_pruning_and_partial_aggregation(
    spark, sample, plan_of
):
    plan = plan_of(discover_queries()["live_prices"](spark, sample))
    assert "GreaterThan(price_usd,0.0)" in plan
    assert "avg_price" not in plan
    assert "partial_max(struct(record_count" in plan
    assert re.search(r"WindowGroupLimit .* 2, Partial", plan)


def test_trade_deduplication_uses_one_aggregate_for_all_columns(spark, sample, plan_of):
    deduplicated_df = deduplicate_trades(
        Inputs(spark, sample).trades(), ["price_usd", "quantity"]
    )
    assert plan_of(deduplicated_df).count("partial_min") == 1


def test_turnover_running_totals_shuffle_no_duplicate_columns(
    spark, sample, shuffles_of
):
    shuffles = shuffles_of(discover_queries()["turnover_bars"](spark, sample))
    (trade_columns,) = (columns for columns in shuffles if "seq" in columns)
    assert [name for name in trade_columns if re.search("dollars|units", name)] == [
        "dollars",
        "units",
    ]


def test_turnover_computes_fractional_part_of_each_amount_once(
    spark, sample, capsys, monkeypatch
):
    # Disable checkpointing so the plan shows the whole query.
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    discover_queries()["turnover_bars"](spark, sample).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert max(len(re.findall(r"% 1\b", line)) for line in plan_lines) == 2


def test_backtest_shuffles_block_summaries_instead_of_holdings(
    spark, sample, shuffles_of, monkeypatch
):
    # Disable checkpointing so the plan shows the whole query.
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    shuffles = shuffles_of(discover_queries()["backtest_trend_rules"](spark, sample))
    shuffled_columns = {name for columns in shuffles for name in columns}
    assert "price_usd" in shuffled_columns
    assert not shuffled_columns & {"log_return", "held_5_30", "traded_5_30"}


@pytest.mark.parametrize(("name", "limit"), [("live_prices", 2), ("candle_table", 48)])
def test_panels_limit_rows_per_coin_before_first_shuffle(
    spark, sample, plan_of, name, limit
):
    plan = plan_of(discover_queries()[name](spark, sample))
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert re.search(
        rf"WindowGroupLimit .*dense_rank.* {limit}, Partial", pre_shuffle_plan
    )


def test_volatility_ranking_joins_candles_only_to_latest_hours(spark, sample, plan_of):
    inputs = Inputs(spark, sample)
    latest_df = marts.latest_volatility(
        inputs.staged_bars(), inputs.staged_candles(), inputs.coins()
    )
    plan = plan_of(latest_df)
    assert re.search(r"Join .*candle_date", plan).start() < plan.index(
        "WindowGroupLimit"
    )


@pytest.mark.parametrize("name", ["live_prices", "market_cap_ranking", "candle_table"])
def test_coin_filter_is_pushed_down_with_all_aliases(spark, warehouse, capsys, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    getattr(Dashboard(warehouse, read_coins(spark), ["btc"]), name)().explain()
    assert re.search(
        r"PushedFilters: .*In\(symbol_key, \[BITCOIN,BTC\]\)", capsys.readouterr().out
    )


def test_time_range_filter_prunes_hour_partitions(spark, warehouse):
    rows = [bar("09:59"), bar("10:00"), bar("10:00", symbol="other"), bar("11:00")]
    warehouse.bars.append(create_df(spark, schemas.BARS, rows))
    for name in get_data_file_mtimes(warehouse.bars.path):
        if "-10/" not in name:
            # Corrupt the out-of-range files so the query fails if it reads them.
            with open(f"{warehouse.bars.path}/{name}", "w") as file:
                file.write("not parquet")
    trend_df = dashboard.price_trend(
        stage_bars(warehouse.bars.scan()), at("10:00"), at("11:00"), ["bitcoin"]
    )
    assert collect_tuples(trend_df, "symbol", "event_timestamp") == [
        ("BITCOIN", at("10:00"))
    ]


@pytest.mark.parametrize(("limit", "broadcasts"), [(10**6, 1), (100, 0)])
def test_market_context_is_broadcast_only_below_size_threshold(
    crowded, sample, plan_of, limit, broadcasts
):
    crowded.conf.set(BROADCAST_BYTES_SETTING, limit)
    mart_df = Inputs(crowded, sample).price_mart()
    assert plan_of(mart_df).count("BroadcastHashJoin") == broadcasts
    assert_same_table(mart_df, run_named_sql(sample, "build_price_mart"))


def test_lookup_join_splits_skewed_partition(crowded, plan_of):
    crowded.conf.set("spark.sql.shuffle.partitions", "32")
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    skewed_df = crowded.range(0, 60_000, numPartitions=8).select(
        join_key.alias("key"), xxhash64("id")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in plan_of(joined_df)
    assert joined_df.count() == 60_000


def test_skewed_hour_partition_is_written_by_multiple_tasks(crowded, tmp_path):
    table = Warehouse(crowded, str(tmp_path)).bars
    columns = {
        "symbol": lit("hot"),
        "price_usd": xxhash64("id"),
        "event_timestamp": lit(at("10:00")),
    }
    table.append(crowded.range(0, 40_000, numPartitions=8).withColumns(columns))
    assert len(get_data_file_mtimes(table.path)) > 1
    assert table.read().count() == 40_000
