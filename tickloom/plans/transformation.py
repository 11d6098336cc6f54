"""Staging views and marts, with the dataset's stored tables as the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import refresh
from tickloom.jobs.feeds import run_volatility_pipeline
from tickloom.operators import marts
from tickloom.plans.inputs import Inputs, create_warehouse
from tickloom.streaming.lane import StreamLane


def stage_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view of cleaned bars that both marts read."""
    return refresh.staged_bars(Inputs(spark, folder).read("minute_bars"))


def stage_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view of cleaned market snapshots, with market-cap tiers."""
    return refresh.staged_markets(Inputs(spark, folder).read("market_snapshots"))


def stage_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view of cleaned candles, with range, change and direction."""
    return refresh.staged_candles(Inputs(spark, folder).read("ohlc_candles"))


def daily_candle_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate candles by ticker and day."""
    inputs = Inputs(spark, folder)
    return marts.daily_candle_metrics(inputs.staged_candles(), inputs.coins())


def build_price_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the enriched-price mart, and read it back."""
    warehouse = create_warehouse(spark)
    refresh.refresh_price_mart(warehouse, Inputs(spark, folder).raw_tables())
    return warehouse.price_mart.read()


def build_volatility_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the volatility mart, and read it back."""
    warehouse = create_warehouse(spark)
    refresh.refresh_volatility_mart(warehouse, Inputs(spark, folder).raw_tables())
    return warehouse.volatility_mart.read()


def price_mart_by_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Build the enriched-price mart by exact symbol match, bypassing the coin lookup table."""
    inputs = Inputs(spark, folder)
    return marts.price_mart(
        inputs.staged_bars(), inputs.staged_markets(), inputs.coins(), "literal"
    )


def volatility_mart_by_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Build the volatility mart by exact symbol match, bypassing the coin lookup table."""
    inputs = Inputs(spark, folder)
    return marts.volatility_mart(
        inputs.staged_bars(), inputs.staged_candles(), inputs.coins(), "literal"
    )


def warehouse_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh with all assertions, and summarize their results per model."""
    raw_tables = Inputs(spark, folder).raw_tables()
    return refresh.refresh_warehouse(
        create_warehouse(spark), raw_tables, refresh.Refresh(full=True)
    )


def raw_feeds_to_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both raw feeds into an empty warehouse, and read its volatility mart."""
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse(spark)
    pipeline = StreamLane(
        inputs.stream("trade_messages"), inputs.read("coin_pairs"), warehouse
    )
    run_volatility_pipeline(
        warehouse, pipeline, inputs.read("candle_responses"), inputs.coins()
    )
    return warehouse.volatility_mart.read()
