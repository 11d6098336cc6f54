"""Trade-level and tick-level analytics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import spikes, trading
from tickloom.plans.inputs import Inputs, create_warehouse


def trade_flow_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume, VWAP and buy versus sell order flow per coin and minute."""
    return trading.trade_flow_bars(Inputs(spark, folder).trades())


def turnover_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trades into dollar bars of $10,000 turnover each."""
    return trading.turnover_bars(Inputs(spark, folder).trades())


def pair_price_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Find minutes in which two pairs of the same coin diverge in price by more than 0.5%."""
    return trading.pair_price_divergence(Inputs(spark, folder).trades("trade_log"))


def approx_feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trade feed latency per ten-minute window."""
    return trading.feed_latency(Inputs(spark, folder).trades())


def approx_distinct_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Store hourly sketches per coin, and estimate distinct trades and prices from them."""
    sketch_table = create_warehouse(spark).trade_sketches
    sketch_table.replace_partitions(
        trading.hourly_trade_sketches(Inputs(spark, folder).trades())
    )
    return trading.estimate_distinct_trades(sketch_table.read())


def price_spikes_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Detect moves above 1% within 30 seconds, enriched with rank, market cap and daily change."""
    inputs = Inputs(spark, folder)
    return spikes.detect_price_spikes(
        inputs.ticks(), inputs.market_context(), inputs.coins()
    )


def outlier_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect ticks whose price is non-positive or more than 3% from their neighbours' median."""
    return spikes.outlier_ticks(Inputs(spark, folder).ticks())
