"""Analytics across coins."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import comovement, market, risk
from tickloom.plans.inputs import Inputs


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Count advancing and declining coins per minute, and compute the advance-decline line."""
    return market.market_breadth(Inputs(spark, folder).returns())


def cap_weighted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a market-cap-weighted index per minute, with a base value of 1000."""
    inputs = Inputs(spark, folder)
    return market.cap_weighted_index(
        inputs.staged_bars(), inputs.daily_snapshots(), inputs.coins()
    )


def asof_enriched_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each price with the market data known at its timestamp (an as-of join)."""
    inputs = Inputs(spark, folder)
    return market.asof_enriched_bars(
        inputs.prices(), inputs.staged_markets(), inputs.coins()
    )


def cap_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coin's market-cap tier history as validity periods (SCD Type 2)."""
    return market.cap_tier_history(Inputs(spark, folder).daily_snapshots())


def tier_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tier's daily share of market cap and volume."""
    return market.tier_dominance(Inputs(spark, folder).daily_snapshots())


def volatility_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly price ranges by tier and hour of day, with subtotals."""
    return market.volatility_by_tier(Inputs(spark, folder).price_mart())


def rank_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten gainers and losers by week-over-week rank change."""
    return market.rank_movers(Inputs(spark, folder).daily_snapshots())


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's market beta and idiosyncratic risk."""
    return risk.market_beta(Inputs(spark, folder).returns())


def lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Find which coins lead or lag the most traded coin, by up to five minutes."""
    return risk.lead_lag(Inputs(spark, folder).prices())


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coin's three most correlated peers, based on five-minute returns."""
    return comovement.correlated_peers(
        comovement.normalize_period_returns(Inputs(spark, folder).returns())
    )


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group coins into connected components linked by correlations of at least 0.6."""
    return comovement.comovement_groups(
        comovement.normalize_period_returns(Inputs(spark, folder).returns())
    )
