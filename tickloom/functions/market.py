"""Business definitions shared by the staging views, marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from tickloom.functions.numbers import PERCENT_DECIMALS, PRICE_DECIMALS, percent_change

# Minimum market cap in USD for each tier. Everything else is micro_cap.
CAP_TIER_THRESHOLDS = {"large_cap": 1e10, "mid_cap": 1e9, "small_cap": 1e8}
LOWEST_CAP_TIER = "micro_cap"
CAP_TIERS = (*CAP_TIER_THRESHOLDS, LOWEST_CAP_TIER)

BULLISH = "bullish"
BEARISH = "bearish"


def cap_category(market_cap: Column) -> Column:
    """Return the market cap tier. A null market cap maps to the lowest tier."""
    tier_cases = [
        when(market_cap >= threshold, tier)
        for tier, threshold in CAP_TIER_THRESHOLDS.items()
    ]
    return coalesce(*tier_cases, lit(LOWEST_CAP_TIER))


def candle_metrics() -> dict[str, Column]:
    """Return range, change and direction expressions over the open, high, low and close columns.

    A flat candle is bullish, and one with a null open is bearish.
    """
    open_price = col("open")
    close_price = col("close")
    return {
        "candle_range": F.round(col("high") - col("low"), PRICE_DECIMALS),
        "candle_change": F.round(close_price - open_price, PRICE_DECIMALS),
        "candle_change_pct": F.round(
            percent_change(close_price, open_price), PERCENT_DECIMALS
        ),
        "candle_direction": when(close_price >= open_price, BULLISH).otherwise(BEARISH),
    }


def volatility_score(range_pct: Column, change_pct: Column) -> Column:
    """Sum the hourly range and the absolute daily mean candle change, treating nulls as 0."""
    return F.round(
        zeroifnull(range_pct) + zeroifnull(F.abs(change_pct)), PERCENT_DECIMALS
    )


def price_direction(price: Column, previous_price: Column) -> Column:
    """Return `up`, `down` or `flat` relative to the previous price, or null if either is null."""
    return (
        when(price > previous_price, "up")
        .when(price < previous_price, "down")
        .when(price == previous_price, "flat")
    )
