"""The 62 assertions on the three staging views and the two marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, upper

from tickloom.functions.market import BEARISH, BULLISH, CAP_TIERS
from tickloom.operators.responses import CANDLE_PRICE_FIELDS
from tickloom.quality.rules import (
    Rule,
    accepted_values,
    between,
    not_null,
    row_count_between,
)

# Inclusive (min, max) bounds for plausible USD prices and for mart row counts.
PRICE_RANGE = (0.001, 10_000_000)
MART_SIZE_RANGE = (1, 10_000_000)


def staged_bar_rules(coins: DataFrame) -> list[Rule]:
    """Require bars to have a tracked coin id and plausible prices and tick counts."""
    price_columns = ("price_usd", "avg_price", "min_price", "max_price")
    return (
        not_null("symbol", *price_columns, "event_timestamp", "event_date")
        + accepted_values("symbol", _symbol_aliases(coins, "coin_id"))
        + between(*PRICE_RANGE, *price_columns)
        + between(0, 50_000, "price_stddev")
        + between(1, 20_000, "record_count")
    )


def staged_market_rules(coins: DataFrame) -> list[Rule]:
    """Require snapshots to have a tracked ticker and plausible market metrics."""
    return (
        not_null(
            "symbol", "price_usd", "market_cap", "snapshot_date", "market_cap_category"
        )
        + accepted_values("symbol", _symbol_aliases(coins, "ticker"))
        + accepted_values("market_cap_category", CAP_TIERS)
        + between(*PRICE_RANGE, "price_usd")
        + between(0, 1e13, "market_cap")
        + between(1, 100, "rank")
        + between(-60, 60, "price_change")
    )


def staged_candle_rules(coins: DataFrame) -> list[Rule]:
    """Require candles to have dates, a tracked ticker or coin id, and plausible OHLC prices."""
    return (
        not_null(
            "symbol",
            "candle_time",
            *CANDLE_PRICE_FIELDS,
            "candle_direction",
            "snapshot_date",
        )
        + accepted_values("symbol", _symbol_aliases(coins, "ticker", "coin_id"))
        + accepted_values("candle_direction", (BULLISH, BEARISH))
        + between(*PRICE_RANGE, *CANDLE_PRICE_FIELDS)
    )


def price_mart_rules(coins: DataFrame) -> list[Rule]:
    """Require a non-empty price mart with tracked coins and plausible prices."""
    return (
        not_null("symbol", "price_usd", "avg_price", "event_timestamp", "event_date")
        + accepted_values("symbol", _symbol_aliases(coins, "coin_id"))
        + between(*PRICE_RANGE, "price_usd", "avg_price")
        + row_count_between(*MART_SIZE_RANGE)
    )


def volatility_mart_rules(coins: DataFrame) -> list[Rule]:
    """Require a non-empty volatility mart with tracked coins and plausible prices and scores."""
    price_columns = ("hourly_avg_price", "hourly_low", "hourly_high")
    return (
        not_null(
            "symbol",
            "window_hour",
            *price_columns,
            "composite_volatility_score",
            "window_count",
        )
        + accepted_values("symbol", _symbol_aliases(coins, "coin_id"))
        + between(*PRICE_RANGE, *price_columns)
        + between(0, 200, "composite_volatility_score")
        + between(1, 10_000, "window_count")
        + row_count_between(*MART_SIZE_RANGE)
    )


MODEL_RULES = {
    "staged_bars": staged_bar_rules,
    "staged_markets": staged_market_rules,
    "staged_candles": staged_candle_rules,
    "price_mart": price_mart_rules,
    "volatility_mart": volatility_mart_rules,
}


def _symbol_aliases(coins: DataFrame, *columns: str) -> DataFrame:
    return coins.select(explode(array(*(upper(column) for column in columns))))
