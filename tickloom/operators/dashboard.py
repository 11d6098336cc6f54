"""Queries for the dashboard's six panels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, min_by, when

from tickloom.functions.market import candle_metrics, price_direction
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.canonical import distinct_bars, distinct_candles, minute_prices
from tickloom.operators.picking import (
    keep_max_by_key,
    latest_rows_per_key,
    top_n_per_key,
)
from tickloom.operators.responses import CANDLE_PRICE_FIELDS
from tickloom.operators.series import Series
from tickloom.sources.storage import filter_by_time_range, filter_by_symbols


def bar_price_direction(prices: DataFrame) -> DataFrame:
    """Return each price with the coin's previous price, even across gaps, and the direction."""
    lagged = Series.by_time(prices, ["symbol"], "event_timestamp").with_neighbours(
        lambda window: {"prev_price": lag("price_usd").over(window)}, before=1
    )
    return _with_direction(lagged)


def live_prices(staged_bars: DataFrame) -> DataFrame:
    """Return each coin's latest price, regardless of age, and its direction from the prior one."""
    prices = minute_prices(
        latest_rows_per_key(staged_bars, "symbol", "event_timestamp", 2)
    )
    last_two = top_n_per_key(prices, ["symbol"], [desc("event_timestamp")], 2)
    latest = last_two.groupBy("symbol").agg(
        F.max("event_timestamp").alias("event_timestamp"),
        min_by("price_usd", "position").alias("price_usd"),
        F.max(when(col("position") == 2, col("price_usd"))).alias("prev_price"),
    )
    return _with_direction(latest)


def price_trend(
    staged_bars: DataFrame,
    start: datetime,
    end: datetime,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the average price per minute in [start, end), for all coins or the given symbols."""
    bars = filter_by_time_range(staged_bars, "event_timestamp", start, end)
    if symbols is not None:
        bars = filter_by_symbols(bars, symbols)
    return distinct_bars(bars).select(*BAR_KEY, "avg_price")


def volatility_ranking(volatility_mart: DataFrame) -> DataFrame:
    """Rank all coins by the volatility score of each coin's latest hour."""
    score_cols = ["hourly_range_pct", "composite_volatility_score"]
    latest = keep_max_by_key(
        volatility_mart, ["symbol"], ["window_hour"], carry=score_cols
    )
    order_by = [desc("composite_volatility_score"), "symbol"]
    return Series.by_sort(latest, [], order_by).with_position()


def market_cap_ranking(latest_snapshots: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top `limit` coins by market cap, with nulls last."""
    top_coins = top_n_per_key(
        latest_snapshots, [], [desc("market_cap"), "ticker"], limit
    )
    return top_coins.select(
        "position",
        "ticker",
        "name",
        "snapshot_date",
        "price_usd",
        "market_cap",
        "market_cap_category",
    )


def candle_table(
    staged_candles: DataFrame,
    coins: DataFrame,
    limit: int = 48,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each ticker's latest distinct candles with metrics, optionally within [start, end)."""
    in_range = filter_by_time_range(staged_candles, "candle_time", start, end)
    candles = distinct_candles(in_range, coins, newest=limit)
    latest = top_n_per_key(candles, ["ticker"], [desc("candle_time")], limit)
    return latest.withColumns(candle_metrics()).select(
        "ticker",
        "position",
        "candle_time",
        *CANDLE_PRICE_FIELDS,
        "candle_change_pct",
        "candle_direction"
    )


def price_change_ranking(latest_snapshots: DataFrame) -> DataFrame:
    """Rank all coins by 24-hour price change, with nulls last."""
    changes = latest_snapshots.select(
        "ticker", "name", "snapshot_date", "price_usd", "price_change"
    )
    return Series.by_sort(changes, [], [desc("price_change"), "ticker"]).with_position()


def _with_direction(prices: DataFrame) -> DataFrame:
    direction = price_direction(col("price_usd"), col("prev_price"))
    return prices.select(
        *BAR_KEY, "price_usd", "prev_price", direction.alias("direction")
    )
