"""Deduplicate the staged tables to one row per key.

The raw tables are append-only and have no keys, so reruns and redeliveries leave duplicate and
conflicting rows. These functions select the canonical row. Each ranking covers every column it
returns, so the result is deterministic regardless of the order in which rows are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from tickloom import schemas
from tickloom.functions.market import cap_category
from tickloom.functions.times import MINUTE, to_micros
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.picking import keep_max_by_key, latest_rows_per_key
from tickloom.operators.series import with_lookback_window
from tickloom.operators.symbols import with_ticker

# Keep the bar with the most ticks; the remaining columns are tiebreakers, in order.
BAR_RANKING = [
    "record_count",
    *(name for name in schemas.BARS.names if name not in ("record_count", *BAR_KEY)),
]

# Keep the most recently ingested row; the remaining columns are tiebreakers.
_LOAD_RANKING = [
    "ingested_at",
    "name",
    "price_usd",
    "market_cap",
    "volume_24h",
    "price_change",
    "rank",
    "fdv",
]
_CANDLE_RANKING = ["snapshot_date", "ingested_at", "close", "open", "high", "low"]


def distinct_bars(staged_bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and event_timestamp, keeping all bar columns."""
    return keep_max_by_key(staged_bars, BAR_KEY, BAR_RANKING)


def minute_prices(staged_bars: DataFrame, coin_col: str = "symbol") -> DataFrame:
    """Return one price_usd, with its bar's record_count, per `coin_col` and event_timestamp."""
    return keep_max_by_key(
        staged_bars, [coin_col, "event_timestamp"], ["record_count", "price_usd"]
    )


def with_returns(prices: DataFrame, coin_col: str = "symbol") -> DataFrame:
    """Add `earlier_price`, from exactly one minute before, and the `log_return` since then.

    Both are null after a gap.
    """
    offset_micros = -to_micros(MINUTE)
    lagged = with_lookback_window(
        prices,
        [coin_col],
        "event_timestamp",
        MINUTE,
        lambda window: {
            "earlier_price": F.max("price_usd").over(
                window.rangeBetween(offset_micros, offset_micros)
            )
        },
    )
    return lagged.withColumn("log_return", log(col("price_usd") / col("earlier_price")))


def minute_returns(prices: DataFrame, coin_col: str = "symbol") -> DataFrame:
    """Compute one-minute log returns, dropping rows with no price one minute earlier."""
    return with_returns(prices, coin_col).filter(col("earlier_price").isNotNull())


def distinct_candles(
    staged_candles: DataFrame, coins: DataFrame, newest: int | None = None
) -> DataFrame:
    """Deduplicate candles by ticker and non-null candle_time, keeping the latest version.

    If `newest` is set, return only that many of each ticker's most recent candles.
    """
    candles = with_ticker(staged_candles.filter(col("candle_time").isNotNull()), coins)
    if newest is not None:
        candles = latest_rows_per_key(candles, "ticker", "candle_time", newest)
    latest = keep_max_by_key(candles, ["ticker", "candle_time"], _CANDLE_RANKING)
    return latest.select(schemas.CANDLE_HISTORY.names)


def daily_snapshots(staged_markets: DataFrame, coins: DataFrame) -> DataFrame:
    """Return one snapshot per ticker and non-null snapshot_date."""
    snapshots = with_ticker(
        staged_markets.filter(col("snapshot_date").isNotNull()), coins
    )
    return _with_tier(
        keep_max_by_key(snapshots, ["ticker", "snapshot_date"], _LOAD_RANKING)
    )


def latest_snapshots(staged_markets: DataFrame, coins: DataFrame) -> DataFrame:
    """Return the latest snapshot for each ticker, regardless of age."""
    snapshots = with_ticker(staged_markets, coins)
    return _with_tier(
        keep_max_by_key(snapshots, ["ticker"], ["snapshot_date", *_LOAD_RANKING])
    )


def _with_tier(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("market_cap_category", cap_category(col("market_cap")))
