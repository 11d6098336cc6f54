"""Technical indicators along each coin's history. Later prices never change an earlier row."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    stddev_pop,
    when,
)

from tickloom.functions.market import BULLISH, candle_metrics
from tickloom.functions.numbers import percent_change, percent_of
from tickloom.functions.times import DAY, HOUR, MINUTE, to_micros
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.series import RunningAggregate, Series, with_lookback_window
from tickloom.operators.smoothing import decaying_sums

MOMENTUM_HORIZONS = {"5m": 5 * MINUTE, "1h": HOUR, "24h": DAY}

# Thirty days of half-hour candles make a block as long as one day of minute bars.
_CANDLE_BLOCK_DURATION = 30 * DAY


def rolling_price_bands(
    prices: DataFrame, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """The mean of each coin's last `length` prices, with bands; null until there are that many."""
    price = col("price_usd")

    def statistics(window: WindowSpec) -> dict[str, Column]:
        recent = window.rowsBetween(1 - length, 0)
        full = count(price).over(recent) == length
        flat = F.min(price).over(recent) == F.max(price).over(recent)
        return {
            "moving_avg": when(
                full, when(flat, price).otherwise(avg(price).over(recent))
            ),
            "half_width": deviations * stddev_pop(price).over(recent),
        }

    rolled = _price_series(prices).with_neighbours(statistics, before=length - 1)
    return rolled.select(
        *BAR_KEY,
        "price_usd",
        "moving_avg",
        (col("moving_avg") - col("half_width")).alias("lower_band"),
        (col("moving_avg") + col("half_width")).alias("upper_band"),
    )


def price_momentum(
    prices: DataFrame, horizons: Mapping[str, timedelta] = MOMENTUM_HORIZONS
) -> DataFrame:
    """The change since the latest price that is one to two horizons old; null without one."""
    time = col("event_timestamp")
    price = col("price_usd")

    def change(window: WindowSpec, horizon: timedelta) -> Column:
        # A frame that only grows is updated row by row; a sliding one would be summed afresh.
        old_enough = window.rangeBetween(Window.unboundedPreceding, -to_micros(horizon))
        recent_enough = F.max(time).over(old_enough) >= time - 2 * horizon
        return when(recent_enough, percent_change(price, last(price).over(old_enough)))

    def changes(window: WindowSpec) -> dict[str, Column]:
        return {
            f"change_{name}_pct": change(window, span)
            for name, span in horizons.items()
        }

    reach = 2 * max(horizons.values())
    narrow = prices.select(*BAR_KEY, "price_usd")
    return with_lookback_window(narrow, ["symbol"], "event_timestamp", reach, changes)


def macd_trend(
    prices: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Fast and slow exponential averages, their difference, and that difference's own average.

    An exponential average of another is a fixed blend of the two plain averages, so one pass with
    three averages of the price gives the signal line too.
    """
    if signal in (fast, slow) or min(fast, slow, signal) < 2:
        raise ValueError(
            "Spans must be at least 2, and the signal's must differ from the others"
        )
    spans = {"ema_fast": fast, "ema_slow": slow, "ema_signal": signal}
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    price = col("price_usd")
    inputs = prices.withColumns(
        {name: (1 - decay) * price for name, decay in decays.items()}
    )
    averaged = decaying_sums(_price_series(inputs), decays, seed=price)

    def resmoothed(name: str) -> Column:
        inner, outer = decays[name], decays["ema_signal"]
        return (col(name) - col("ema_signal")) * ((1 - outer) * inner / (inner - outer))

    return averaged.select(
        *BAR_KEY,
        "price_usd",
        "ema_fast",
        "ema_slow",
        (col("ema_fast") - col("ema_slow")).alias("macd"),
        (resmoothed("ema_fast") - resmoothed("ema_slow")).alias("macd_signal"),
    )


def rsi_atr(candles: DataFrame, length: int = 14) -> DataFrame:
    """Relative strength index and average true range of distinct candles with a high and a low.

    Both start from the plain mean of their first `length` moves and are null before that.
    """
    close, high, low, previous = (
        col(name) for name in ("close", "high", "low", "previous")
    )
    moves = _candle_series(candles.dropna(subset=["high", "low"])).with_neighbours(
        lambda window: {
            "previous": lag(close).over(window),
            "moves": count("*").over(window.rowsBetween(-length - 1, -1)),
        },
        before=length + 1,
    )
    values = {
        "gain": greatest(close - previous, lit(0.0)),
        "loss": greatest(previous - close, lit(0.0)),
        "atr": greatest(high - low, F.abs(high - previous), F.abs(low - previous)),
    }
    decay = (length - 1) / length
    # The first moves are scaled up by the decay still ahead of them, so that they end up equal.
    head_start = greatest(length - col("moves"), lit(0))
    weight = when(previous.isNotNull(), F.pow(decay, -head_start) / length).otherwise(
        0.0
    )
    inputs = moves.withColumns({name: weight * value for name, value in values.items()})
    smoothed = decaying_sums(_candle_series(inputs), dict.fromkeys(values, decay))

    ready = col("moves") >= length
    strength = coalesce(percent_of(col("gain"), col("gain") + col("loss")), lit(50.0))
    return smoothed.select(
        "ticker",
        "candle_time",
        "close",
        when(ready, strength).alias("rsi"),
        when(ready, col("atr")).alias("atr"),
    )


def candle_streaks(candles: DataFrame, min_length: int = 3) -> DataFrame:
    """Runs of at least `min_length` consecutive distinct candles with one direction."""
    time = col("candle_time")
    bullish = col("candle_direction") == BULLISH
    marked = _candle_series(candles.withColumns(candle_metrics())).with_running(
        last_bullish=RunningAggregate(F.max, when(bullish, time)),
        last_bearish=RunningAggregate(F.max, when(~bullish, time)),
    )
    # The candles of one streak all follow the same candle of the other direction.
    follows = when(bullish, col("last_bearish")).otherwise(col("last_bullish"))
    streaks = marked.groupBy("ticker", "candle_direction", follows).agg(
        F.min(time).alias("first_candle"),
        F.max(time).alias("last_candle"),
        count("*").alias("candles"),
        percent_change(max_by("close", time), min_by("open", time)).alias("change_pct"),
    )
    return streaks.filter(col("candles") >= min_length).select(
        "ticker",
        "first_candle",
        "last_candle",
        "candle_direction",
        "candles",
        "change_pct",
    )


def _price_series(prices: DataFrame) -> Series:
    return Series.by_time(prices, ["symbol"], "event_timestamp")


def _candle_series(candles: DataFrame) -> Series:
    return Series.by_time(candles, ["ticker"], "candle_time", _CANDLE_BLOCK_DURATION)
