"""Windowed aggregations over the tick stream. Each row is emitted once, when its window closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    min_by,
    session_window,
    struct,
    upper,
    window,
)

from tickloom.functions.numbers import percent_of
from tickloom.functions.statistics import population_stddev
from tickloom.functions.times import HOUR
from tickloom.operators.bars import price_bars, window_statistics
from tickloom.operators.marts import summarize_hours, with_market_context
from tickloom.streaming.clock import (
    restore_event_time,
    shift_and_watermark,
    validate_window_alignment,
)


def compute_sliding_volatility(
    ticks: DataFrame,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
) -> DataFrame:
    """Compute the mean, stddev and range of positive prices per symbol over sliding windows."""
    validate_window_alignment(ticks.sparkSession, slide_duration)
    valid_ticks = shift_and_watermark(ticks.filter(col("price_usd") > 0))
    price_range = F.max("price_usd") - F.min("price_usd")
    agg_exprs = {
        "ticks": count("*"),
        "avg_price": avg("price_usd"),
        "price_stddev": population_stddev("price_usd"),
        "range_pct": percent_of(price_range, avg("price_usd")),
    }
    grouped_ticks = valid_ticks.groupBy(
        window("event_timestamp", window_duration, slide_duration), "symbol"
    )
    window_stats = grouped_ticks.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    ).select(
        "symbol",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *agg_exprs,
    )
    return restore_event_time(window_stats)


def sessionize_ticks(ticks: DataFrame, gap_duration: str = "60 seconds") -> DataFrame:
    """Aggregate ticks into per-symbol sessions that close when inactivity exceeds `gap_duration`."""
    sort_key = struct("event_timestamp", "seq")
    sessions = shift_and_watermark(ticks).groupBy(
        "symbol", session_window("event_timestamp", gap_duration)
    )
    session_stats = sessions.agg(
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
        count("*").alias("ticks"),
        min_by("price_usd", sort_key).alias("open_price"),
        max_by("price_usd", sort_key).alias("close_price"),
    )
    return restore_event_time(session_stats.drop("session_window"))


def build_enriched_bars(
    ticks: DataFrame, market_context: DataFrame, coins: DataFrame
) -> DataFrame:
    """Return one-minute bars with a positive close, enriched with each coin's market context."""
    bars = restore_event_time(price_bars(_normalize_and_watermark(ticks))).filter(
        col("price_usd") > 0
    )
    return with_market_context(bars, market_context, coins).select(
        "symbol",
        "event_timestamp",
        "price_usd",
        "record_count",
        "name",
        "market_cap",
        "market_cap_rank",
        "daily_price_change_pct",
        "market_cap_category",
    )


def compute_hourly_volatility(ticks: DataFrame) -> DataFrame:
    """Compute unrounded hourly volatility metrics from one-minute bars with a positive close.

    A bar belongs to the hour containing its end timestamp, but Spark assigns it to windows by
    `window.end` minus one microsecond. To compensate, each hourly window starts one minute early
    to include the bar ending at the start of the hour, and the bar ending at the window's end is
    filtered out. Windows still close on the hour.
    """
    bars = window_statistics(_normalize_and_watermark(ticks)).filter(
        col("close_price") > 0
    )
    windowed_bars = bars.select(
        window("window", "61 minutes", "1 hour", "59 minutes").alias("hour"),
        col("window.end").alias("bar_end"),
        *(name for name in bars.columns if name != "window"),
    )
    grouped_bars = windowed_bars.filter(col("bar_end") < col("hour.end")).groupBy(
        "hour", "symbol"
    )
    hourly_stats = summarize_hours(grouped_bars).select(
        "symbol",
        (col("hour.end") - HOUR).alias("window_hour"),
        "window_count",
        "avg_price_stddev",
        "hourly_avg_price",
        "hourly_low",
        "hourly_high",
        "hourly_range_pct",
    )
    return restore_event_time(hourly_stats)


def _normalize_and_watermark(ticks: DataFrame) -> DataFrame:
    return shift_and_watermark(ticks.withColumn("symbol", upper("symbol")))
