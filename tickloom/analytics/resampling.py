"""Resample bars to other intervals and forward-fill prices onto a regular time grid."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    when,
)

from tickloom.functions.times import MICROSECOND, MINUTE, ceil_time
from tickloom.operators.series import Series


def multi_width_bars(
    bars: DataFrame, widths: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Resample deduplicated minute bars to each width in minutes, weighted by tick count.

    Periods are right-closed because bars are timestamped at their end. The standard deviation
    is that of all ticks in the period.
    """
    minute_bars = bars.withColumns(
        {
            "period_end": col("event_timestamp"),
            "close_price": col("price_usd"),
            "bars": lit(1),
        }
    )
    # Pre-aggregate to the widths' greatest common divisor so there are fewer rows to explode.
    return _roll_up(_roll_up(minute_bars, [math.gcd(*widths)]), widths)


def _roll_up(bars: DataFrame, widths: Sequence[int]) -> DataFrame:
    time = col("bar_end")
    mean = col("avg_price")
    stddev = col("price_stddev")
    # No period crosses a span boundary, so a single shuffle by span covers all widths.
    span = ceil_time(time, math.lcm(*widths) * MINUTE)
    bucketed = bars.withColumnRenamed("period_end", "bar_end").withColumn("span", span)
    periods = [
        struct(
            lit(width).alias("width_minutes"),
            ceil_time(time, width * MINUTE).alias("period_end"),
        )
        for width in widths
    ]
    repartitioned = bucketed.drop("width_minutes").repartition("symbol", "span")
    exploded = repartitioned.select("*", inline(array(*periods)))
    period_keys = ["symbol", "span", "width_minutes", "period_end"]

    has_valid_stats = (col("record_count") > 0) & mean.isNotNull() & stddev.isNotNull()
    tick_count = when(has_valid_stats, col("record_count"))
    # Use a two-pass variance around the period mean; a naive sum of squares would lose precision.
    period_window = Window.partitionBy(*period_keys)
    period_mean = F.sum(tick_count * mean).over(period_window) / F.sum(tick_count).over(
        period_window
    )
    mean_offset = mean - col("period_mean")

    def weighted_avg(value: Column) -> Column:
        return F.sum(tick_count * value) / F.sum(tick_count)

    agg_exprs = {
        "open_price": min_by("open_price", time),
        "close_price": max_by("close_price", time),
        "min_price": F.min("min_price"),
        "max_price": F.max("max_price"),
        "bars": F.sum("bars"),
        "record_count": F.sum(tick_count),
        "avg_price": weighted_avg(mean),
        "price_stddev": sqrt(weighted_avg(stddev * stddev + mean_offset * mean_offset)),
    }
    grouped = exploded.withColumn("period_mean", period_mean).groupBy(*period_keys)
    resampled = grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    return resampled.select("width_minutes", "symbol", "period_end", *agg_exprs)


def filled_minute_prices(
    prices: DataFrame, max_age: timedelta = 15 * MINUTE
) -> DataFrame:
    """Forward-fill each coin's prices onto a one-minute grid, for at most `max_age` per price.

    The grid does not extend past a coin's last observation.
    """
    time = col("event_timestamp")
    with_next_time = Series.by_time(
        prices, ["symbol"], "event_timestamp"
    ).with_neighbours(lambda window: {"next_time": lead(time).over(window)}, after=1)
    fill_start = ceil_time(time, MINUTE)
    fill_end = least(time + max_age, coalesce(col("next_time") - MICROSECOND, time))
    minutes = when(fill_start <= fill_end, sequence(fill_start, fill_end, lit(MINUTE)))
    grid = with_next_time.select(
        "symbol",
        explode(minutes).alias("grid_minute"),
        "price_usd",
        time.alias("observed_at"),
    )
    return grid.withColumn("filled", col("observed_at") < col("grid_minute"))
