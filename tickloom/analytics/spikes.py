"""Price spike and outlier detection for the tick stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    shiftright,
    size,
    sort_array,
    when,
)

from tickloom.functions.numbers import percent_change
from tickloom.functions.times import SECOND, floor_time
from tickloom.operators.marts import with_market_context
from tickloom.operators.series import Series
from tickloom.session import materialize


def detect_price_spikes(
    ticks: DataFrame,
    context: DataFrame,
    coins: DataFrame,
    window_duration: timedelta = 30 * SECOND,
    min_ratio: float = 1.01,
) -> DataFrame:
    """Return windows where high > `min_ratio` * low, enriched with the coin's `market_context`."""
    low, high = col("min_price"), col("max_price")
    window_start = floor_time("event_timestamp", window_duration).alias("window_start")
    valid_ticks = ticks.filter(col("price_usd") > 0)
    window_stats = valid_ticks.groupBy("symbol", window_start).agg(
        F.count("*").alias("ticks"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
    )
    ranges = window_stats.withColumn("range_pct", percent_change(high, low))
    spikes = ranges.filter(high > min_ratio * low)
    return with_market_context(spikes, context, coins).select(
        *spikes.columns, "market_cap_rank", "market_cap", "daily_price_change_pct"
    )


def outlier_ticks(
    ticks: DataFrame, half_window: int = 5, tolerance: float = 0.03
) -> DataFrame:
    """Return ticks whose price is non-positive or too far from the rolling median.

    The median covers `half_window` ticks on either side; `tolerance` is a fraction of the median.
    """
    price = col("price_usd")
    median = col("local_median")

    def collect_window_prices(window: WindowSpec) -> dict[str, Column]:
        window_prices = collect_list(price).over(
            window.rowsBetween(-half_window, half_window)
        )
        return {"nearby": sort_array(window_prices)}

    series = Series.by_sort(materialize(ticks), ["symbol"], ["event_timestamp", "seq"])
    windowed = series.with_neighbours(
        collect_window_prices, before=half_window, after=half_window
    )
    count = size("nearby")
    median_low, median_high = (
        get("nearby", shiftright(n, 1)) for n in (count - 1, count)
    )
    reason = when(price <= 0, "not_positive").when(
        F.abs(price - median) > tolerance * median, "far_from_median"
    )
    return (
        windowed.withColumn("local_median", median_low / 2 + median_high / 2)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(
            "seq", "symbol", "event_timestamp", "price_usd", "local_median", "reason"
        )
    )
