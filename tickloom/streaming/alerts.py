"""Alerts for ticks that break out of their coin's price range from the previous minute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, window
from pyspark.sql.streaming import DataStreamWriter

from tickloom import schemas
from tickloom.functions.times import MINUTE
from tickloom.sources.storage import HourlyTable
from tickloom.streaming.clock import restore_event_time, shift_and_watermark
from tickloom.streaming.runner import for_each_batch

_MINUTE_KEY = ["symbol", "window_start"]


def build_alert_writer(ticks: DataFrame, table: HourlyTable) -> DataStreamWriter:
    """Build an exactly-once writer for each closed minute's first breakout in each direction."""

    def write_batch(levels: DataFrame, batch_id: int) -> None:
        table.append_batch(restore_event_time(detect_first_breakouts(levels)), batch_id)

    return for_each_batch(price_levels(ticks), write_batch)


def price_levels(ticks: DataFrame) -> DataFrame:
    """Aggregate price levels per coin and minute, emitted together when the minute closes.

    Each minute is the second half of a two-minute sliding window. Its ticks are grouped by price
    `level`, since only the earliest tick at a price can be the first breakout. Ticks in the first
    half form a single null-level group that provides the reference range. State holds one row per
    distinct price in an open minute, which spreads a high-volume coin across all tasks.
    Output timestamps are still shifted; see `restore_event_time`.
    """
    valid_ticks = shift_and_watermark(ticks.filter(col("price_usd") > 0))
    windowed_ticks = valid_ticks.select(
        window("event_timestamp", "2 minutes", "1 minute").alias("span"),
        "symbol",
        struct("event_timestamp", "seq", "price_usd").alias("tick"),
    )
    minute_start = col("span.start") + MINUTE
    level = when(col("tick.event_timestamp") >= minute_start, col("tick.price_usd"))
    levels = windowed_ticks.groupBy("span", "symbol", level.alias("level")).agg(
        F.min("tick").alias("first_tick"),
        F.min("tick.price_usd").alias("low"),
        F.max("tick.price_usd").alias("high"),
    )
    return levels.withColumn("window_start", minute_start).drop("span")


def detect_first_breakouts(
    levels: DataFrame, high_factor: float = 1.005, low_factor: float = 0.995
) -> DataFrame:
    """Return the first breakout tick per coin, minute and direction.

    A breakout is a price above `high_factor * prior_high` or below `low_factor * prior_low`.
    """
    level = col("level")
    prior_ranges = levels.filter(level.isNull()).select(
        *_MINUTE_KEY, col("low").alias("prior_low"), col("high").alias("prior_high")
    )
    direction = when(level > high_factor * col("prior_high"), "up").when(
        level < low_factor * col("prior_low"), "down"
    )
    candidates = levels.join(prior_ranges, _MINUTE_KEY).withColumn(
        "direction", direction
    )
    grouped_breakouts = candidates.dropna(subset=["direction"]).groupBy(
        *prior_ranges.columns, "direction"
    )
    alerts = grouped_breakouts.agg(F.min("first_tick").alias("tick")).select(
        "*", "tick.*"
    )
    return alerts.select(schemas.BREAKOUT_ALERTS.names)
