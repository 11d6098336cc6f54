"""Event-time shifting and watermarking for windowed streams.

Spark's watermark starts at the Unix epoch, so ticks before 1970 would be treated as late. Streams
therefore shift event times forward before windowing and shift the results back afterwards.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from tickloom.functions.times import to_micros

# How far a tick may lag the latest event time across all coins before it can be dropped as late.
DEFAULT_WATERMARK_DELAY = "10 seconds"

# Large enough to shift year 1 past 1970, and divisible by every whole number of days up to 16.
_EVENT_TIME_OFFSET = timedelta(days=720_720)


def shift_and_watermark(
    ticks: DataFrame, watermark_delay: str = DEFAULT_WATERMARK_DELAY
) -> DataFrame:
    """Shift event times forward and apply a watermark with the given delay."""
    shifted_ticks = ticks.withColumn(
        "event_timestamp", _shift_timestamp("event_timestamp", _EVENT_TIME_OFFSET)
    )
    return shifted_ticks.withWatermark("event_timestamp", watermark_delay)


def restore_event_time(df: DataFrame) -> DataFrame:
    """Undo the `shift_and_watermark` offset on all timestamp columns."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {name: _shift_timestamp(name, -_EVENT_TIME_OFFSET) for name in timestamp_cols}
    )


def validate_window_alignment(spark: SparkSession, step: str) -> None:
    """Raise ValueError unless the window step is positive and divides the event-time offset."""
    first_window_end = timestamp_micros(lit(0)) + lit(step).cast("interval")
    (step_micros,) = (
        spark.sql("VALUES (0)").select(unix_micros(first_window_end)).first()
    )
    if step_micros <= 0 or to_micros(_EVENT_TIME_OFFSET) % step_micros:
        raise ValueError(
            f"A stream's windows must divide {_EVENT_TIME_OFFSET.days} days; {step} does not"
        )


def _shift_timestamp(timestamp_col: str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp_col) + to_micros(offset))
