"""A table of current prices, one row per coin, kept up to date from the tick stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from tickloom.sources.storage import Table
from tickloom.streaming.runner import for_each_batch


def build_live_price_updater(ticks: DataFrame, table: Table) -> DataStreamWriter:
    """Build a writer that upserts the coins updated by each micro-batch.

    Streaming state holds running aggregates per coin, so output rows are absolute values and writes
    are idempotent. There is no watermark: late ticks are always counted, but an older tick never
    overwrites the latest price.
    """
    valid_ticks = ticks.filter(col("price_usd") > 0)
    current_prices = valid_ticks.groupBy("symbol").agg(
        max_by("price_usd", struct("event_timestamp", "seq")).alias("price_usd"),
        F.max("event_timestamp").alias("event_timestamp"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        count("*").alias("ticks"),
    )
    writer = for_each_batch(
        current_prices, lambda updates, _: table.upsert(updates, ["symbol"])
    )
    return writer.outputMode("update")
