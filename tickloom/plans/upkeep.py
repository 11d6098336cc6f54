"""Maintenance jobs, each run against a new warehouse seeded from the dataset."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import maintenance
from tickloom.plans.inputs import Inputs, create_warehouse


def merge_replayed_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the bars rebuilt from all ticks and return the bar table."""
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse(spark)
    warehouse.bars.append(inputs.read("minute_bars"))
    return maintenance.replay_ticks(warehouse, inputs.ticks())


def compact_bar_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the bar table to one bar per coin and minute, and return the result."""
    bars = Inputs(spark, folder).read("minute_bars")
    return maintenance.compact_bars(create_warehouse(spark), bars).bars


def merge_restated_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the candles from the landed responses and return the candle history."""
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse(spark)
    warehouse.candle_history.append(inputs.distinct_candles())
    return maintenance.upsert_candles(
        warehouse, inputs.read("candle_responses"), inputs.coins()
    )
