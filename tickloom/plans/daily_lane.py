"""The daily pipeline's market and candle branches, each run over all of the dataset's responses."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import ingest
from tickloom.operators.responses import top_markets
from tickloom.plans.inputs import Inputs, create_warehouse


def ingest_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the market listings into an empty market table, and read the table back."""
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse(spark)
    ingest.ingest_markets(warehouse, inputs.read("market_responses"), inputs.coins())
    return warehouse.markets.read()


def ingest_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the candle responses into an empty candle table, and read the table back."""
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse(spark)
    ingest.ingest_candles(warehouse, inputs.read("candle_responses"), inputs.coins())
    return warehouse.candles.read()


def top_markets_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest tracked coins for each snapshot date."""
    inputs = Inputs(spark, folder)
    return top_markets(inputs.read("market_responses"), inputs.coins())
