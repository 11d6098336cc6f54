"""Staging models: row-level cleaning of the raw tables, with no deduplication or shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date, upper
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.market import candle_metrics, cap_category
from tickloom.functions.numbers import finite_or_null, is_valid_price
from tickloom.functions.times import parse_iso_date, parse_iso_time


def stage_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a valid last price and add their end date as `event_date`.

    Extra columns pass through, so partition pruning still works on an hourly table.
    """
    cleaned_df = _clean(bars, schemas.BARS, "price_usd")
    return cleaned_df.withColumn("event_date", to_date("event_timestamp"))


def stage_markets(markets: DataFrame) -> DataFrame:
    """Keep snapshots with a valid price, parse their date and add their market-cap tier."""
    return _clean(markets, schemas.MARKETS, "price_usd").withColumns(
        {
            "snapshot_date": parse_iso_date(col("snapshot_date")),
            "market_cap_category": cap_category(col("market_cap")),
        }
    )


def stage_candles(candles: DataFrame) -> DataFrame:
    """Keep candles with a valid close and add candle metrics. Unparseable times become null."""
    parsed_df = _clean(candles, schemas.CANDLES, "close").withColumn(
        "candle_time", parse_iso_time(col("candle_time"))
    )
    return parsed_df.select(
        "symbol",
        "candle_time",
        to_date("candle_time").alias("candle_date"),
        *schemas.double_columns(schemas.CANDLES),
        *(value.alias(name) for name, value in candle_metrics().items()),
        parse_iso_date(col("snapshot_date")).alias("snapshot_date"),
        "ingested_at",
    )


def _clean(df: DataFrame, schema: StructType, price_col: str) -> DataFrame:
    valid_df = df.filter(col("symbol").isNotNull() & is_valid_price(col(price_col)))
    other_double_cols = [
        name for name in schemas.double_columns(schema) if name != price_col
    ]
    # A non-nullable symbol stops later joins from inferring null filters. Those would make two
    # uses of the same scan differ, so Spark would run it twice instead of reusing it.
    symbol = coalesce(upper("symbol"), lit(""))
    return valid_df.withColumns(
        {
            "symbol": symbol,
            **{name: finite_or_null(col(name)) for name in other_double_cols},
        }
    )
