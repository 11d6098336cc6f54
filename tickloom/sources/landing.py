"""Readers for the files that collectors write to the landing directory.

    trades/*                                                 one feed message per line
    markets/snapshot_date=YYYY-MM-DD/*                       one market listing per file
    candles/snapshot_date=YYYY-MM-DD/coin_id=<coin id>/*     one candle response per file

Each reader returns the same columns as the corresponding `Dataset` table.
"""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tickloom import schemas

# Coins tracked when no lookup table is provided, as (coin id, ticker, exchange pair).
DEFAULT_COINS = (
    ("bitcoin", "BTC", "BTCUSDT"),
    ("ethereum", "ETH", "ETHUSDT"),
    ("solana", "SOL", "SOLUSDT"),
    ("binancecoin", "BNB", "BNBUSDT"),
    ("cardano", "ADA", "ADAUSDT"),
)


def read_coins(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the (coin_id, ticker) lookup table from Parquet, or the defaults if `path` is None."""
    return _read_lookup_table(spark, path, schemas.COINS)


def read_pairs(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the (pair, coin_id) lookup table from Parquet, or the defaults if `path` is None."""
    return _read_lookup_table(spark, path, schemas.COIN_PAIRS)


def read_trade_messages(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Read feed messages logged as JSON lines with seq, channel, received_at and the raw body.

    The body is not validated. A malformed log line indicates a collector bug and fails the read.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schemas.TRADE_MESSAGES).json(
        f"{landing_dir}/trades", mode="FAILFAST"
    )


def read_raw_trade_messages(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Read feed messages logged verbatim, one body per line.

    The file modification time is used as received_at. These messages have no seq, so bars built
    from them must determine their open and close prices by event time.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.text(f"{landing_dir}/trades").select(
        lit(None).cast(schemas.LONG).alias("seq"),
        lit(None).cast(schemas.STRING).alias("channel"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("body"),
    )


def read_market_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read market listings for all dates. Filter on snapshot_date to prune partitions."""
    return _read_responses(
        spark, f"{landing_dir}/markets", schemas.MARKET_RESPONSES, ["snapshot_date"]
    )


def read_candle_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read candle responses for all dates. Filter on snapshot_date to prune partitions."""
    partition_cols = ["snapshot_date", "coin_id"]
    return _read_responses(
        spark, f"{landing_dir}/candles", schemas.CANDLE_RESPONSES, partition_cols
    )


def _read_responses(
    spark: SparkSession, path: str, schema: StructType, partition_cols: list[str]
) -> DataFrame:
    read_schema = schemas.build_schema(
        body=schemas.STRING, **dict.fromkeys(partition_cols, schemas.STRING)
    )
    files = spark.read.schema(read_schema).text(path, wholetext=True)
    metadata_cols = {
        "response_id": xxhash64("_metadata.file_path"),
        "fetched_at": col("_metadata.file_modification_time"),
        "http_status": lit(HTTPStatus.OK.value),
    }
    return files.withColumns(metadata_cols).select(schema.names)


def _read_lookup_table(
    spark: SparkSession, path: str | None, schema: StructType
) -> DataFrame:
    if path is not None:
        return spark.read.schema(schema).parquet(path)
    entries = array(*(struct(*map(lit, coin)) for coin in DEFAULT_COINS))
    return (
        spark.tvf.inline(entries).toDF("coin_id", "ticker", "pair").select(schema.names)
    )
