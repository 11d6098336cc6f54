"""A market dataset: one Parquet file or directory per table, named `<table>.parquet`."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.session import configure
from tickloom.sources.folders import iter_file_sizes

TABLE_SCHEMAS = {
    "coins": schemas.COINS,
    "coin_pairs": schemas.COIN_PAIRS,
    "trade_messages": schemas.TRADE_MESSAGES,
    "tick_messages": schemas.TICK_MESSAGES,
    "trade_log": schemas.TRADE_MESSAGES,
    "tick_log": schemas.TICK_MESSAGES,
    "bar_files": schemas.BAR_FILES,
    "minute_bars": schemas.BARS,
    "market_responses": schemas.MARKET_RESPONSES,
    "candle_responses": schemas.CANDLE_RESPONSES,
    "market_snapshots": schemas.MARKETS,
    "ohlc_candles": schemas.CANDLES,
}

_JSON_TABLES = (
    "trade_messages",
    "tick_messages",
    "trade_log",
    "tick_log",
    "bar_files",
    "market_responses",
    "candle_responses",
)

# Spark reads at least 4 MiB per task, which takes many seconds to parse for compressed JSON.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 40 * 1024


class Dataset:
    """Batch and streaming reader for a directory's tables, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, table: str) -> DataFrame:
        """Read the whole table as a batch."""
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self._path(table))
        return self._spread(table, df)

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream of existing and newly added files."""
        # A plain path must be a directory; a glob pattern can also match a single file.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        df = self.spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(pattern)
        return self._spread(table, df)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _spread(self, table: str, df: DataFrame) -> DataFrame:
        return (
            repartition_if_small(df, self._path(table)) if table in _JSON_TABLES else df
        )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition compute-heavy input if `path` is too small to give most cores an input split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    threshold_bytes = cores * _MIN_SPLIT_BYTES // 2
    file_sizes = list(islice(iter_file_sizes(df.sparkSession, path), cores // 2 + 1))
    num_partitions = min(cores, sum(file_sizes) // _MIN_BYTES_PER_TASK)
    if sum(file_sizes) >= threshold_bytes or num_partitions <= 2 * len(file_sizes):
        return df
    return df.repartition(num_partitions, df.columns[0])
