"""Data lakes: bars as hourly JSON Lines partitions, markets and candles as daily Parquet ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, explode, split
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.times import ISO_TIME_FORMAT, parse_iso_date
from tickloom.sources.folders import make_folder
from tickloom.sources.storage import Table, repartition_for_hourly_write

_DAY_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}
_HOUR_PARTITION_FORMATS = {**_DAY_PARTITION_FORMATS, "hour": "HH"}


def _build_partition_columns(
    time: Column, formats: dict[str, str]
) -> dict[str, Column]:
    return {name: date_format(time, pattern) for name, pattern in formats.items()}


def parse_snapshot_date() -> Column:
    """Return a raw row's partition date, or null if its snapshot_date is invalid."""
    return parse_iso_date(col("snapshot_date"))


class DailyLake(Table):
    """A Parquet table partitioned by snapshot year/month/day; `read` takes days as `YYYY-MM-DD`."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(
            spark,
            path,
            schema,
            _build_partition_columns(parse_snapshot_date(), _DAY_PARTITION_FORMATS),
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the daily partitions present in `df`, dropping rows without a valid date."""
        self.replace_partitions(df.filter(parse_snapshot_date().isNotNull()))


class BarLake:
    """Bars as JSON Lines with ISO timestamps, partitioned by year/month/day/hour of window end."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        """Build a file sink whose commit log gives readers exactly-once output despite failures."""
        return (
            repartition_for_hourly_write(bars, "window_end")
            .withColumns(
                _build_partition_columns(col("window_end"), _HOUR_PARTITION_FORMATS)
            )
            .writeStream.format("json")
            .options(path=self.path, timestampFormat=ISO_TIME_FORMAT)
            .partitionBy(*_HOUR_PARTITION_FORMATS)
        )

    def read(self) -> DataFrame:
        """Read the bars that a stream has committed to this lake."""
        reader = self.spark.read.schema(schemas.BARS).option("mode", "FAILFAST")
        return reader.json(self.path).select(schemas.BARS.names)

    def stream_lines(self) -> DataFrame:
        """Stream (source_file, line) rows from all files, including those from external writers."""
        make_folder(self.spark, self.path)
        lines = self.spark.readStream.text(
            self.path, lineSep="\n", recursiveFileLookup=True
        )
        return lines.select(
            col("_metadata.file_path").alias("source_file"), col("value").alias("line")
        )


def explode_archived_lines(files: DataFrame) -> DataFrame:
    """Explode lake files archived as (object_path, content) into (source_file, line) rows."""
    return files.select(
        col("object_path").alias("source_file"),
        explode(split("content", "\n")).alias("line"),
    )
