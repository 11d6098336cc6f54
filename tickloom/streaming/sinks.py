"""An append-only table written by a single streaming query."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tickloom.sources.storage import (
    HOUR_PARTITION,
    repartition_for_hourly_write,
    format_hour_partition,
)


class StreamTable:
    """A streaming Parquet sink, partitioned by the hour of the `time` column.

    Readers rely on Spark's commit log in the output directory to see each row exactly once, so
    this stream must be the only writer.
    """

    def __init__(self, stream: DataFrame, path: str, time: str):
        self.stream = stream
        self.path = path
        self.time = time

    def writer(self) -> DataStreamWriter:
        """Build a writer that appends the stream's rows to the table."""
        repartitioned = repartition_for_hourly_write(self.stream, self.time)
        with_partition_col = repartitioned.withColumn(
            HOUR_PARTITION, format_hour_partition(col(self.time))
        )
        writer = with_partition_col.writeStream.format("parquet").option(
            "path", self.path
        )
        return writer.partitionBy(HOUR_PARTITION)

    def read(self) -> DataFrame:
        """Read the rows committed so far."""
        reader = self.stream.sparkSession.read.schema(self.stream.schema.toDDL())
        return reader.parquet(self.path).select(self.stream.columns)
