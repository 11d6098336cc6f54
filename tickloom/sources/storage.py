"""Parquet tables with an explicit schema, partitioned by time and clustered by coin.

Each table supports one writer at a time. A write is committed only after all its tasks succeed, so
a failed job or lost executor leaves the table unchanged. The commit is not atomic: files are moved
one by one, so a reader may see a partial write. No operation here truncates a table.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    lit,
    pmod,
    raise_error,
    upper,
)
from pyspark.sql.types import StructField, StructType

from tickloom import schemas
from tickloom.functions.times import MICROSECOND, as_utc
from tickloom.sources import folders

HOUR_PARTITION = "part_hour"
DAY_PARTITION = "part_day"
# The uppercase symbol, stored as the clustering key in tables that preserve the original case.
SYMBOL_KEY = "symbol_key"

HOUR_WRITERS_SETTING = "spark.tickloom.streams.writersPerHour"
DEFAULT_HOUR_WRITERS = 2

# A partition name consists of the numeric values in its directory path, joined by dashes.
_PARTITION_NAME = re.compile(r"[0-9+-]+")


def format_hour_partition(time: Column) -> Column:
    """Format `time` as an hourly partition name. Names sort chronologically."""
    return date_format(time, "yyyy-MM-dd-HH")


def format_day_partition(time: Column) -> Column:
    """Format `time` as a daily partition name. Nulls map to a name that sorts first."""
    return coalesce(date_format(time, "yyyy-MM-dd"), lit("0000-00-00"))


def filter_by_symbols(df: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Filter by symbol, ignoring case. Uses `SYMBOL_KEY`, if present, to skip row groups."""
    upper_symbols = [symbol.upper() for symbol in symbols]
    if SYMBOL_KEY in df.columns:
        # Files from external writers may not have the key.
        df = df.filter(col(SYMBOL_KEY).isin(upper_symbols) | col(SYMBOL_KEY).isNull())
    return df.filter(upper("symbol").isin(upper_symbols))


def filter_by_time_range(
    df: DataFrame, time: str, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Filter to `start <= time < end`, pruning partitions when scanning an hourly table."""
    is_partitioned = HOUR_PARTITION in df.columns
    if start is not None:
        lower_bound = lit(as_utc(start))
        df = df.filter(col(time) >= lower_bound)
        if is_partitioned:
            df = df.filter(col(HOUR_PARTITION) >= format_hour_partition(lower_bound))
    if end is not None:
        upper_bound = lit(as_utc(end) - MICROSECOND)
        df = df.filter(col(time) <= upper_bound)
        if is_partitioned:
            df = df.filter(col(HOUR_PARTITION) <= format_hour_partition(upper_bound))
    return df


def repartition_for_hourly_write(stream: DataFrame, time: str) -> DataFrame:
    """Repartition a stream to a few tasks per hour, since each task writes its own file."""
    num_writers = int(
        stream.sparkSession.conf.get(HOUR_WRITERS_SETTING, str(DEFAULT_HOUR_WRITERS))
    )
    return stream.repartition(
        format_hour_partition(col(time)), pmod(F.hash("symbol"), lit(num_writers))
    )


class Table:
    """A table stored as a directory of Parquet files.

    `partition_by` maps each partition column to an expression giving a date or number as a string.
    Rows are sorted by `cluster_by` within each file, so filtering by coin skips most row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Mapping[str, Column] | None = None,
        cluster_by: Sequence[str] = ("symbol",),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = dict(partition_by or {})
        self.cluster_by = list(cluster_by)
        key_cols = {SYMBOL_KEY: upper("symbol")} if SYMBOL_KEY in cluster_by else {}
        self._derived = key_cols | self.partition_by

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        folders.make_folder(self.spark, self.path)

    def stored_schema(self) -> StructType:
        """Return the declared schema followed by the columns derived at write time."""
        return schemas.build_schema(
            self.schema, **dict.fromkeys(self._derived, schemas.STRING)
        )

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no data files."""
        return not folders.has_data(self.spark, self.path)

    def scan(self) -> DataFrame:
        """Read the current rows, including partition columns so filters can prune on them."""
        self.create()
        return self.spark.read.schema(self.stored_schema()).parquet(self.path)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, with the declared schema.

        Partitions are read directly by path. Listing the whole table would be too expensive for a
        stream that reads its latest hours after every micro-batch.
        """
        if partitions is None or not self.partition_by:
            return self.scan().select(self.schema.names)
        paths = [
            self._folder(name) for name in partitions if _PARTITION_NAME.fullmatch(name)
        ]
        return self.spark.read.schema(self.schema).parquet(
            *folders.filter_existing_paths(self.spark, paths)
        )

    def partitions(self) -> list[str]:
        """List a partitioned table's partition names using only the directory listing."""
        partition_values = folders.list_partition_values(
            self.spark, self.path, list(self.partition_by)
        )
        return sorted("-".join(values) for values in partition_values)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition names for `df`. The result scales with time span, not row count."""
        if not self.partition_by:
            return []
        partition_names = df.select(
            concat_ws("-", *self.partition_by.values())
        ).distinct()
        return sorted(name for (name,) in partition_names.collect())

    def append(self, df: DataFrame, keep_together: Sequence[str] = ()) -> None:
        """Append rows. If unpartitioned, rows sharing a `keep_together` key appear atomically."""
        self._writer(df, keep_together).mode("append").parquet(self.path)

    def append_missing(self, df: DataFrame, source_cols: Sequence[str] = ()) -> None:
        """Append only rows that are not already stored, making repeated loads idempotent.

        Only existing rows in the same partitions with matching non-null `source_cols` are compared.
        """
        if df.isEmpty():
            return
        if not self.is_empty():
            existing = self.read(self.partitions_of(df))
            if source_cols:
                existing = existing.join(
                    df.select(*source_cols).distinct(), list(source_cols), "left_semi"
                )
            df = self._conform(df).exceptAll(existing.select(self.schema.names))
        self.append(df)

    def append_batch(
        self, df: DataFrame, batch_id: int, source_cols: Sequence[str] = ()
    ) -> None:
        """Append a micro-batch exactly once, reading the table only if it may be a replay.

        The batch id is recorded before its rows are written, so a higher id is always a new batch.
        """
        marker_path = f"{self.path}/_highest_batch"
        max_batch_id = folders.read_number(self.spark, marker_path)
        if max_batch_id is None or batch_id > max_batch_id:
            folders.write_number(self.spark, marker_path, batch_id)
        if max_batch_id is None or batch_id <= max_batch_id:
            self.append_missing(df, source_cols)
        elif not df.isEmpty():
            self.append(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all other partitions untouched."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df`, replacing all rows that match on `keys`, which must determine the partition."""
        df = self._conform(df)
        if not self.is_empty():
            existing = self.read(self.partitions_of(df))
            df = df.unionByName(existing.join(df, list(keys), "left_anti"))
        self.replace_partitions(df)

    def _folder(self, partition: str) -> str:
        values = partition.split("-", len(self.partition_by) - 1)
        partition_spec = zip_longest(self.partition_by, values, fillvalue="")
        return "/".join(
            [self.path, *(f"{column}={value}" for column, value in partition_spec)]
        )

    def _writer(
        self, df: DataFrame, keep_together: Sequence[str] = ()
    ) -> DataFrameWriter:
        df = self._conform(df).withColumns(self._derived)
        if keep_together and not self.partition_by:
            df = df.repartition(*keep_together)
        else:
            # Unlike repartition, rebalance splits a skewed partition across several tasks.
            df = df.hint("rebalance", *(self.partition_by or self.cluster_by))
        df = df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        return df.write.partitionBy(*self.partition_by)

    def _conform(self, df: DataFrame) -> DataFrame:
        input_cols = set(df.columns)
        return df.select(
            [self._conformed(field, field.name in input_cols) for field in self.schema]
        )

    def _conformed(self, field: StructField, is_present: bool) -> Column:
        if field.nullable:
            value = col(field.name) if is_present else lit(None)
        else:
            null_error = raise_error(
                f"Required column {field.name} of {self.path} is null"
            )
            value = coalesce(col(field.name), null_error)
        return value.cast(field.dataType).alias(field.name)


class HourlyTable(Table):
    """A table partitioned by the UTC hour of a timestamp column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str = "event_timestamp",
        cluster_by: str = "symbol",
    ):
        partition_by = {HOUR_PARTITION: format_hour_partition(col(time))}
        super().__init__(spark, path, schema, partition_by, [cluster_by, time])
        self.time = time

    def newest_hour(self) -> datetime | None:
        """Return the start of the latest hourly partition, or None if the table is empty."""
        hours = self.partitions()
        return as_utc(datetime.strptime(hours[-1], "%Y-%m-%d-%H")) if hours else None
