"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, zeroifnull
from pyspark.sql.types import StringType

from tickloom.functions.payloads import with_columns_no_pushdown
from tickloom.session import materialize

BROADCAST_BYTES_SETTING = "spark.tickloom.lookup.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

_FIELD_BYTES = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key.

    Spark broadcasts `lookup_df` if it is small at runtime, and otherwise splits skewed partitions.
    Skew join optimization requires both sides to come directly from a shuffle, which is not the
    case when `lookup_df` was just grouped by the same keys. Re-deriving the key columns hides that
    partitioning from the optimizer.
    """
    return df.join(
        with_columns_no_pushdown(lookup_df, **{key: col(key) for key in keys}),
        list(keys),
        how,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of scalar columns and add a broadcast hint if it is small enough.

    Spark estimates an aggregate's size from its source table, and only gets the actual size after
    it starts shuffling the other side of the join. Measuring up front avoids that shuffle.
    """
    df = materialize(df)
    row_bytes = lit(_FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += zeroifnull(octet_length(field.name))
    (total_bytes,) = df.agg(zeroifnull(F.sum(row_bytes))).first()
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return broadcast(df) if total_bytes <= int(max_bytes) else df
