"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median, zeroifnull

from tickloom.operators.series import BLOCK_COLUMN, Series, get_max_block_rows


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of `value_col` per key as `output_col`.

    Even-sized groups use the mean of the two middle values. Null values are skipped, and the keys
    must not be null. Spark's built-in `median` buffers a group's values in one task's memory, so
    it is used only after checking that every group is small enough.
    """
    df = df.dropna(subset=[value_col])
    (max_group_size,) = (
        df.groupBy(*keys).count().agg(zeroifnull(F.max("count"))).first()
    )
    if max_group_size <= get_max_block_rows(df.sparkSession):
        return df.groupBy(*keys).agg(median(value_col).alias(output_col))
    return (
        _middle_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def _middle_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sort value counts into blocks and search only the blocks containing the middle values."""
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    sorted_counts = Series.by_sort(value_counts, keys, [value_col]).rows

    # An entry covers ranks (offset, offset + count]. It contains a middle value if total / 2 is
    # within that range, including both endpoints.
    offset = col("_before")
    count = col("_count")
    total = col("_total")
    contains_middle = total.between(2 * offset, 2 * (offset + count))

    group_window = Window.partitionBy(*keys)
    block_counts = sorted_counts.groupBy(*keys, BLOCK_COLUMN).agg(
        F.sum(count).alias("_count")
    )
    middle_blocks = block_counts.withColumns(
        {
            "_before": F.sum(count).over(group_window.orderBy(BLOCK_COLUMN)) - count,
            "_total": F.sum(count).over(group_window),
        }
    ).filter(contains_middle)

    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(value_col)
    return (
        sorted_counts.join(middle_blocks.drop("_count"), [*keys, BLOCK_COLUMN])
        .withColumn("_before", offset + F.sum(count).over(block_window) - count)
        .filter(contains_middle)
    )
