"""Select the top-ranked rows per key without shuffling entire groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, max_by, row_number, struct


def keep_max_by_key(
    df: DataFrame,
    keys: Sequence[str],
    ranking_cols: Sequence[str],
    carry: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Keep the maximum row per key, comparing `ranking_cols` in order with nulls lowest.

    Returns the keys, the ranking columns, the selected row's `carry` columns and any `aggregates`
    over the whole group. Partial aggregation means each task shuffles at most one row per key.
    """
    sort_key = struct(*ranking_cols)
    max_row = (
        max_by(struct(*ranking_cols, *carry), sort_key) if carry else F.max(sort_key)
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated = df.groupBy(*keys).agg(max_row.alias("winner"), *agg_exprs)
    return aggregated.select(*keys, "winner.*", *aggregates)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key sorted by `order_by`, with a 1-based `position`.

    Spark applies the limit inside every task before the shuffle, for limits up to
    spark.sql.optimizer.windowGroupLimitThreshold, and for any limit when there are no keys.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(limit)
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def latest_rows_per_key(
    df: DataFrame, key: str, time_col: str, num_timestamps: int
) -> DataFrame:
    """Return all rows for each key's latest `num_timestamps` distinct timestamps.

    As in `top_n_per_key`, Spark applies the limit before the shuffle.
    """
    recency_rank = dense_rank().over(Window.partitionBy(key).orderBy(desc(time_col)))
    return (
        df.withColumn("_age", recency_rank)
        .filter(col("_age") <= num_timestamps)
        .drop("_age")
    )
