"""Tiled pairwise comparison within buckets, and connected components of the resulting links."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from tickloom.operators.components import connected_components
from tickloom.operators.lookup import lookup_join
from tickloom.session import materialize_as_table

TILE_PAIR_KEYS = ("bucket", "low_tile", "high_tile")


def assign_tile_pairs(df: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate rows so each pair in a `bucket` is compared in exactly one `TILE_PAIR_KEYS` group.

    Each bucket is hash-partitioned by `node` into tiles of about `tile_rows` rows, which spreads a
    skewed bucket across many tasks. Each tile is paired with itself (`side` is 0) and with every
    other tile in its bucket (`side` is -1 for one tile and 1 for the other). Single-row buckets
    are dropped.
    """
    bucket_sizes = df.groupBy("bucket").count().filter(col("count") > 1)
    tile_counts = bucket_sizes.select(
        "bucket", ceil(col("count") / tile_rows).alias("tiles")
    )
    with_tile_counts = lookup_join(df, tile_counts, ["bucket"])
    replicated = with_tile_counts.withColumn(
        "other", explode(sequence(lit(0), col("tiles") - 1))
    )
    tile_id = pmod(xxhash64("node"), col("tiles"))
    return replicated.select(
        *df.columns,
        least(tile_id, "other").alias("low_tile"),
        greatest(tile_id, "other").alias("high_tile"),
        signum(tile_id - col("other")).cast("byte").alias("side"),
    )


def union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each (`left`, `right`) row pair in a union-find forest, updating `roots` in place.

    A task emits only this forest, so n mutually similar rows produce n links rather than n^2.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's `group` and `component_id`, the smallest `least_id` in that group.

    A group is a connected component of the undirected (node, neighbour) edges, identified by one
    of its nodes.
    """
    components = connected_components(edges).join(
        nodes.select("node", "least_id"), "node"
    )
    components = materialize_as_table(
        components.withColumnRenamed("component", "group"), "components"
    )
    component_ids = components.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = lookup_join(components, component_ids, ["group"]).drop("least_id")
    singleton_defaults = {"group": "node", "component_id": "least_id"}
    labelled = nodes.join(assignments, "node", "left")
    return labelled.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )
