"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tickloom.operators.lookup import lookup_join
from tickloom.session import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for undirected (node, neighbour) edges.

    An isolated node is represented by a self-loop. Each iteration merges every node into the
    minimum of itself and its neighbours. The first iteration orders nodes by name. Later ones use
    a pseudorandom order, which is expected to remove at least a quarter of the nodes each time,
    regardless of path length. Each component is labelled with an arbitrary one of its nodes.
    """
    mappings = []
    for iteration in count():
        edges = materialize_as_table(_symmetrize_edges(edges).distinct(), "edges")
        if mappings and edges.isEmpty():
            break
        representative = least(
            F.min(_node_sort_key("neighbour", iteration)),
            _node_sort_key("node", iteration),
        )
        mapping = materialize_as_table(
            edges.groupBy("node").agg(representative["name"].alias("component")),
            "merges",
        )
        mappings.append(mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", mapping), "neighbour", mapping
        )
        edges = edges.filter(col("node") < col("neighbour"))
    return reduce(
        lambda acc, earlier: _relabel_nodes(earlier, "component", acc),
        reversed(mappings),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reverse_edge)))


def _node_sort_key(node_col: str, seed: int) -> Column:
    rank = xxhash64(lit(seed), node_col) if seed else lit(0)
    return struct(rank.alias("rank"), col(node_col).alias("name"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(node_col, "new"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("new", node_col)).select(df.columns)
