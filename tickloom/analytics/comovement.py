"""Find each coin's most correlated peers and cluster coins by return correlation.

An exact result requires an all-pairs comparison, but coin pairs are never materialized as rows.
Coins are hash-partitioned into tiles of bounded size. Each task multiplies two tiles' return
matrices one day at a time and reduces the result to a few rows per coin before emitting it.
Memory per task depends only on the tile size, not on the number of coins or days.
"""

import math
from collections.abc import Callable, Iterator
from datetime import timedelta
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from tickloom.functions.numbers import floor_divide
from tickloom.functions.times import MINUTE, period_number
from tickloom.operators.components import connected_components
from tickloom.operators.lookup import lookup_join
from tickloom.operators.picking import top_n_per_key
from tickloom.session import materialize, repartition_for_parallelism

MAX_COINS_PER_TILE = 1024

_MIN_COINS_PER_TILE = 8
_PANEL_PERIODS = 288
_MIN_MOVE = 1e-12


class _CorrelationBlock(NamedTuple):
    """Correlation submatrix between the sorted symbols of two tiles, which may be the same tile."""

    rows: np.ndarray
    columns: np.ndarray
    correlations: np.ndarray
    on_diagonal: bool


def normalize_period_returns(
    returns: DataFrame, period: timedelta = 5 * MINUTE, min_returns: int = 30
) -> DataFrame:
    """Sum log returns per period and L2-normalize them per coin, returning (symbol, period, move).

    The dot product of two coins' `move` vectors is their uncentered correlation. Coins with fewer
    than `min_returns` returns or no price movement are excluded.
    """
    move = col("move")
    by_period = returns.groupBy(
        "symbol", period_number("event_timestamp", period).alias("period")
    )
    period_returns_df = materialize(
        by_period.agg(F.sum("log_return").alias("move"), count("*").alias("returns"))
    )
    is_eligible = (F.sum("returns") >= min_returns) & (F.max(F.abs(move)) > _MIN_MOVE)
    l2_norm = when(is_eligible, sqrt(F.sum(move * move)))
    norms_df = period_returns_df.groupBy("symbol").agg(l2_norm.alias("length"))
    joined_df = lookup_join(period_returns_df, norms_df.dropna(), ["symbol"])
    return materialize(
        joined_df.select("symbol", "period", (move / col("length")).alias("move"))
    )


def correlated_peers(
    moves: DataFrame, peers: int = 3, tile_coins: int = MAX_COINS_PER_TILE
) -> DataFrame:
    """Return each coin's most correlated peers, given the output of `normalize_period_returns`."""

    def select_top_peers(
        row_symbols: np.ndarray, column_symbols: np.ndarray, correlations: np.ndarray
    ) -> pd.DataFrame:
        top_indices = np.argsort(-correlations, axis=1, kind="stable")[:, :peers]
        candidates = {
            "symbol": np.repeat(row_symbols, top_indices.shape[1]),
            "peer": column_symbols[top_indices].ravel(),
            "correlation": np.take_along_axis(
                correlations, top_indices, axis=1
            ).ravel(),
        }
        return pd.DataFrame(candidates).dropna()

    def generate_candidates(block: _CorrelationBlock) -> Iterator[pd.DataFrame]:
        yield select_top_peers(block.rows, block.columns, block.correlations)
        if not block.on_diagonal:
            yield select_top_peers(block.columns, block.rows, block.correlations.T)

    candidates_df = _reduce_blocks(
        moves,
        tile_coins,
        generate_candidates,
        "symbol string, peer string, correlation double",
    )
    top_peers_df = top_n_per_key(
        candidates_df, ["symbol"], [desc("correlation"), "peer"], peers
    )
    return top_peers_df.select("symbol", "position", "peer", "correlation")


def comovement_groups(
    moves: DataFrame, min_correlation: float = 0.6, tile_coins: int = MAX_COINS_PER_TILE
) -> DataFrame:
    """Group coins into connected components, linking pairs at or above `min_correlation`.

    `moves` is the output of `normalize_period_returns`. Each block emits only a degree and a local
    component root per coin, so the row count stays bounded even if the graph is fully connected.
    """

    def find_local_components(block: _CorrelationBlock) -> Iterator[pd.DataFrame]:
        symbols, adjacency = _build_adjacency_matrix(block, min_correlation)
        degrees = adjacency.sum(axis=1)
        edges_pdf = pd.DataFrame(
            {
                "node": symbols,
                "neighbour": symbols[_find_component_roots(adjacency)],
                "links": degrees,
            }
        )
        yield edges_pdf if block.on_diagonal else edges_pdf[degrees > 0]

    edges_df = materialize(
        _reduce_blocks(
            moves,
            tile_coins,
            find_local_components,
            "node string, neighbour string, links long",
        )
    )
    components_df = connected_components(edges_df)
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    joined_df = lookup_join(components_df, groups_df, ["component"]).join(
        degrees_df, "node"
    )
    return joined_df.select(
        col("node").alias("symbol"), "group_id", "group_size", "links"
    )


def _reduce_blocks(
    moves: DataFrame,
    tile_coins: int,
    reducer: Callable[[_CorrelationBlock], Iterator[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """Apply `reducer` to every block on or above the diagonal of the correlation matrix."""
    symbols_df = moves.select("symbol").distinct()
    num_tiles = _count_tiles(moves.sparkSession, symbols_df.count(), tile_coins)
    symbol_index_df = symbols_df.withColumn(
        "tile", pmod(F.hash("symbol"), lit(num_tiles))
    ).withColumn(
        "seat", row_number().over(Window.partitionBy("tile").orderBy("symbol")) - 1
    )
    tile_symbols_df = symbol_index_df.groupBy("tile").agg(
        sort_array(collect_list("symbol")).alias("roster")
    )

    flat_index = col("seat") * _PANEL_PERIODS + pmod(
        "period", lit(_PANEL_PERIODS)
    ).cast("int")
    entry = struct(flat_index.alias("cells"), col("move").alias("moves"))
    panels_df = (
        moves.join(symbol_index_df, "symbol")
        .groupBy("tile", floor_divide(col("period"), _PANEL_PERIODS).alias("day"))
        .agg(collect_list(entry).alias("entries"))
        .select("tile", "day", "entries.cells", "entries.moves")
    )

    parts = tile_symbols_df.unionByName(panels_df, allowMissingColumns=True)
    replicated_df = parts.withColumn(
        "other", explode(sequence(lit(0), lit(num_tiles - 1)))
    )
    block = least("tile", "other").cast("long") * num_tiles + greatest("tile", "other")
    # Symbol-list rows have a null day, so they sort before the return panels in their block.
    partitioned_df = repartition_for_parallelism(
        replicated_df.withColumn("block", block), "block"
    )
    sorted_df = partitioned_df.sortWithinPartitions("block", "day", "tile")

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (record for batch in batches for record in batch.itertuples())
        for _, block_parts in groupby(records, attrgetter("block")):
            yield from reducer(_multiply(block_parts))

    return sorted_df.mapInPandas(reduce_partition, schema)


def _count_tiles(spark: SparkSession, coins: int, tile_coins: int) -> int:
    """Choose a tile count that bounds tile size and, for small inputs, targets one block per task."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tiles_for_parallelism = min(
        math.sqrt(2 * shuffle_partitions), coins / _MIN_COINS_PER_TILE
    )
    return math.ceil(max(1, coins / tile_coins, tiles_for_parallelism))


def _multiply(parts: Iterator) -> _CorrelationBlock:
    """Sum the matrix products of two tiles' return panels over the days present in both."""
    symbols_by_tile = {}
    correlations = 0.0
    previous_day = None
    previous_panel = None
    for part in parts:
        if part.roster is not None:
            symbols_by_tile[part.tile] = part.roster
            continue
        panel = np.zeros((len(symbols_by_tile[part.tile]), _PANEL_PERIODS))
        panel.flat[part.cells] = part.moves
        if len(symbols_by_tile) == 1:
            correlations += panel @ panel.T
        elif previous_day == part.day:
            correlations += previous_panel @ panel.T
        previous_day, previous_panel = part.day, panel

    row_symbols = symbols_by_tile[min(symbols_by_tile)]
    column_symbols = symbols_by_tile[max(symbols_by_tile)]
    correlations += np.zeros((len(row_symbols), len(column_symbols)))
    if len(symbols_by_tile) == 1:
        # Exclude self-correlations: NaN sorts last and never meets a threshold.
        np.fill_diagonal(correlations, np.nan)
    return _CorrelationBlock(
        row_symbols, column_symbols, correlations, on_diagonal=len(symbols_by_tile) == 1
    )


def _build_adjacency_matrix(
    block: _CorrelationBlock, min_correlation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's symbols and their adjacency matrix, thresholded at `min_correlation`."""
    is_correlated = block.correlations >= min_correlation
    if block.on_diagonal:
        return block.rows, is_correlated
    upper = np.pad(is_correlated, ((0, len(block.columns)), (len(block.rows), 0)))
    return np.concatenate([block.rows, block.columns]), upper | upper.T


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
