"""Near-duplicate embedding detection by collision counting on sorted random projections.

Unit vectors are projected onto many random lines. Each projection is sorted, and vectors in a
window centred on a query collide with it (Huang et al., 2015). Similar pairs collide in most
projections and unrelated pairs in few, so cosine similarity is computed only for pairs that reach a
minimum collision count. That minimum is derived from the target recall at the threshold.

Exact duplicates are collapsed first. Very large labels are hashed into overlapping buckets by the
signs of additional projections, which keeps collision counting well below quadratic. The
probability that bucketing separates a similar pair counts against the same recall budget.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.linking import (
    TILE_PAIR_KEYS,
    assign_tile_pairs,
    union_trees,
    with_component_ids,
)
from tickloom.operators.lookup import lookup_join
from tickloom.session import repartition_for_parallelism, materialize_as_table

# Half-width of a query window, as a multiple of the distance at the similarity threshold.
_WINDOW_RADII = 1.75
_QUERY_BATCH_SIZE = 128
_MAX_SIGN_BITS = 30


@dataclass(frozen=True)
class LshPlan:
    """LSH parameters for finding any pair with cosine >= `threshold` with probability `recall`."""

    threshold: float = 0.93
    recall: float = 0.9999
    n_lines: int = 48
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and 0 < self.n_lines < 256
        ):
            raise ValueError(
                "threshold and recall must lie in (0, 1), and n_lines in 1 to 255"
            )

    @property
    def half_window(self) -> float:
        """The half-width of the collision window around a query."""
        return _WINDOW_RADII * math.sqrt(2 - 2 * self.threshold)

    @property
    def needed_collisions(self) -> int:
        """The highest collision cutoff that uses at most half of the false-negative budget.

        Under a Gaussian projection, a pair's difference is normally distributed with their distance
        as its standard deviation, so the collision count over independent projections is binomial.
        """
        p = math.erf(_WINDOW_RADII / math.sqrt(2))
        n = self.n_lines
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(miss_prob <= (1 - self.recall) / 2 for miss_prob in accumulate(pmf))

    def routings(self, sign_bits: int) -> int:
        """Return the number of hash tables needed for keys of `sign_bits` bits.

        Bucketing uses at most the other half of the false-negative budget.
        """
        if sign_bits == 0:
            return 1
        same_bucket_prob = (1 - math.acos(self.threshold) / math.pi) ** sign_bits
        return math.ceil(
            math.log((1 - self.recall) / 2) / math.log1p(-same_bucket_prob)
        )


def cluster_embeddings(
    vectors: DataFrame, plan: LshPlan = LshPlan(), tile_rows: int = 2048
) -> DataFrame:
    """Cluster near-duplicate vectors in (vec_id, embedding, label) rows.

    Returns (vec_id, n_links, component_id, kept) for every input row. Vectors with the same label
    and dimension are linked if their double-precision cosine similarity reaches the plan's
    threshold; pairs below it are never linked. `n_links` counts a vector's direct links, including
    exact duplicates. `component_id` is the smallest vec_id in the connected component, and that
    vector is marked `kept`.

    A row is never linked if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Rows with a duplicate or null vec_id are processed normally, but a null id
    is never the smallest id or kept. Other columns are ignored, and empty input returns no rows. A
    task holds about twice `tile_rows` vectors, regardless of label size.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    hashes = (
        xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in ("a", "b")
    )
    digest = when(is_valid, struct(*hashes)).alias("digest")
    hashed = vectors.select("vec_id", "label", "embedding", digest)
    valid_vectors = hashed.filter(col("digest").isNotNull())
    distinct_vectors = valid_vectors.groupBy("digest").agg(
        F.min("vec_id").alias("least_id"),
        count("*").alias("copies"),
        first("label").alias("label"),
        first("embedding").alias("embedding"),
    )
    distinct_vectors = materialize_as_table(
        distinct_vectors.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    tile_pairs = assign_tile_pairs(
        _assign_buckets(distinct_vectors, plan, tile_rows), tile_rows
    )
    groups = repartition_for_parallelism(tile_pairs, *TILE_PAIR_KEYS).groupBy(
        *TILE_PAIR_KEYS
    )
    schema = "node long, neighbour long, links long"
    edges = materialize_as_table(
        groups.applyInArrow(
            lambda tile_pair: _link_similar_vectors(tile_pair, plan), schema
        ),
        "vector-links",
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
    results = with_component_ids(distinct_vectors, edges).join(degrees, "node", "left")
    results = results.select("digest", n_links, "component_id")
    clustered = lookup_join(
        valid_vectors.select("vec_id", "digest"), results, ["digest"]
    ).drop("digest")
    invalid_singletons = hashed.filter(col("digest").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    is_representative = coalesce(col("vec_id") == col("component_id"), lit(False))
    return clustered.union(invalid_singletons).withColumn("kept", is_representative)


def _assign_buckets(
    distinct_vectors: DataFrame, plan: LshPlan, tile_rows: int
) -> DataFrame:
    """Emit each vector once per hash table, with its `bucket` and its keys in `earlier` tables."""
    with_length = distinct_vectors.withColumn("length", size("embedding"))
    sign_bits = _choose_sign_bits(count("*"), plan, tile_rows).alias("sign_bits")
    bits_by_group = with_length.groupBy("label", "length").agg(sign_bits)

    @arrow_udf("array<int>")
    def sign_keys_udf(embeddings: pa.Array, bits: pa.Array) -> pa.Array:
        return _compute_sign_keys(embeddings, bits.to_numpy(), plan)

    keyed = lookup_join(with_length, bits_by_group, ["label", "length"])
    keyed = keyed.withColumn("keys", sign_keys_udf("embedding", "sign_bits"))
    exploded = keyed.select("*", posexplode_outer("keys").alias("routing", "key"))
    return exploded.select(
        struct("label", "length", "routing", "key").alias("bucket"),
        "node",
        "copies",
        "embedding",
        F.slice("keys", 1, col("routing")).alias("earlier"),
    )


def _choose_sign_bits(n_vectors: Column, plan: LshPlan, tile_rows: int) -> Column:
    """Choose the number of sign bits that minimizes the estimated cost per vector.

    Each hash table shuffles the vector, which costs about as much as comparing it with one tile,
    and then counts collisions against its bucket.
    """
    bit_counts = range(_MAX_SIGN_BITS + 1)
    table_counts = lit([float(plan.routings(bits)) for bits in bit_counts])
    costs = transform(
        table_counts, lambda n, bits: n * (tile_rows + n_vectors / F.pow(2, bits))
    )
    return (array_position(costs, array_min(costs)) - 1).cast("int")


def _compute_sign_keys(
    embeddings: pa.Array, sign_bits: np.ndarray, plan: LshPlan
) -> pa.Array:
    keys = np.empty(len(embeddings), object)
    shapes = np.column_stack([embeddings.value_lengths(), sign_bits])
    for length, bits in np.unique(shapes, axis=0).tolist():
        rows = np.flatnonzero((shapes == (length, bits)).all(axis=1))
        unit_vectors = _normalize_vectors(embeddings.take(rows))
        normals = np.random.default_rng([plan.seed, 1]).normal(
            size=(plan.routings(bits), length, bits)
        )
        signatures = [
            (unit_vectors @ planes > 0) @ (1 << np.arange(bits)) for planes in normals
        ]
        keys[rows] = np.fromiter(
            np.column_stack(signatures).astype(np.int32), object, len(rows)
        )
    return pa.array(keys, pa.list_(pa.int32()))


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _link_similar_vectors(tile_pair: pa.Table, plan: LshPlan) -> pa.Table:
    """Return the link count and union-find root of each linked vector in a tile pair."""
    nodes, copies, sides = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "side")
    )
    unit_vectors = _normalize_vectors(tile_pair["embedding"].combine_chunks())
    earlier_keys = (
        tile_pair["earlier"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), -1)
    )
    directions = np.random.default_rng([plan.seed, 0]).normal(
        size=(plan.n_lines, unit_vectors.shape[1])
    )
    projections = directions @ unit_vectors.T
    queries = np.flatnonzero(sides <= 0)
    targets = np.flatnonzero(sides >= 0)
    index = _SortedProjections(projections[:, targets])
    min_collisions = plan.needed_collisions

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries[offset : offset + _QUERY_BATCH_SIZE]
        candidate_mask = (
            index.collisions(projections[:, query_batch], plan.half_window)
            >= min_collisions
        )
        if not sides.any():
            candidate_mask &= query_batch[:, None] < targets
        left, right = _verify_candidate_pairs(
            unit_vectors, query_batch, targets, candidate_mask, plan.threshold
        )
        # Count each pair only in the first hash table where it shares a bucket.
        for keys in earlier_keys.T:
            is_new = keys[left] != keys[right]
            left, right = left[is_new], right[is_new]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_trees(roots, left, right)
    return pa.table(
        {"node": nodes, "neighbour": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _verify_candidate_pairs(
    unit_vectors: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    candidate_mask: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate pairs with cosine >= `threshold`, using a single matrix product."""
    rows = candidate_mask.any(axis=1)
    columns = candidate_mask.any(axis=0)
    queries, targets = queries[rows], targets[columns]
    cosines = unit_vectors[queries] @ unit_vectors[targets].T
    left, right = np.nonzero(candidate_mask[rows][:, columns] & (cosines >= threshold))
    return queries[left], targets[right]


class _SortedProjections:
    """Index of vectors sorted along each projection, so a window maps to a range of ranks."""

    def __init__(self, projections: np.ndarray):
        self._sorted = np.sort(projections, axis=1)
        ranks = projections.argsort(axis=1).argsort(axis=1)
        self._ranks = ranks.astype(np.min_scalar_type(projections.shape[1]))

    def collisions(self, queries: np.ndarray, half_window: float) -> np.ndarray:
        """Count, per query and vector, the projections where the vector is in the query window."""
        counts = np.zeros((queries.shape[1], self._ranks.shape[1]), np.uint8)
        for values, ranks, centres in zip(self._sorted, self._ranks, queries):
            starts = np.searchsorted(values, centres - half_window, "left").astype(
                ranks.dtype
            )
            ends = np.searchsorted(values, centres + half_window, "right").astype(
                ranks.dtype
            )
            # Unsigned ranks below the start wrap around, so one comparison checks both bounds.
            counts += (ranks - starts[:, None] < (ends - starts)[:, None]).view(
                np.uint8
            )
        return counts
