"""Near-duplicate document detection using SimHash and bit-sliced Hamming distance.

Identical fingerprints are deduplicated first, so exact copies add no comparisons. Two fingerprints
within the Hamming radius differ in at most that many bit blocks (Manku, Jain and Das Sarma,
2007), so they share at least one bucket and no matching pair is missed. Within a bucket,
fingerprints are stored as bit planes, so one machine word updates 64 distances at once.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tickloom.llm.batches import Words, lengths_to_offsets, hash_texts
from tickloom.llm.columns import sanitize_text
from tickloom.llm.linking import (
    TILE_PAIR_KEYS,
    assign_tile_pairs,
    union_trees,
    with_component_ids,
)
from tickloom.operators.lookup import broadcast_if_small, lookup_join
from tickloom.session import repartition_for_parallelism, materialize_as_table

BITS = 64
LANES = 64
MAX_RADIUS = 15

# Use longer bucket keys when the expected number of unrelated fingerprints per bucket exceeds this.
_MAX_EXPECTED_BUCKET_ROWS = 1024
_BLOCK_BATCH_SIZE = 16_384
_SHINGLE_BATCH_SIZE = 131_072
_ALL_LANES_MASK = np.uint64(2**LANES - 1)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the XXH64 hashes of the space-joined shingles, including duplicates. Text
    shorter than `shingle_words` is one shingle; null text or text without words has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_fingerprints(texts, shingle_words).view(np.int64))

    return fingerprint(sanitize_text(text))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = 8192
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per document, or no rows for an empty corpus.

    Fingerprints are connected if they differ in at most `radius` bits, and `component_id` is the
    smallest doc_id in the connected component. Texts without words form one group. Rows with a
    duplicate or null doc_id are treated as regular documents, but null is never the smallest id.
    A task compares tiles of about `tile_rows` fingerprints at a time, regardless of bucket size.
    """
    return _assign_groups(docs, shingle_words, radius, tile_rows).drop("group")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = 8192
) -> DataFrame:
    """Keep one unchanged row with the smallest doc_id from each `simhash_groups` group.

    Only ids are shuffled, unless there are too many dropped ids to broadcast. Rows with a null or
    duplicate id cannot be identified by id alone, so they are fingerprinted again to select one.
    """
    groups = materialize_as_table(
        _assign_groups(docs, shingle_words, radius, tile_rows), "groups"
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    by_id = groups.groupBy("doc_id")
    id_stats = by_id.agg(count("*").alias("rows"), bool_or(is_canonical).alias("first"))
    is_ambiguous = col("doc_id").isNull() | (col("rows") > 1)
    id_stats = materialize_as_table(
        id_stats.filter(is_ambiguous | ~col("first")), "dropped"
    )

    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    excluded_ids = broadcast_if_small(id_stats.select("doc_id"))
    deduped_df = (
        packed_df.dropna(subset=["doc_id"])
        .join(excluded_ids, "doc_id", "left_anti")
        .select("row")
    )
    if not (
        ambiguous_ids := id_stats.filter("first").select(col("doc_id").alias("open_id"))
    ).isEmpty():
        candidates = packed_df.join(
            ambiguous_ids, col("doc_id").eqNullSafe(col("open_id")), "left_semi"
        )
        candidates = candidates.withColumn(
            "fingerprint", simhash("text", shingle_words)
        )
        candidates = lookup_join(
            candidates, groups.drop("doc_id").distinct(), ["fingerprint"]
        ).filter(is_canonical)
        selected_df = candidates.groupBy("group").agg(
            min_by("row", to_json("row")).alias("row")
        )
        deduped_df = deduped_df.union(selected_df.select("row"))
    return deduped_df.select("row.*")


def bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `radius` match under at least one."""
    for n_key_blocks in (1, 2, 3):
        n_blocks = radius + n_key_blocks
        if n_fingerprints <= _MAX_EXPECTED_BUCKET_ROWS << (
            BITS * n_key_blocks // n_blocks
        ):
            break
    bounds = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])]
    masks = [sum(subset) for subset in combinations(block_masks, n_key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints: `planes[bit, block]` holds that bit of a block's 64 fingerprints.

    The last block is padded with copies of the last fingerprint.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES), mode="edge")
    columns = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(columns, axis=1, bitorder="little").view(np.uint64)


def find_lanes_within_radius(
    planes: np.ndarray, queries: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare `queries[i]` with every lane of `blocks[i]`; return each (i, lane) within `radius`.

    Each lane has a bit-sliced counter, with its bits stored in separate words. The counter is
    initialized to overflow once the distance exceeds `radius`. A carry-save adder processes two
    planes per step, and a block is pruned once all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES_MASK * (initial_count >> pos & 1))
        for pos in range(width)
    ]
    overflow = np.zeros(len(queries), np.uint64)
    query_indices = np.arange(len(queries))
    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[plane][blocks] ^ -(queries >> plane & 1) for plane in (bit, bit + 1)
        )
        parity = low_diff ^ high_diff
        carry = low_diff & high_diff | parity & counter_bits[0]
        counter_bits[0] ^= parity
        for pos in range(1, width):
            counter_bits[pos], carry = (
                counter_bits[pos] ^ carry,
                counter_bits[pos] & carry,
            )
        overflow |= carry
        if bit % 8 == 6:
            active = np.flatnonzero(overflow != _ALL_LANES_MASK)
            state = (query_indices, queries, blocks, overflow, *counter_bits)
            query_indices, queries, blocks, overflow, *counter_bits = (
                values[active] for values in state
            )
    matches, lanes = np.nonzero(_unpack_bits(~overflow))
    return query_indices[matches], lanes


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    votes = np.zeros((len(texts), BITS), np.int64)
    for text_indices, shingles in _iter_shingle_batches(
        Words.of(pc.ascii_lower(texts)), shingle_words
    ):
        unique_indices, starts, counts = np.unique(
            text_indices, return_index=True, return_counts=True
        )
        hashes = hash_texts(shingles)
        for bit in range(BITS):
            set_bit_counts = np.add.reduceat(hashes >> bit & 1, starts).view(np.int64)
            votes[unique_indices, bit] += 2 * set_bit_counts - counts
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.uint64).ravel()


def _iter_shingle_batches(
    words: Words, width: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (text indices, shingles) in batches of bounded size."""
    separator = pa.scalar(" ", words.distinct.type)
    lengths = words.per_text()
    is_short = (lengths > 0) & (lengths < width)
    short_text_words = words.distinct.take(words.numbers[is_short[words.owners]])
    short_texts = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths[is_short]), short_text_words
    )
    yield np.flatnonzero(is_short), pc.binary_join(short_texts, separator)
    starts = words.window_starts(width)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_starts = starts[offset : offset + _SHINGLE_BATCH_SIZE]
        parts = (
            words.distinct.take(words.numbers[batch_starts + pos])
            for pos in range(width)
        )
        yield words.owners[batch_starts], pc.binary_join_element_wise(*parts, separator)


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize_as_table(
        docs.select("doc_id", fingerprint), "fingerprints"
    )
    nodes = doc_fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = materialize_as_table(
        nodes.agg(F.min("doc_id").alias("least_id")), "classes"
    )
    nodes = with_component_ids(
        nodes, _build_edges(nodes.select("node"), radius, tile_rows)
    )
    labelled_df = lookup_join(
        doc_fingerprints,
        nodes.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id", "group")


def _build_edges(nodes: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return (node, neighbour) edges that form the same components as all pairs within `radius`."""
    n_nodes = nodes.count()
    masks = bucket_masks(n_nodes, radius)
    bucket_keys = (xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks)
    bucketed_df = nodes.withColumn("bucket", explode(array(*bucket_keys)))
    # Most tile pairs are tiny, so batch many of them into each Python call.
    partition_rows = min(tile_rows, _MAX_EXPECTED_BUCKET_ROWS)
    n_partitions = math.ceil(n_nodes * len(masks) / partition_rows) + 1
    tile_pair_id = xxhash64(*TILE_PAIR_KEYS)
    tiled_df = assign_tile_pairs(bucketed_df, tile_rows).select(
        pmod(tile_pair_id, lit(n_partitions)).alias("room"),
        tile_pair_id.alias("meeting"),
        "side",
        "node",
    )
    partitions = repartition_for_parallelism(tiled_df, "room").groupBy("room")
    return partitions.applyInArrow(
        lambda table: _build_partition_edges(table, radius), "node long, neighbour long"
    )


def _build_partition_edges(table: pa.Table, radius: int) -> pa.Table:
    table = table.sort_by([("meeting", "ascending"), ("side", "ascending")])
    tile_pair_ids, sides, nodes = (
        table[name].to_numpy() for name in ("meeting", "side", "node")
    )
    fingerprints = nodes.view(np.uint64)
    planes = to_bit_planes(fingerprints)
    queries, blocks = _find_candidate_blocks(tile_pair_ids, sides)
    roots = np.arange(len(nodes))
    for offset in range(0, len(queries), _BLOCK_BATCH_SIZE):
        query_batch, block_batch = (
            values[offset : offset + _BLOCK_BATCH_SIZE] for values in (queries, blocks)
        )
        matches, lanes = find_lanes_within_radius(
            planes, fingerprints[query_batch], block_batch, radius
        )
        union_trees(
            roots,
            query_batch[matches],
            np.minimum(block_batch[matches] * LANES + lanes, len(nodes) - 1),
        )
    has_edge = nodes != nodes[roots]
    return pa.table({"node": nodes[has_edge], "neighbour": nodes[roots][has_edge]})


def _find_candidate_blocks(
    tile_pair_ids: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row with the blocks holding later rows of its tile or rows of the paired tile."""
    rows = np.arange(len(sides))
    targets = np.append(rows[sides >= 0], len(rows))
    starts = targets[np.searchsorted(targets, rows, side="right")]
    ends = np.searchsorted(tile_pair_ids, tile_pair_ids, side="right")
    counts = np.where(
        (sides <= 0) & (starts < ends), (ends - 1) // LANES - starts // LANES + 1, 0
    )
    queries = np.repeat(rows, counts)
    return (
        queries,
        np.arange(len(queries))
        + (starts // LANES - lengths_to_offsets(counts)[:-1])[queries],
    )
