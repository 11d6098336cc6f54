"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    ascii_lower,
    index_by_id,
    create_documents_df,
    generate_text,
    connected_components,
    read_texts,
    split_words,
)
from tickloom.llm import reports
from tickloom.llm.linking import TILE_PAIR_KEYS, assign_tile_pairs
from tickloom.llm.simhash import (
    to_bit_planes,
    bucket_masks,
    drop_near_duplicates,
    find_lanes_within_radius,
    simhash_groups,
)


def fingerprint(text: str | None) -> int:
    if not (words := split_words(ascii_lower(text))):
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*bit_strings)), 2
    )


def brute_force_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    return connected_components(
        {
            src: [
                dst
                for dst, dst_hash in fingerprints.items()
                if (src_hash ^ dst_hash).bit_count() <= radius
            ]
            for src, src_hash in fingerprints.items()
        }
    )


def generate_near_duplicate_chain(count: int) -> list[str]:
    """Return shuffled texts built by successive one-word edits, forming long similarity chains."""
    rng = random.Random(3)
    words = generate_text(1, 300).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def test_fingerprints_and_groups_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in read_texts(corpus).items()
    }
    assert index_by_id(reports.near_duplicate_texts(spark, corpus)) == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": root,
        }
        for doc_id, root in brute_force_components(fingerprints, 3).items()
    }


@pytest.mark.parametrize("radius, tile_rows", [(0, 8192), (1, 3), (3, 5), (3, 8192)])
def test_grouping_is_transitive_regardless_of_tile_size(spark, radius, tile_rows):
    texts = generate_near_duplicate_chain(300)
    groups = index_by_id(
        simhash_groups(
            create_documents_df(spark, texts), radius=radius, tile_rows=tile_rows
        )
    )
    expected = brute_force_components(dict(enumerate(map(fingerprint, texts))), radius)
    assert 1 < len(set(expected.values())) < len(texts)
    assert {doc_id: row["component_id"] for doc_id, row in groups.items()} == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 15])
def test_bit_sliced_hamming_distances_match_popcount(radius):
    rng = random.Random(radius)
    base_hash = rng.getrandbits(64)
    flips = (rng.sample(range(64), rng.randrange(radius + 3)) for _ in range(192))
    fingerprints = np.array(
        [base_hash ^ sum(1 << bit for bit in bits) for bits in flips], np.uint64
    )
    queries, blocks = np.divmod(np.arange(192 * 3), 3)
    hits, lanes = find_lanes_within_radius(
        to_bit_planes(fingerprints), fingerprints[queries], blocks, radius
    )
    expected = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert set(zip(queries[hits], blocks[hits] * 64 + lanes)) == set(zip(*expected))


@pytest.mark.parametrize("n_fingerprints, n_masks", [(0, 4), (10**9, 10), (10**11, 20)])
def test_at_least_one_mask_excludes_any_three_flipped_bits(n_fingerprints, n_masks):
    masks = bucket_masks(n_fingerprints, 3)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(5000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped == 0 for mask in masks)


def test_splits_skewed_bucket_and_covers_each_pair_once(spark):
    nodes_df = spark.range(600).select(
        col("id").alias("node"), lit("hot").alias("bucket")
    )
    side_counts_df = (
        assign_tile_pairs(nodes_df, 50)
        .groupBy(*TILE_PAIR_KEYS)
        .pivot("side", [-1, 0, 1])
        .count()
    )
    sizes = [row[-3:] for row in side_counts_df.fillna(0).collect()]
    assert max(map(sum, sizes)) < 150
    assert (
        sum(
            left * right + diagonal * (diagonal - 1) // 2
            for left, diagonal, right in sizes
        )
        == 600 * 599 // 2
    )


def test_deduplication_keeps_lowest_id_and_preserves_columns(spark):
    texts = [
        generate_text(1, 80),
        generate_text(2, 80),
        generate_text(1, 80).upper(),
        None,
        "",
    ]
    colliding_columns = {
        name: lit(name) for name in ("fingerprint", "component_id", "node", "row")
    }
    docs = create_documents_df(spark, texts, doc_id=[5, 6, -1, 9, 8]).withColumns(
        colliding_columns
    )
    assert index_by_id(drop_near_duplicates(docs)) == index_by_id(
        docs.filter("doc_id IN (6, -1, 8)")
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    seeds = [1, 1, 1, 1, 2, 3, 3, 4, 5]
    ids = [1, 1, 2, None, 2, None, None, None, 9]
    docs = create_documents_df(
        spark, [generate_text(seed, 80) for seed in seeds], doc_id=ids
    )
    deduplicated = sorted(drop_near_duplicates(docs).select("text", "doc_id").collect())
    min_id_by_seed = {1: 1, 2: 2, 3: None, 4: None, 5: 9}
    assert deduplicated == sorted(
        (generate_text(seed, 80), doc_id) for seed, doc_id in min_id_by_seed.items()
    )
    groups = Counter(simhash_groups(docs).select("doc_id", "component_id").collect())
    assert groups == Counter(zip(ids, map(min_id_by_seed.get, seeds)))
