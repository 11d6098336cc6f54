"""Test LSH collision counting against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EMBEDDINGS, index_by_id, connected_components
from tickloom.llm import reports
from tickloom.llm.embedding_dedup import LshPlan, cluster_embeddings


def embedding_table(vectors, labels) -> pa.Table:
    columns = {
        "vec_id": range(len(vectors)),
        "embedding": list(vectors),
        "label": labels,
    }
    return pa.table(columns, EMBEDDINGS)


def brute_force_embedding_groups(table: pa.Table) -> dict[int, dict]:
    ids = table["vec_id"].to_numpy()
    labels = table["label"].to_numpy()
    unit_vectors = np.array(table["embedding"].to_pylist())
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    neighbours = {
        vec_id: ids[row].tolist() for vec_id, row in zip(ids.tolist(), adjacency)
    }
    return {
        vec_id: {
            "vec_id": vec_id,
            "n_links": len(neighbours[vec_id]) - 1,
            "component_id": root,
            "kept": vec_id == root,
        }
        for vec_id, root in connected_components(neighbours).items()
    }


def test_report_matches_brute_force(spark, sample, empty_corpus):
    expected = brute_force_embedding_groups(
        pq.read_table(f"{sample}/embeddings.parquet")
    )
    assert index_by_id(reports.near_duplicate_embeddings(spark, sample)) == expected
    assert reports.near_duplicate_embeddings(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("tile_rows", [8, 100, 2048])
def test_clusters_chains_and_duplicates_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 24))
    noisy = centroids[rng.integers(60, size=400)] + 0.27 * rng.normal(size=(400, 24))
    dense_cluster = centroids[0] + 0.05 * rng.normal(size=(40, 24))
    angles = np.linspace(0, 3, 12)[:, None]
    chain = np.cos(angles) * centroids[1] + np.sin(angles) * centroids[2]
    vectors = rng.permutation(
        np.vstack([noisy, dense_cluster, chain, 7 * noisy[:9], *[noisy[:3]] * 60])
    )
    table = embedding_table(
        vectors.astype(np.float32), (rng.random(len(vectors)) < 0.15).astype(int)
    )
    clusters_df = cluster_embeddings(spark.createDataFrame(table), tile_rows=tile_rows)
    assert index_by_id(clusters_df) == brute_force_embedding_groups(table)


@pytest.mark.parametrize("tile_rows", [16, 2048])
def test_meets_target_recall_at_threshold_without_false_positives(spark, tile_rows):
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.repeat([0.93001, 0.92999], 1000)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    embeddings_df = spark.createDataFrame(
        embedding_table(vectors.astype(np.float32), [0] * 4000)
    )
    rows = index_by_id(
        cluster_embeddings(embeddings_df, LshPlan(recall=0.9), tile_rows)
    )
    assert 890 <= sum(rows[i]["n_links"] for i in range(1000)) < 1000
    assert not any(rows[i]["n_links"] for i in range(1000, 2000))


def test_invalid_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    extreme = [[3e38, 3e38], [1e-44, 1e-44], [1.0, 1.0]]
    vectors = [*extreme, [1.0, 1.0, 0.0], *invalid, *[[1.0, 1.0]] * 3]
    labels = [1] * (len(vectors) - 3) + [None, None, 2]
    colliding_columns = {
        name: lit(name) for name in ("digest", "node", "kept", "n_links")
    }
    embeddings_df = spark.createDataFrame(embedding_table(vectors, labels)).withColumns(
        colliding_columns
    )
    rows = index_by_id(cluster_embeddings(embeddings_df))
    actual = [
        (rows[i]["n_links"], rows[i]["component_id"]) for i in range(len(vectors))
    ]
    assert actual == [(2, 0)] * 3 + [(0, i) for i in range(3, len(vectors))]


def test_rows_with_duplicate_or_null_ids_are_separate_vectors(spark):
    table = embedding_table(
        [[1.0, 0.0], [1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [-1.0, 0.0]], [1] * 5
    )
    table = table.set_column(0, "vec_id", pa.array([7, 7, None, 7, None]))
    row_counts = Counter(cluster_embeddings(spark.createDataFrame(table)).collect())
    singletons = {(7, 0, 7, True): 1, (None, 0, None, False): 1}
    assert row_counts == {(7, 2, 7, True): 2, (None, 2, 7, False): 1} | singletons
