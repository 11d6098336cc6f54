"""Test that tiled correlation and connected components are independent of partitioning."""

import random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from tests.support.brute_force import group_rows
from tests.support.building import create_df
from tests.support.comparing import (
    assert_same_table,
    collect_records,
    run_named_sql,
    collect_tuples,
)
from tickloom.analytics import comovement
from tickloom.operators.components import connected_components
from tickloom.plans.inputs import Inputs

MOVES_SCHEMA = "symbol string, period long, move double"


@pytest.mark.parametrize("name", ["correlated_peers", "comovement_groups"])
def test_small_tile_size_matches_reference_sql(spark, sample, name):
    moves_df = comovement.normalize_period_returns(Inputs(spark, sample).returns())
    assert_same_table(
        getattr(comovement, name)(moves_df, tile_coins=5), run_named_sql(sample, name)
    )


def test_peers_without_overlapping_periods_have_zero_correlation(spark):
    rows = [
        ("A", 0, 1.0),
        ("B", 0, -1.0),
        ("D", 1000, 1.0),
        ("C", -5000, 1.0),
        ("E", 9000, 1.0),
    ]
    peers_df = comovement.correlated_peers(
        create_df(spark, MOVES_SCHEMA, rows), peers=4, tile_coins=1
    )
    assert collect_tuples(
        peers_df.filter("symbol = 'A'"), "position", "peer", "correlation"
    ) == [
        (1, "C", 0.0),
        (2, "D", 0.0),
        (3, "E", 0.0),
        (4, "B", -1.0),
    ]


def test_single_coin_has_no_peers_and_forms_singleton_group(spark):
    moves_df = create_df(spark, MOVES_SCHEMA, [("A", 0, 1.0)])
    assert comovement.correlated_peers(moves_df).isEmpty()
    assert collect_records(comovement.comovement_groups(moves_df)) == [
        {"symbol": "A", "group_id": "A", "group_size": 1, "links": 0}
    ]


def test_perfectly_correlated_coins_form_one_group(spark):
    moves_df = create_df(
        spark, MOVES_SCHEMA, [(f"C{coin:03}", 7, 1.0) for coin in range(300)]
    )
    groups_df = comovement.comovement_groups(moves_df, tile_coins=64)
    assert (
        collect_tuples(groups_df, "group_id", "group_size", "links")
        == [("C000", 300, 299)] * 300
    )


def test_matrix_multiplication_is_distributed_across_tasks(spark, monkeypatch):
    calls_per_partition = spark.sparkContext.accumulator(
        np.zeros(8), AddingAccumulatorParam(np.zeros(8))
    )
    original_multiply = comovement._multiply

    def multiply_spy(parts):
        calls_per_partition.add(np.eye(8)[TaskContext.get().partitionId()])
        return original_multiply(parts)

    monkeypatch.setattr(comovement, "_multiply", multiply_spy)
    moves_df = create_df(
        spark, MOVES_SCHEMA, [(f"C{coin}", coin % 7, 1.0) for coin in range(100)]
    )
    assert comovement.correlated_peers(moves_df).count() == 300
    assert np.count_nonzero(calls_per_partition.value) >= 4


def test_connected_components_handles_long_chains(spark):
    nodes = [f"N{i:03}" for i in range(150)]
    chains = [nodes[:100], random.Random(1).sample(nodes[100:149], 49), nodes[149:]]
    edges = [pair for chain in chains for pair in zip(chain, [*chain[1:], chain[-1]])]
    components_df = connected_components(
        create_df(spark, "node string, neighbour string", edges)
    )
    components = group_rows(
        collect_records(components_df, "node"), "component"
    ).values()
    assert [[row["node"] for row in rows] for rows in components] == [
        sorted(chain) for chain in chains
    ]
