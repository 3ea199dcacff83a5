"""Tests for graph algorithms against plain Python reference implementations."""

import random
from itertools import pairwise

import pytest

from reelkin.operators import graph, joins
from tests.brute_force import connected_components
from tests.support import make_df, rows

EDGE_SCHEMA = "id long, neighbor_id long"


def test_connected_components_handles_long_chain_hub_and_duplicate_edges(spark):
    nodes = random.Random(6).sample(range(-500, 500), 200)
    edges = [*pairwise(nodes[:100]), *((nodes[100], spoke) for spoke in nodes[101:190])]
    edges = 2 * [tuple(sorted(edge)) for edge in edges]
    result_df = graph.connected_components(make_df(spark, edges, "low long, high long"))
    assert rows(result_df) == sorted(
        pair
        for pair in connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_size_estimates_do_not_compound_over_salted_iterations(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    edges = [*pairwise(range(30)), *((100, spoke) for spoke in range(101, 130))]
    result_df = graph.connected_components(make_df(spark, edges, "low long, high long"))
    assert rows(result_df.groupBy("component").count()) == [(0, 29), (100, 29)]
    assert result_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20


def test_pagerank_splits_weight_evenly_across_outgoing_edges(spark):
    adjacency = {1: [2, 3], 2: [3], 3: [1], 4: [1, 2, 3], 5: []}
    weights = dict.fromkeys(adjacency, 1 / 5)
    for _ in range(7):
        next_weights = dict.fromkeys(adjacency, 0.15 / 5)
        for node, neighbors in adjacency.items():
            for target in neighbors or [node]:
                next_weights[target] += 0.85 * weights[node] / max(len(neighbors), 1)
        weights = next_weights
    edges = make_df(
        spark,
        [(node, neighbor) for node in adjacency for neighbor in adjacency[node]],
        EDGE_SCHEMA,
    )
    result_df = graph.pagerank(spark.range(1, 6), edges, iterations=7)
    assert dict(rows(result_df)) == pytest.approx(weights, rel=1e-12)


def test_pagerank_joins_one_row_per_node_regardless_of_degree(spark, monkeypatch):
    original_materialize = graph.materialize
    row_counts = []

    def materialize_spy(df):
        row_counts.append(df.count())
        return original_materialize(df)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges = [(node, (node + step) % 12) for node in range(12) for step in range(1, 6)]
    result_df = graph.pagerank(
        spark.range(12), make_df(spark, edges, EDGE_SCHEMA), iterations=2
    )
    assert dict(rows(result_df)) == pytest.approx(
        dict.fromkeys(range(12), 1 / 12), rel=1e-12
    )
    assert row_counts == [12]


def test_shortest_paths_minimize_hops_and_respect_edge_direction(spark):
    edges = make_df(
        spark, [*pairwise(range(15)), (0, 3), (14, 0), (99, 0)], EDGE_SCHEMA
    )
    expected = {0: 0, 1: 1, 2: 2} | {node: node - 2 for node in range(3, 15)}
    assert dict(rows(graph.shortest_path_lengths(spark.range(1), edges))) == expected
