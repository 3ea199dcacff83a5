"""Tests for the per-tile similarity kernels."""

import numpy as np
import pyarrow as pa
import pytest

from reelkin.operators import kernels
from reelkin.operators.sparse import SparseRows, TermIndex
from tests.brute_force import Matrix, connected_components


@pytest.fixture(params=[7, 64, 2048], autouse=True)
def panel_rows(request, monkeypatch):
    monkeypatch.setattr(kernels, "PANEL_ROWS", request.param)


def block(matrix: Matrix, depth: int = 0) -> pa.Table:
    records = matrix.records()[::-1]
    return pa.Table.from_pylist(
        [
            {"key": key, "query": key, "vector": vector, "depth": depth}
            for key, vector in records
        ]
    )


def to_sorted_tuples(batches) -> list[tuple]:
    return sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())


@pytest.mark.parametrize("largest", [3, 40_001])
def test_dot_products_of_counts_are_exact(largest):
    counts = Matrix.random(150, terms=200).counts
    counts[:2, 0] = largest
    matrix = Matrix(counts)
    sparse = SparseRows(block(matrix).sort_by("key")["vector"])
    assert np.array_equal(TermIndex(sparse).dot_products(sparse), matrix.dots)


@pytest.mark.parametrize("depth", [1, 6, 40, 500])
@pytest.mark.parametrize("both_ways", [False, True])
def test_best_per_query_returns_top_k_candidates(depth, both_ways):
    matrix = Matrix.random(120, seed=depth)
    queries = block(matrix, depth)
    candidates = queries if both_ways else block(matrix)
    expected = [
        (key, *match)
        for row, key in enumerate(matrix.ids)
        for match in matrix.ranked(row)[:depth]
    ]
    assert to_sorted_tuples(
        kernels.best_per_query(queries, candidates, both_ways=both_ways)
    ) == sorted(expected)


def test_ranking_is_exact_beyond_float32_precision():
    matrix = Matrix(np.array([[3000 + row, 3000] for row in range(40)]))
    expected = [
        (key, *match)
        for row, key in enumerate(matrix.ids)
        for match in matrix.ranked(row)[:3]
    ]
    assert to_sorted_tuples(
        kernels.best_per_query(block(matrix, 3), block(matrix))
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", [1e-9, 0.5, 1.0])
def test_pair_threshold_is_inclusive(threshold):
    matrix = Matrix.random(120)
    table = block(matrix)
    assert to_sorted_tuples(
        kernels.pairs_above(table, table, threshold)
    ) == matrix.pairs(threshold)


def test_spanning_edges_preserve_connected_components():
    matrix = Matrix.random(120)
    table = block(matrix)
    components = connected_components(matrix.ids, matrix.pairs(0.85))
    expected = sorted((root, key) for key, root in components.items() if root != key)
    assert to_sorted_tuples(kernels.spanning_edges(table, table, 0.85)) == expected
