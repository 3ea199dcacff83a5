"""Tests for top-k search on large count tiles with narrow integer types, against a dense reference."""

import numpy as np
import pyarrow as pa
import pytest

from reelkin.operators import counts, kernels, sparse
from tests.brute_force import Matrix
from tests.test_kernels import block, to_sorted_tuples
from tests.test_tile_costs import make_large_block, measure_peak_bytes


@pytest.fixture(params=[(4, 3), (64, 64)], ids=["wide stripes", "tall strips"])
def every_tile_is_large(request, monkeypatch):
    monkeypatch.setattr(counts, "MIN_SIDES", (1, 1))
    monkeypatch.setattr(counts, "_UNPACKED_ROWS", 37)
    monkeypatch.setattr(counts, "STRIPES", 2 * request.param[0])
    monkeypatch.setattr(counts, "MAX_DEPTH", 2 * request.param[0])
    monkeypatch.setattr(counts, "_MAX_STRIP_ROWS", request.param[1])


def make_mixed_magnitude_matrix(seed: int) -> Matrix:
    """Return duplicate, zero and isolated rows, plus rows whose dot products need 1, 2, 4 and 8 bytes."""
    rows = np.pad(Matrix.random(150, terms=200, seed=seed).counts, ((0, 0), (0, 2)))
    rows[5::9] *= 6
    rows[7::22] *= 300
    rows[:2, :3] = 60_001
    rows[10:18] = 0
    rows[10:18, -2:] = [
        [15, 0],
        [15, 0],
        [16, 0],
        [16, 0],
        [17, 0],
        [17, 0],
        [0, 1],
        [0, 2],
    ]
    return Matrix(rows)


def make_query_table(matrix: Matrix, row_slice: slice) -> pa.Table:
    table = block(Matrix(matrix.counts[row_slice], matrix.ids[row_slice]))
    return table.drop_columns("depth").append_column(
        "depth", [np.asarray(table["key"]) % 9]
    )


def expected_top_k(matrix: Matrix, queries: slice, candidates: slice) -> list[tuple]:
    candidate_ids = set(matrix.ids[candidates])
    return [
        (key, *match)
        for row, key in list(enumerate(matrix.ids))[queries]
        for match in [
            neighbor for neighbor in matrix.ranked(row) if neighbor[0] in candidate_ids
        ][: key % 9]
    ]


@pytest.mark.parametrize("seed", range(3))
def test_top_k_within_block_matches_brute_force(every_tile_is_large, seed):
    matrix = make_mixed_magnitude_matrix(seed)
    all_rows = slice(None)
    queries = make_query_table(matrix, all_rows)
    actual = kernels.best_per_query(queries, queries, both_ways=True)
    assert to_sorted_tuples(actual) == sorted(
        expected_top_k(matrix, all_rows, all_rows)
    )


@pytest.mark.parametrize("both_ways", [False, True])
@pytest.mark.parametrize(
    "sides", [np.s_[::2, 1::2], np.s_[:4, 4:], np.s_[4:, :4]], ids=str
)
def test_top_k_across_blocks_matches_brute_force(every_tile_is_large, sides, both_ways):
    matrix = make_mixed_magnitude_matrix(3)
    expected = expected_top_k(matrix, *sides) + (
        expected_top_k(matrix, *sides[::-1]) if both_ways else []
    )
    actual = kernels.best_per_query(
        *(make_query_table(matrix, side) for side in sides), both_ways=both_ways
    )
    assert to_sorted_tuples(actual) == sorted(expected)


@pytest.mark.parametrize(
    "rows",
    [
        np.hstack([np.ones((200, 1), int), np.eye(200, dtype=int)]),
        np.array([[3000 + row, 3000] for row in range(80)]),
    ],
    ids=["equal scores", "nearly equal scores"],
)
def test_score_bounds_preserve_ties(every_tile_is_large, rows):
    matrix, sides = Matrix(rows), np.s_[::2, 1::2]
    actual = kernels.best_per_query(
        *(make_query_table(matrix, side) for side in sides), both_ways=True
    )
    assert to_sorted_tuples(actual) == sorted(
        expected_top_k(matrix, *sides) + expected_top_k(matrix, *sides[::-1])
    )


def test_large_count_tile_avoids_floating_point_products(monkeypatch):
    left = make_large_block(2048, size=8)
    right = make_large_block(20_000, size=8)
    with monkeypatch.context() as patched:
        patched.setattr(counts, "MAX_DEPTH", 0)
        expected = to_sorted_tuples(kernels.best_per_query(left, right, both_ways=True))
    monkeypatch.delattr(sparse.TermIndex, "strips")
    assert (
        to_sorted_tuples(kernels.best_per_query(left, right, both_ways=True))
        == expected
    )


def test_skips_key_sort_without_ties_at_top_k_cutoff(every_tile_is_large, monkeypatch):
    original_lexsort, sort_sizes = np.lexsort, []
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: sort_sizes.append(len(keys[0])) or original_lexsort(keys),
    )
    matrix = Matrix(np.random.default_rng(0).integers(0, 50, (200, 12)))
    all_rows = slice(None)
    queries = make_query_table(matrix, all_rows)
    actual = to_sorted_tuples(kernels.best_per_query(queries, queries, both_ways=True))
    assert actual == sorted(expected_top_k(matrix, all_rows, all_rows))
    assert sum(sort_sizes) == 0


@pytest.mark.parametrize("noted", [0, 50])
def test_incremental_buffer_flushes_preserve_matches(
    every_tile_is_large, monkeypatch, noted
):
    monkeypatch.setattr(counts, "_NOTED_MATCHES", noted)
    matrix = make_mixed_magnitude_matrix(4)
    sides = np.s_[::2, 1::2]
    actual = kernels.best_per_query(
        *(make_query_table(matrix, side) for side in sides), both_ways=True
    )
    assert to_sorted_tuples(actual) == sorted(
        expected_top_k(matrix, *sides) + expected_top_k(matrix, *sides[::-1])
    )


def test_match_buffer_memory_is_proportional_to_top_k_size():
    table, depth = make_large_block(65_536, size=2), 6
    rows = np.arange(len(table))
    dots = np.ones(len(table), np.uint8)
    query_block, candidate_block = (
        counts._Block(table, np.full(len(table), depth)) for _ in range(2)
    )

    def accumulate_matches():
        for shift in range(30):
            query_block.note(candidate_block, rows, np.roll(rows, shift), dots)
        return query_block.winners(candidate_block)

    assert measure_peak_bytes(accumulate_matches) < 50 * depth * len(table)
