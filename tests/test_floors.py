"""Tests that score lower bounds prune a large top-k search without dropping any neighbors."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkin.functions.vectors import top_terms
from reelkin.operators import counts, kernels, neighbors, tiles
from tests.brute_force import Matrix
from tests.support import rows
from tests.test_counts import make_mixed_magnitude_matrix
from tests.test_kernels import block, to_sorted_tuples

MATRICES = {
    "mixed lengths": make_mixed_magnitude_matrix(5),
    "equal scores": Matrix(np.hstack([np.ones((120, 1), int), np.eye(120, dtype=int)])),
    "nearly equal scores": Matrix(np.array([[3000 + row, 3000] for row in range(120)])),
    "nothing in common": Matrix(np.eye(120, 110, dtype=int)),
}


@pytest.fixture
def every_search_is_large(monkeypatch):
    monkeypatch.setattr(neighbors, "MIN_FLOORED_VECTORS", 0, raising=False)
    monkeypatch.setattr(counts, "MIN_SIDES", (1, 1))
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 40)


def test_tiles_prune_candidates_before_final_ranking(spark, every_search_is_large):
    grouped_counts = np.zeros((320, 8, 6), int)
    rng = np.random.default_rng(0)
    grouped_counts[np.arange(320), np.arange(320) % 8] = rng.integers(1, 7, (320, 6))
    matrix = Matrix(grouped_counts.reshape(320, -1))
    with patch.object(
        neighbors, "keep_best", side_effect=neighbors.keep_best
    ) as keep_best_spy:
        assert rows(
            neighbors.top_k_neighbors(matrix.vectors(spark))
        ) == matrix.neighbors(5)
    # Without pruning, each of the eight blocks would return six matches per row.
    assert keep_best_spy.call_args.args[0].count() < 2 * 6 * 320


@pytest.mark.parametrize("batch_rows", [7, 10_000])
@pytest.mark.parametrize("name", MATRICES)
def test_lower_bounds_preserve_all_neighbors(
    spark, every_search_is_large, configure, name, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    matrix = MATRICES[name]
    assert rows(neighbors.top_k_neighbors(matrix.vectors(spark))) == matrix.neighbors(5)


@pytest.mark.parametrize("name", MATRICES)
def test_tile_keeps_matches_equal_to_lower_bound(every_search_is_large, name):
    matrix = MATRICES[name]
    table = (
        block(matrix, 6)
        .sort_by("key")
        .append_column("floor", [np.sort(matrix.scores)[:, -6]])
    )
    halves = (table.take(np.arange(offset, len(table), 2)) for offset in (0, 1))
    assert set(to_sorted_tuples(kernels.best_per_query(*halves, both_ways=True))) >= {
        (key, neighbor_id, score)
        for row, key in enumerate(matrix.ids)
        for neighbor_id, score in matrix.ranked(row)[:6]
        if (neighbor_id - key) % 2
    }


def test_vectors_with_same_top_terms_are_spread_across_partitions(spark):
    matrix = Matrix(np.hstack([np.full((160, 3), 5), np.eye(160, dtype=int)]))
    bounded_df = neighbors.with_score_lower_bounds(
        neighbors.limit_duplicate_vectors(matrix.vectors(spark), 6), 160
    )
    assert (
        max(
            size
            for _, size in bounded_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 40
    )


def test_top_terms_breaks_ties_by_index(spark):
    vectors = Matrix(np.array([[1, 3, 1, 3], [0, 0, 2, 0], [0, 0, 0, 0]])).vectors(
        spark
    )
    actual = vectors.orderBy("id").select(top_terms(F.col("vector"), 3)).collect()
    assert [terms for (terms,) in actual] == [[1, 3, 0], [2], []]
