"""Tests for the compute cost and memory usage of processing a tile."""

import subprocess
import sys
import tracemalloc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from reelkin.operators import kernels, sparse, tiles
from tests.brute_force import Matrix
from tests.test_kernels import block, to_sorted_tuples

PANEL_CELLS = kernels.PANEL_ROWS**2


def make_large_block(num_rows: int, dtype: type = np.int32, size: int = 30) -> pa.Table:
    """Return ``num_rows`` sparse vectors of ``size`` terms each, with little term overlap."""
    rng = np.random.default_rng(num_rows)
    keys = np.arange(num_rows)
    terms = np.int32(np.arange(size) * 100 + rng.integers(0, 100, (num_rows, size)))
    weights = rng.integers(1, 4, (num_rows, size)).astype(dtype)
    offsets = np.arange(num_rows + 1) * size
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values.ravel()) for values in (terms, weights)
    ]
    vectors = pa.StructArray.from_arrays(list_arrays, ["terms", "weights"])
    return pa.table(
        {"key": keys, "query": keys, "vector": vectors, "depth": np.full(num_rows, 3)}
    )


def measure_peak_bytes(run_kernel: Callable[[], Iterator[pa.RecordBatch]]) -> int:
    tracemalloc.start()
    try:
        sum(map(len, run_kernel()))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(params=[1, 1000], ids=["row by row", "whole strips"])
def small_strips(request, monkeypatch):
    monkeypatch.setattr(kernels, "PANEL_ROWS", 11)
    monkeypatch.setattr(sparse, "_CHUNK_CELLS", 150)
    monkeypatch.setattr(sparse, "_WIDE", request.param)


def test_weighted_score_ties_are_broken_by_key_across_strips(small_strips):
    matrix = Matrix(Matrix.random(150).counts * np.log(np.arange(2, 32)))
    matrix.scores, rows = matrix.scores.round(9), block(matrix, 6)
    actual = to_sorted_tuples(
        kernels.best_per_query(rows, rows, decimals=9, both_ways=True)
    )
    expected = [
        (key, *neighbor)
        for row, key in enumerate(matrix.ids)
        for neighbor in matrix.ranked(row)[:6]
    ]
    assert [(query, key, np.round(score, 9)) for query, key, score in actual] == sorted(
        expected
    )


def test_weighted_neighbor_search_does_not_materialize_full_dot_product_panel():
    rows = make_large_block(4096, np.float64)
    assert (
        measure_peak_bytes(lambda: kernels.best_per_query(rows, rows, 9, True))
        < 8 * PANEL_CELLS
    )


def test_bidirectional_neighbor_search_multiplies_blocks_once(
    small_strips, monkeypatch
):
    original_strips = sparse.TermIndex.strips
    strip_sizes = []

    def record_strip_sizes(index, others):
        for rows, dot_products in original_strips(index, others):
            strip_sizes.append(dot_products.size)
            yield rows, dot_products

    monkeypatch.setattr(sparse.TermIndex, "strips", record_strip_sizes)
    matrix = Matrix.random(160)
    blocks = [
        block(Matrix(matrix.counts[offset::2], matrix.ids[offset::2]), 6)
        for offset in (0, 1)
    ]
    expected = [
        (key, *neighbor)
        for row, key in enumerate(matrix.ids)
        for neighbor in [
            candidate for candidate in matrix.ranked(row) if (candidate[0] - key) % 2
        ][:6]
    ]
    assert to_sorted_tuples(kernels.best_per_query(*blocks, both_ways=True)) == sorted(
        expected
    )
    assert sum(strip_sizes) == 80 * 80 and max(strip_sizes) <= 150


@pytest.mark.parametrize("order", [1, -1], ids=["many queries", "many candidates"])
def test_large_block_is_unpacked_incrementally(order):
    def measure_peak(num_rows: int) -> int:
        blocks = [make_large_block(num_rows), make_large_block(100)][::order]
        return measure_peak_bytes(lambda: kernels.best_per_query(*blocks))

    assert (
        measure_peak(65_536) - measure_peak(16_384)
        < make_large_block(65_536).nbytes / 2
    )


def test_tile_is_not_duplicated_in_memory_during_scoring():
    rows, allocated_bytes = make_large_block(20_000), []
    is_left = np.arange(len(rows)) % 5 == 0
    rows = rows.append_column("_left", [is_left]).append_column("_right", [~is_left])

    class FakeGroupedData:
        def applyInArrow(self, run_tile, schema):
            batch_indices = np.split(np.arange(len(rows)), 4)
            return list(
                run_tile(
                    rows.take(indices).to_batches()[0] for indices in batch_indices
                )
            )

    def kernel(left, right):
        allocated_bytes.append(pa.total_allocated_bytes())
        yield len(left), len(right)

    baseline_bytes = pa.total_allocated_bytes()
    assert tiles.Tiling(None, None, 0, 0, FakeGroupedData()).map(kernel, "") == [
        (4000, 16_000)
    ]
    assert allocated_bytes[0] - baseline_bytes < 1.5 * rows.nbytes


def capture_kernel_inputs(*batches: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the left and right kernel inputs for a diagonal tile built from ``batches``."""

    def flag_both_sides(rows: pa.Table) -> pa.RecordBatch:
        flags = [np.ones(len(rows), bool)]
        return (
            rows.append_column("_left", flags)
            .append_column("_right", flags)
            .to_batches()[0]
        )

    class FakeGroupedData:
        def applyInArrow(self, run_tile, schema):
            return next(run_tile(map(flag_both_sides, batches)))

    return tiles.Tiling(None, None, 0, 0, FakeGroupedData()).map(
        lambda *blocks: [blocks], ""
    )


def test_downcasting_small_terms_and_counts_halves_memory_usage():
    rows = make_large_block(5000, size=40)
    left, right = capture_kernel_inputs(rows.slice(0, 3000), rows.slice(3000))
    assert left is right and left.get_total_buffer_size() < rows.nbytes / 2
    assert left["vector"].to_pylist() == rows["vector"].to_pylist()


@pytest.mark.parametrize(
    "weights", [[127, 128], [-129, 1], [32_768, 2**40], [0.1, 2.0]], ids=str
)
def test_batches_with_different_bit_widths_preserve_values(weights):
    term_lists = [[], [5], [32_768, 70_000]]
    vectors = [
        {"terms": terms, "weights": weights[: len(terms)]} for terms in term_lists
    ]
    rows = pa.table({"vector": vectors})
    left, _ = capture_kernel_inputs(*(rows.slice(offset, 1) for offset in range(3)))
    assert left["vector"].to_pylist() == vectors


def test_tile_udf_deserializes_without_package_installed():
    class PicklingGroupedData:
        def applyInArrow(self, run_tile, schema):
            return cloudpickle.dumps(run_tile)

    pickled_udf = tiles.Tiling(None, None, 0, 0, PicklingGroupedData()).map(
        kernels.best_per_query, ""
    )
    load_script = "import pickle, sys; sys.modules['reelkin'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", load_script], input=pickled_udf, check=True)


def test_pairs_are_emitted_once_across_strips(small_strips):
    matrix = Matrix.random(150)
    rows = block(matrix)
    assert to_sorted_tuples(kernels.pairs_above(rows, rows, 0.5)) == matrix.pairs(0.5)


def test_pair_search_does_not_materialize_full_dot_product_panel():
    rows = make_large_block(2048)
    assert (
        measure_peak_bytes(lambda: kernels.pairs_above(rows, rows, 0.5))
        < 4 * PANEL_CELLS
    )
