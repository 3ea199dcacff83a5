"""Sparse matrix multiplication within a single task."""

import copy
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with task closures so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dense multiplication is cheaper for terms that occur in more than this fraction of rows.
_DENSE_TERM_THRESHOLD = 1 / 10
_SEGMENT_SIZE = 16
# At this width and above, each row has enough products to amortize per-row NumPy calls.
_WIDE = 4096
# Products are accumulated in chunks that fit in the CPU cache.
_CHUNK_CELLS = 1 << 19
_FLOAT32_MAX_EXACT_INT = 1 << 24


class SparseRows:
    """An Arrow column of vectors, flattened into CSR-style arrays of (row, term) entries."""

    def __init__(self, vectors: pa.Array | pa.ChunkedArray):
        terms = pc.struct_field(vectors, "terms")
        weights = np.asarray(pc.list_flatten(pc.struct_field(vectors, "weights")))
        sizes = np.asarray(pc.list_value_length(terms))
        self.count = len(sizes)
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.rows = np.repeat(np.arange(self.count), sizes)
        self.terms = np.asarray(pc.list_flatten(terms), np.intp)
        self.weights = weights.astype(np.float64)
        self.holds_counts = np.issubdtype(weights.dtype, np.integer)
        self.squared_norms = np.bincount(self.rows, self.weights**2, self.count)

    def inverse_norms(self) -> np.ndarray:
        """Return the reciprocal of each row's L2 norm, or 0 for zero rows."""
        return 1 / np.sqrt(np.where(self.squared_norms > 0, self.squared_norms, np.inf))

    def normalized(self) -> "SparseRows":
        """Return the L2-normalized rows; zero rows stay zero."""
        unit_rows = copy.copy(self)
        unit_rows.weights = self.weights * self.inverse_norms()[self.rows]
        unit_rows.holds_counts = False
        unit_rows.squared_norms = np.sign(self.squared_norms)
        return unit_rows

    def dots_among(self, first: int, end: int) -> np.ndarray:
        """Return the pairwise dot products for a small row range ``[first, end)``."""
        entries = slice(self.offsets[first], self.offsets[end])
        terms, columns = np.unique(self.terms[entries], return_inverse=True)
        dense = np.zeros((end - first, len(terms)))
        dense[self.rows[entries] - first, columns] = self.weights[entries]
        return dense @ dense.T

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per vocabulary term."""
        weights = self.weights.astype(matrix.dtype)
        product = np.empty((self.count, matrix.shape[1]), matrix.dtype)
        for row, (start, end) in enumerate(zip(self.offsets, self.offsets[1:])):
            product[row] = weights[start:end] @ matrix[self.terms[start:end]]
        return product


class TermIndex:
    """An inverted index for computing dot products against many sparse rows at once.

    The few high-frequency terms are stored as a dense matrix. Long-tail terms use posting lists,
    stored in zero-padded segments of equal length because NumPy gathers those fastest.
    """

    def __init__(self, rows: SparseRows):
        self._rows = rows
        # An extra, empty term is the sentinel for term indices above the highest one indexed.
        doc_freqs = np.bincount(rows.terms, minlength=rows.terms.max(initial=0) + 2)
        is_dense = doc_freqs > max(_DENSE_TERM_THRESHOLD * rows.count, _SEGMENT_SIZE)
        self._dense_column = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = self._dense_part(rows, rows.terms, np.float64).T

        doc_freqs[is_dense] = 0
        segment_size = _SEGMENT_SIZE if rows.count < _WIDE else 2 * _SEGMENT_SIZE
        self._segments = -(-doc_freqs // segment_size)
        self._first_segment = np.cumsum(self._segments) - self._segments
        sparse_entries = np.flatnonzero(~is_dense[rows.terms])
        entries_by_term = sparse_entries[np.argsort(rows.terms[sparse_entries])]
        slots = concat_ranges(self._first_segment * segment_size, doc_freqs)
        self._holders = np.tile(
            np.arange(segment_size) % rows.count, (self._segments.sum(), 1)
        )
        self._weights = np.zeros(self._holders.shape)
        self._holders.flat[slots] = rows.rows[entries_by_term]
        self._weights.flat[slots] = rows.weights[entries_by_term]

    def dot_products(self, queries: SparseRows) -> np.ndarray:
        """Return one row of dot products per query. Results are exact for count vectors."""
        dots = np.empty(
            (queries.count, self._rows.count), _exact_dtype(self._rows, queries)
        )
        for rows, strip in self.strips(queries):
            dots[rows] = strip
        return dots

    def strips(self, queries: SparseRows) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the dot products in strips of consecutive rows, overwriting one shared buffer."""
        dtype = _exact_dtype(self._rows, queries)
        width = self._rows.count
        terms = queries.terms.clip(max=len(self._segments) - 1)
        query_dense = self._dense_part(queries, terms, dtype)
        dense = self._dense.astype(dtype, order="C")
        weights = self._weights.astype(dtype)
        counts = self._segments[terms]
        starts = self._first_segment[terms]
        ends = np.append(0, np.cumsum(counts))[queries.offsets]

        step = max(1, _CHUNK_CELLS // width)
        dots = np.empty((min(step, queries.count), width), dtype)
        for first, last in pairwise([*range(0, queries.count, step), queries.count]):
            strip = np.matmul(query_dense[first:last], dense, out=dots[: last - first])
            entries = slice(queries.offsets[first], queries.offsets[last])
            segments = concat_ranges(starts[entries], counts[entries])
            products = weights.take(segments, 0)
            products *= np.repeat(
                queries.weights[entries].astype(dtype), counts[entries]
            )[:, None]
            if width < _WIDE:
                indices = self._holders.take(segments, 0)
                indices += np.repeat(
                    (queries.rows[entries] - first) * width, counts[entries]
                )[:, None]
                np.add.at(strip.ravel(), indices.ravel(), products.ravel())
            else:
                segment_ranges = pairwise(
                    (ends[first : last + 1] - ends[first]).tolist()
                )
                for row, (start, end) in zip(strip, segment_ranges):
                    indices = self._holders.take(segments[start:end], 0)
                    np.add.at(row, indices.ravel(), products[start:end].ravel())
            yield slice(first, last), strip

    def _dense_part(
        self, rows: SparseRows, terms: np.ndarray, dtype: type
    ) -> np.ndarray:
        columns = self._dense_column[terms]
        dense_entries = np.flatnonzero(columns >= 0)
        dense = np.zeros((rows.count, self._dense_column.max() + 1), dtype)
        dense[rows.rows[dense_entries], columns[dense_entries]] = rows.weights[
            dense_entries
        ]
        return dense


def narrowed(batch: pa.RecordBatch) -> pa.Table:
    """Copy a batch, downcasting its terms and counts to the smallest integer types that fit."""
    # Copy because an incoming batch's columns share one buffer, which any of them would keep alive.
    batch = batch.take(np.arange(len(batch)))
    fields = {}
    for name in ("terms", "weights"):
        lists = pc.struct_field(batch["vector"], name)
        if pa.types.is_integer(lists.type.value_type):
            values = np.asarray(lists.flatten())
            lower_bound = min(values.min(initial=0), ~values.max(initial=0))
            lists = lists.cast(
                pa.list_(pa.from_numpy_dtype(np.min_scalar_type(lower_bound)))
            )
        fields[name] = lists
    vectors = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.table(batch).set_column(
        batch.schema.get_field_index("vector"), "vector", vectors
    )


def drain_to_table(chunks: list[pa.Table]) -> pa.Table:
    """Concatenate the chunks into one table and clear the input list."""
    table = pa.concat_tables(chunks, promote_options="permissive").combine_chunks()
    chunks.clear()
    return table


def cosine_scores(
    dots: np.ndarray, left_norms: np.ndarray, right_norms: np.ndarray
) -> np.ndarray:
    """Compute float64 cosine similarities from dot products and both sides' squared norms."""
    scale = np.sqrt(left_norms * right_norms)
    return np.divide(dots, scale, out=np.zeros_like(scale), where=scale > 0)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def fast_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` much faster by scanning eight booleans at a time in memory order."""
    order = "F" if np.isfortran(mask) else "C"
    flat = mask.ravel(order)
    if flat.size % 8:
        flat = np.concatenate([flat, np.zeros(-flat.size % 8, bool)])
    words = flat.view(np.uint64)
    word_indices = np.flatnonzero(words != 0)
    offsets = np.flatnonzero(words[word_indices].view(bool))
    return np.unravel_index(
        word_indices[offsets >> 3] * 8 + (offsets & 7), mask.shape, order
    )


def _exact_dtype(left: SparseRows, right: SparseRows) -> type:
    max_dot = np.sqrt(left.squared_norms.max() * right.squared_norms.max())
    is_exact = (
        left.holds_counts and right.holds_counts and max_dot < _FLOAT32_MAX_EXACT_INT
    )
    return np.float32 if is_exact else np.float64
