"""Top-k search over a large tile of count vectors, using exact dot products in narrow integers.

The dot product of two short texts fits in one byte, so a tile row stays in the CPU cache and is
scanned 32 or more cells at a time. Both sides are sorted by norm. Adjacent cells therefore have
nearly the same cosine denominator, and their maximum dot product bounds all their scores. Scores
are computed only for the few cells that those bounds cannot prune.

A row may have a ``floor``: a score that ``depth`` (k) candidates, across all tiles, are known to
reach. Matches below this lower bound cannot be in the row's top k and are pruned.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelkin.operators.sparse import (
    SparseRows,
    cosine_scores,
    concat_ranges,
    fast_nonzero,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows are multiplied one at a time, so indexing only pays off for tiles of at least this shape.
MIN_SIDES = (2048, 20_000)
# Stripes per row used to compute its bounds. This limits the k that can be bounded effectively.
STRIPES = 64
MAX_DEPTH = STRIPES // 2

_UNPACKED_ROWS = 1024
_NOTED_MATCHES = 1 << 18
_STRIP_BYTES = 1 << 21
_MAX_STRIP_ROWS = 64
_CACHE_LINE = 64
# Terms that occur in more than this fraction of rows are accumulated as dense byte rows.
_DENSE_SHARE = 1 / 32
# Rows with the same prefix of common terms reuse the partial sums of up to this many terms.
_SHARED_TERMS = 4
# Bounds are relaxed by this factor, a margin far larger than any rounding error.
_TOLERANCE_FACTOR = 1 - 1e-6
# All column bounds are recomputed when the row norm has grown by this factor.
_REFRESH_GROWTH = 1.005


class _SubBlock:
    """A subset of a block's rows, by ascending norm; ``places`` are their indices in the block."""

    def __init__(self, block: "_Block", indices: np.ndarray):
        self.block = block
        self.places = indices
        self.count = len(indices)
        self.norms = np.sqrt(block.squared_norms[indices])
        self.depths = block.depths[indices]
        self.width = self.count + -self.count % STRIPES

    def panels(self) -> Iterator[tuple[int, SparseRows]]:
        """Unpack rows in small batches (panels), yielding each with its start offset."""
        for start in range(0, self.count, _UNPACKED_ROWS):
            indices = self.places[start : start + _UNPACKED_ROWS]
            yield start, SparseRows(self.block.vectors.take(indices))


class _Block:
    """One side of a tile, with its rows' candidate matches from the other side."""

    def __init__(self, table: pa.Table, depths: np.ndarray):
        self.table = table.combine_chunks()
        self.depths = depths
        self.vectors = self.table["vector"]
        self.keys = np.asarray(table["key"])
        starts = range(0, len(table), _UNPACKED_ROWS)
        panels = (
            SparseRows(self.vectors.slice(start, _UNPACKED_ROWS)) for start in starts
        )
        panel_stats = [(panel.squared_norms, _beginnings(panel)) for panel in panels]
        self.squared_norms, self._beginnings = map(np.concatenate, zip(*panel_stats))
        # Invariant: each row has ``depth`` matches with dot product / match norm >= its floor.
        score_floors = (
            np.asarray(table["floor"]) if "floor" in table.column_names else 0
        )
        floors = score_floors * np.sqrt(self.squared_norms) * _TOLERANCE_FACTOR
        self.floors = np.where(depths > 0, floors, np.inf).astype(np.float32)
        self._filed = [(np.empty(0, np.int32),) * 2 + (np.empty(0, "u1"),)] * len(
            starts
        )
        self._noted, self._noted_count = [], 0

    def parts(self) -> list[_SubBlock]:
        """Partition rows by dot product byte width. Zero vectors match nothing and are skipped."""
        prefix_order = np.argsort(self._beginnings, kind="stable")
        order = prefix_order[
            np.argsort(self.squared_norms[prefix_order], kind="stable")
        ]
        splits = np.searchsorted(self.squared_norms[order], [1, 1 << 8, 1 << 16])
        return [
            _SubBlock(self, indices)
            for indices in np.split(order, splits)[1:]
            if len(indices)
        ]

    def note(
        self, other: "_Block", rows: np.ndarray, matches: np.ndarray, dots: np.ndarray
    ):
        """Buffer top-k candidates, flushing and pruning them when the buffer is full."""
        self._noted.append((rows.astype(np.int32), matches.astype(np.int32), dots))
        self._noted_count += len(rows)
        if self._noted_count > _NOTED_MATCHES:
            self._file(other)

    def winners(self, other: "_Block") -> Iterator[pa.RecordBatch]:
        """Yield each row's top k. Rows with no floor are padded with the lowest keys at score 0."""
        self._file(other)
        lowest_key_indices = np.argsort(other.keys, kind="stable")[: self.depths.max()]
        for panel_idx, candidates in enumerate(self._filed):
            rows, matches, dots = self._best(other, *candidates)
            start = panel_idx * _UNPACKED_ROWS
            depths = self.depths[start : start + _UNPACKED_ROWS]
            rows_to_pad = start + np.flatnonzero(
                np.bincount(rows - start, None, len(depths)) < depths
            )
            rows_to_pad = rows_to_pad[self.floors[rows_to_pad] == 0]
            if len(rows_to_pad):
                cells = (
                    rows_to_pad[:, None] * len(other.keys) + lowest_key_indices
                ).ravel()
                cells = np.setdiff1d(
                    cells, rows.astype(int) * len(other.keys) + matches
                )
                padding = (
                    *np.divmod(cells, len(other.keys)),
                    np.zeros(len(cells), dots.dtype),
                )
                padded = map(np.concatenate, zip((rows, matches, dots), padding))
                rows, matches, dots = self._best(other, *padded)
            scores = cosine_scores(
                dots, self.squared_norms[rows], other.squared_norms[matches]
            )
            query_ids = self.table["query"].take(rows).combine_chunks()
            yield pa.record_batch(
                {"query": query_ids, "key": other.keys[matches], "score": scores}
            )

    def _file(self, other: "_Block") -> None:
        """Flush buffered matches to their panels. Each retains at most twice its total depth."""
        if not self._noted:
            return
        buffered = tuple(map(np.concatenate, zip(*self._noted)))
        self._noted, self._noted_count = [], 0
        panel_ids = (buffered[0] // _UNPACKED_ROWS).astype(
            np.min_scalar_type(len(self._filed))
        )
        sizes = np.bincount(panel_ids)
        norms = np.sqrt(other.squared_norms)
        by_panel = np.split(np.argsort(panel_ids, kind="stable"), sizes.cumsum())
        for i in np.flatnonzero(sizes):
            old_and_new = zip(
                self._filed[i], (values[by_panel[i]] for values in buffered)
            )
            rows, matches, dots = map(np.concatenate, old_and_new)
            eligible = np.flatnonzero(
                dots >= self.floors.take(rows) * norms.take(matches)
            )
            self._filed[i] = rows[eligible], matches[eligible], dots[eligible]
            if (
                len(eligible)
                > 2 * self.depths[i * _UNPACKED_ROWS :][:_UNPACKED_ROWS].sum()
            ):
                self._filed[i] = self._best(other, *self._filed[i])

    def _best(
        self, other: "_Block", rows: np.ndarray, matches: np.ndarray, dots: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Select each row's top k by float32 score for speed. Break ties by exact score and key."""
        scores = cosine_scores(
            dots, self.squared_norms.take(rows), other.squared_norms.take(matches)
        )
        sort_keys = (rows.astype(np.int64) << 32) - scores.astype(np.float32).view(
            np.int32
        )
        local_rows = np.intp(rows % _UNPACKED_ROWS)
        depths = self.depths.take(rows)
        sizes = np.bincount(local_rows)
        cutoffs = (
            sizes.cumsum()[local_rows] - np.maximum(sizes[local_rows] - depths, 0) - 1
        )
        in_top_k = sort_keys <= np.sort(sort_keys)[cutoffs]

        tied = np.flatnonzero(
            in_top_k & (np.bincount(local_rows, in_top_k)[local_rows] > depths)
        )
        tied = tied[
            np.lexsort(
                (other.keys[matches[tied]], -scores[tied], np.uint16(local_rows[tied]))
            )
        ]
        ranks = np.arange(len(tied)) - np.searchsorted(rows[tied], rows[tied])
        in_top_k[tied] = ranks < depths[tied]
        selected = np.flatnonzero(in_top_k)
        return rows[selected], matches[selected], dots[selected]


class _CommonTermAccumulator:
    """Sums the dense rows of common terms, reusing any prefix shared with the previous sum."""

    def __init__(self, dense: np.ndarray):
        self._dense = list(dense)
        self._spare = list(_aligned_zeros(_SHARED_TERMS, dense.shape[1], dense.dtype))
        self._begun, self._totals = [], [None]

    def write(self, entries: list[tuple[int, int]], row: np.ndarray) -> None:
        """Fill ``row`` with the count-weighted sum of the given terms' dense rows."""
        prefix_len = len(self._begun)
        while entries[:prefix_len] != self._begun[:prefix_len]:
            prefix_len -= 1
        self._begun, self._totals = (
            entries[:_SHARED_TERMS],
            self._totals[: prefix_len + 1],
        )
        total = self._totals[-1]
        for i, (term, count) in enumerate(entries[prefix_len:], prefix_len):
            counts = self._dense[term]
            out = self._spare[i] if i < _SHARED_TERMS else row
            for addend in [counts] * count if count < 3 else [counts * count]:
                total = addend if total is None else np.add(total, addend, out)
            if out is not row:
                self._totals.append(total)
        if total is not row:
            row[:] = 0 if total is None else total


class _CountIndex:
    """Inverted index of a sub-block: dense rows for common terms, posting lists for the rest."""

    def __init__(self, sub_block: _SubBlock, terms: int):
        self.part = sub_block
        dtype = np.min_scalar_type(int(sub_block.norms[-1]))
        sizes = sum(
            np.bincount(panel.terms, minlength=terms) for _, panel in sub_block.panels()
        )
        is_common = (
            sizes
            > _DENSE_SHARE
            * _product_dtype(sub_block, sub_block).itemsize
            * sub_block.count
        )
        sizes[is_common] = 0
        dense = _aligned_zeros(is_common.sum(), sub_block.width, dtype)
        dense_row = np.cumsum(is_common) - 1
        self._holder_dtype = np.min_scalar_type(sub_block.count - 1)
        postings = np.empty(sizes.sum(), self._holder_dtype)
        counts = np.empty(sizes.sum(), dtype)
        ends = np.cumsum(sizes) - sizes
        for start, panel in sub_block.panels():
            indices = np.flatnonzero(is_common[panel.terms])
            dense[dense_row[panel.terms[indices]], start + panel.rows[indices]] = (
                panel.weights[indices]
            )
            indices = np.flatnonzero(~is_common[panel.terms])
            rare_terms = panel.terms[indices].astype(np.min_scalar_type(terms))
            indices = indices[np.argsort(rare_terms, kind="stable")]
            doc_freqs = np.bincount(rare_terms, minlength=terms)
            slots = concat_ranges(ends, doc_freqs)
            postings[slots], counts[slots] = (
                start + panel.rows[indices],
                panel.weights[indices],
            )
            ends += doc_freqs
        self._lists = [slice(*bounds) for bounds in pairwise([0, *ends.tolist()])]
        self._holders = self._by_term(postings)
        self._counts = counts
        self._dense = dense
        self._sizes = sizes
        self._common = is_common
        self._dense_row = dense_row

    def strips(self, sub_block: _SubBlock) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield dot products in strips of a few rows. Each strip is overwritten by the next."""
        dtype = _product_dtype(sub_block, self.part)
        width = self.part.width
        height = np.clip(_STRIP_BYTES // (width * dtype.itemsize), 1, _MAX_STRIP_ROWS)
        dots = _aligned_zeros(height, width, dtype)
        accumulator = _CommonTermAccumulator(self._dense.astype(dtype, copy=False))
        counts = self._by_term(self._counts.astype(dtype, copy=False))
        for offset, panel in sub_block.panels():
            terms = zip(
                self._common_terms(panel), self._rare_products(panel, counts, dtype)
            )
            for start, end in pairwise([*range(0, panel.count, height), panel.count]):
                for row, (common, rare) in zip(dots[: end - start], terms):
                    accumulator.write(common, row)
                    np.add.at(row, *rare)
                yield slice(offset + start, offset + end), dots[: end - start]

    def _by_term(self, values: np.ndarray) -> np.ndarray:
        # Joining bytes is several times faster than concatenating the equivalent small arrays.
        return np.array([values[span].tobytes() for span in self._lists], object)

    def _common_terms(self, panel: SparseRows) -> Iterator[list[tuple[int, int]]]:
        indices = np.flatnonzero(self._common[panel.terms])
        terms = self._dense_row[panel.terms[indices]]
        counts = panel.weights[indices].astype(int)
        entries = list(zip(terms.tolist(), counts.tolist()))
        for start, end in pairwise(np.searchsorted(indices, panel.offsets).tolist()):
            yield entries[start:end]

    def _rare_products(
        self, panel: SparseRows, counts: np.ndarray, dtype: np.dtype
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield column indices and partial products per row. Only counts above 1 are multiplied."""
        indices = np.flatnonzero(self._sizes[panel.terms])
        terms = panel.terms[indices]
        weights = panel.weights[indices].astype(dtype)
        postings = self._holders[terms].tolist()
        posting_counts = counts[terms].tolist()
        bounds = np.searchsorted(indices, panel.offsets)
        repeated = np.flatnonzero(weights > 1)
        offsets_in_row = repeated - bounds[panel.rows[indices[repeated]]]
        factors = list(zip(offsets_in_row.tolist(), weights[repeated]))
        factor_ranges = pairwise(np.searchsorted(repeated, bounds).tolist())
        for (start, end), factor_range in zip(pairwise(bounds.tolist()), factor_ranges):
            products = posting_counts[start:end]
            for i, factor in factors[slice(*factor_range)]:
                products[i] = np.frombuffer(products[i], dtype) * factor
            columns = np.frombuffer(b"".join(postings[start:end]), self._holder_dtype)
            yield columns.astype(np.intp), np.frombuffer(b"".join(products), dtype)


class _RowScan:
    """Finds the top-k candidates for each row of a strip."""

    def __init__(self, rows: _SubBlock, columns: _SubBlock):
        self._rows, self._columns = rows, columns
        norms = np.pad(columns.norms, (0, columns.width - columns.count), "edge")
        norms = norms.reshape(STRIPES, -1)
        self._shortest = norms[:, 0].copy()
        self._longest = norms[:, -1].copy()

    def scan(self, span: slice, dots: np.ndarray) -> None:
        """Collect candidates, using each row's k-th best stripe maximum as a top-k lower bound."""
        block = self._rows.block
        indices = self._rows.places[span]
        stripes = dots.reshape(len(dots), STRIPES, -1)
        maxima = stripes.max(axis=2)
        lower_bounds = np.sort(maxima / self._longest)[
            np.arange(len(dots)), -self._rows.depths[span]
        ]
        floors = block.floors[indices] = np.maximum(
            block.floors[indices], lower_bounds * _TOLERANCE_FACTOR
        )
        min_dots = np.ceil(floors[:, None] * self._shortest).clip(1)
        rows, stripe_ids = np.nonzero(maxima >= min_dots)
        hits, offsets = fast_nonzero(
            stripes[rows, stripe_ids]
            >= min_dots[rows, stripe_ids, None].astype(dots.dtype)
        )
        rows = rows[hits]
        columns = stripe_ids[hits] * stripes.shape[2] + offsets
        matches = self._columns.places[columns]
        block.note(self._columns.block, indices[rows], matches, dots[rows, columns])


class _ColumnScan:
    """Finds the top-k candidates for each column, scanning rows in ascending norm order."""

    def __init__(self, rows: _SubBlock, columns: _SubBlock):
        self._rows, self._columns = rows, columns
        # Track each column's best lower bounds from distinct strips, in ascending order.
        within_depth = np.arange(columns.depths.max()) < columns.depths[:, None]
        self._reached = np.where(
            within_depth, columns.block.floors[columns.places, None], np.inf
        )
        self._shortest, self._beaten = 0.0, None

    def scan(self, span: slice, dots: np.ndarray) -> None:
        """Collect candidates from columns whose strip maximum exceeds their pruning threshold."""
        block = self._columns.block
        norms = self._rows.norms[span]
        if norms[0] > _REFRESH_GROWTH * self._shortest:
            self._shortest = norms[0]
            self._beaten = self._largest_beaten(self._reached[:, 0], dots.dtype)
        maxima = dots.max(axis=0)[: self._columns.count]
        columns = np.flatnonzero(maxima > self._beaten)
        previous_bounds = self._reached.take(columns, 0).T.copy()
        bounds = np.maximum(
            previous_bounds,
            maxima[columns] * (_TOLERANCE_FACTOR / norms[-1]),
            dtype=np.float32,
        )
        np.minimum(bounds[:-1], previous_bounds[1:], out=bounds[:-1])
        self._reached[columns] = bounds.T
        indices = self._columns.places[columns]
        block.floors[indices] = bounds[0]
        thresholds = self._beaten[columns] = self._largest_beaten(bounds[0], dots.dtype)

        candidate_dots = dots.take(columns, 1, mode="clip")
        cells = np.flatnonzero(candidate_dots > thresholds)
        rows = cells // max(len(columns), 1)
        queries = indices[cells - rows * len(columns)]
        matches = self._rows.places[span][rows]
        block.note(self._rows.block, queries, matches, candidate_dots.take(cells))

    def _largest_beaten(self, floors: np.ndarray, dtype: np.dtype) -> np.ndarray:
        return (
            (np.ceil(floors * self._shortest) - 1)
            .clip(0, np.iinfo(dtype).max)
            .astype(dtype)
        )


def is_large_count_tile(
    queries: pa.Table, candidates: pa.Table, both_ways: bool
) -> bool:
    """Return whether a tile is large, has only count weights, and stays within ``MAX_DEPTH``."""
    tables = sorted((queries, candidates), key=len)
    if any(len(table) < min_rows for table, min_rows in zip(tables, MIN_SIDES)):
        return False
    query_tables = tables if both_ways else [queries]
    return all(map(_has_count_weights, tables)) and all(
        map(_is_within_max_depth, query_tables)
    )


def best_matches(
    queries: pa.Table, candidates: pa.Table, both_ways: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``depth`` matches, for tiles that pass :func:`is_large_count_tile`."""

    def build_block(table: pa.Table, is_query: bool) -> _Block:
        depths = (
            np.asarray(table["depth"], int).clip(0)
            if is_query
            else np.zeros(len(table), int)
        )
        return _Block(table, depths)

    left = build_block(queries, True)
    right = left if queries is candidates else build_block(candidates, both_ways)
    num_terms = 1 + max(
        pc.max(_flatten_vector_field(table, "terms")).as_py()
        for table in (queries, candidates)
    )
    sub_blocks = left.parts()
    pairs = combinations_with_replacement(sub_blocks, 2) if left is right else None
    probes_by_build_side = defaultdict(list)
    for pair in pairs or product(sub_blocks, right.parts()):
        smaller, larger = sorted(pair, key=lambda sub_block: sub_block.count)
        probes_by_build_side[larger].append(smaller)
    for larger, probe_blocks in probes_by_build_side.items():
        _match_sub_blocks(probe_blocks, larger, num_terms)
    if left.depths.any():
        yield from left.winners(right)
    if right is not left and right.depths.any():
        yield from right.winners(left)


def add_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``floor``: each row's ``depth``-th best score within its batch, or 0 if unavailable."""
    for batch in batches:
        rows = pa.table(batch)
        floors = np.zeros(len(batch))
        if _has_count_weights(rows) and _is_within_max_depth(rows):
            rows = rows.drop_columns("query").append_column(
                "query", [np.arange(len(rows))]
            )
            depths = np.asarray(rows["depth"])
            floors[(depths > 0) & (depths <= len(rows))] = 1
            for matches in best_matches(rows, rows, both_ways=True):
                np.minimum.at(
                    floors, np.asarray(matches["query"]), np.asarray(matches["score"])
                )
        yield batch.append_column("floor", pa.array(floors))


def _match_sub_blocks(
    probe_blocks: list[_SubBlock], columns: _SubBlock, terms: int
) -> None:
    """Index ``columns`` once, probe it once per sub-block, and collect matches per query side."""
    index = _CountIndex(columns, terms)
    for rows in probe_blocks:
        scans = [_RowScan(rows, columns)] if rows.depths.any() else []
        if rows is not columns and columns.depths.any():
            scans.append(_ColumnScan(rows, columns))
        for span, dots in index.strips(rows):
            for scan in scans:
                scan.scan(span, dots)


def _product_dtype(left: _SubBlock, right: _SubBlock) -> np.dtype:
    """Return the narrowest dtype for the norm product, which bounds all partial dot products."""
    return np.min_scalar_type(int(left.norms[-1] * right.norms[-1] / _TOLERANCE_FACTOR))


def _beginnings(panel: SparseRows) -> np.ndarray:
    """Pack each row's leading terms and counts into a sort key that groups shared prefixes."""
    entries = np.append(
        panel.terms.clip(max=1023) * 8 + panel.weights.clip(max=7).astype(int), 0
    )
    indices = panel.offsets[:-1, None] + np.arange(_SHARED_TERMS)
    prefixes = entries[np.where(indices < panel.offsets[1:, None], indices, -1)]
    return np.ravel_multi_index(prefixes.T, (1024 * 8,) * _SHARED_TERMS)


def _has_count_weights(table: pa.Table) -> bool:
    weights = _flatten_vector_field(table, "weights")
    if not pa.types.is_integer(weights.type) or len(weights) == 0:
        return False
    return pc.min(weights).as_py() >= 1 and pc.max(weights).as_py() < 1 << 16


def _is_within_max_depth(table: pa.Table) -> bool:
    return pc.max(table["depth"]).as_py() <= MAX_DEPTH


def _flatten_vector_field(table: pa.Table, field: str) -> pa.ChunkedArray:
    return pc.list_flatten(pc.struct_field(table["vector"], field))


def _aligned_zeros(height: int, width: int, dtype: np.dtype) -> np.ndarray:
    """Return a cache-line-aligned zero matrix, so that SIMD accesses do not cross cache lines."""
    size = height * width * dtype.itemsize
    buffer = np.zeros(size + _CACHE_LINE, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE
    return buffer[start : start + size].view(dtype).reshape(height, width)
