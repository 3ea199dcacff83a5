"""Per-task kernels that compute and reduce one tile of the similarity matrix.

Each kernel takes the tile's two row blocks and yields record batches. It multiplies the blocks in
strips that fit the CPU cache, prefilters cells by an approximate score with an error margin, and
makes the final selection on exact scores. For diagonal tiles, both blocks are the same object.
"""

import sys
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reelkin.operators.counts import best_matches, is_large_count_tile
from reelkin.operators.sparse import (
    SparseRows,
    TermIndex,
    cosine_scores,
    concat_ranges,
    fast_nonzero,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PANEL_ROWS = 2048
# Strip width in panels, large enough that even a rare term's posting list is worth gathering.
PANELS_PER_STRIP = 4
PAIR_SCHEMA = "low long, high long, dot double, score double"

# Upper bound on the error of single-precision scores.
_SCORE_MARGIN = 1e-6
_NUM_STRIPES = 32
_BELOW_ANY_SCORE, _ABOVE_ANY_SCORE = -1.0, 2.0


class _StripAxis(NamedTuple):
    """The rows or columns of a strip, with their positions in the key-sorted block."""

    places: slice
    keys: np.ndarray
    squared_norms: np.ndarray
    scale: np.ndarray


class _Panel(SparseRows):
    """Consecutive rows of a key-sorted block, starting at offset ``first``."""

    def __init__(self, table: pa.Table, first: int):
        super().__init__(table["vector"])
        self.first = first
        self.keys = np.asarray(table["key"])
        self.scale = self.inverse_norms().astype(np.float32)

    def side(self, rows: slice) -> _StripAxis:
        """Return a slice of the rows as a strip axis."""
        positions = slice(self.first + rows.start, self.first + rows.stop)
        return _StripAxis(
            positions, self.keys[rows], self.squared_norms[rows], self.scale[rows]
        )


class _Block:
    """One side of a tile, stored in Arrow format. Panels are unpacked on demand."""

    def __init__(self, table: pa.Table):
        self._table = table.select(["key", "vector"]).combine_chunks()
        self._by_key = np.argsort(np.asarray(table["key"]), kind="stable")

    def panels(self, size: int) -> Iterator[_Panel]:
        """Yield panels of up to ``size`` rows in key order."""
        for start in range(0, len(self._by_key), size):
            yield _Panel(self._table.take(self._by_key[start : start + size]), start)


class _TopKAccumulator:
    """The running top-k candidates for a block of queries. Candidates must arrive in key order."""

    def __init__(self, queries: pa.Table, num_candidates: int, decimals: int | None):
        queries = queries.select(["key", "query", "depth"]).sort_by("key")
        self._names = queries["query"].combine_chunks()
        self._decimals = decimals
        self._depths = np.asarray(queries["depth"], int).clip(0, num_candidates)
        self._margin = _SCORE_MARGIN + (0 if decimals is None else 10.0**-decimals)
        self._to_beat = np.where(self._depths > 0, _BELOW_ANY_SCORE, _ABOVE_ANY_SCORE)
        # Threshold an approximate score must exceed. Negative until the query's top k is full.
        self._floors = np.where(self._depths > 0, -1, np.inf).astype(np.float32)
        self._norms = np.zeros(len(queries))
        self._starts = np.cumsum(self._depths) - self._depths
        self._filled = np.zeros(len(queries), int)
        self._keys, self._scores = np.empty(self._depths.sum(), int), np.empty(
            self._depths.sum()
        )
        self._waiting, self._waiting_count = [], 0

    def offer(
        self, queries: _StripAxis, candidates: _StripAxis, dots: np.ndarray
    ) -> None:
        """Buffer the candidates that may enter the top k; ``dots`` has one row per query."""
        rows, columns = self._shortlist(queries, dots * candidates.scale)
        scores = _scores(dots, queries, candidates, rows, columns)
        self._norms[queries.places][rows] = np.sqrt(queries.squared_norms[rows])
        rows = rows + queries.places.start
        above_cutoff = np.flatnonzero(self._rounded(scores) > self._to_beat[rows])
        if len(above_cutoff):
            self._waiting.append(
                (
                    rows[above_cutoff],
                    candidates.keys[columns[above_cutoff]],
                    scores[above_cutoff],
                )
            )
            self._waiting_count += len(above_cutoff)
        if self._waiting_count > 4 * max(dots.shape):
            self.settle()

    def settle(self) -> None:
        """Merge the buffered candidates into the top k and raise the score thresholds."""
        if not self._waiting:
            return
        updated_rows = np.flatnonzero(
            np.bincount(np.concatenate([rows for rows, *_ in self._waiting]))
        )
        rows, keys, scores = map(
            np.concatenate, zip(self._held(updated_rows), *self._waiting)
        )
        self._waiting, self._waiting_count = [], 0

        # The sort is stable, so ties stay in key order.
        order = np.lexsort((-self._rounded(scores), rows))
        rows, keys, scores = rows[order], keys[order], scores[order]
        counts = np.bincount(rows)[updated_rows]
        ranks = concat_ranges(np.zeros_like(counts), counts)
        in_top_k = ranks < self._depths[rows]
        is_kth = ranks == self._depths[rows] - 1
        slots = self._starts[rows[in_top_k]] + ranks[in_top_k]
        self._keys[slots], self._scores[slots] = keys[in_top_k], scores[in_top_k]
        self._filled[updated_rows] = np.minimum(counts, self._depths[updated_rows])
        full_rows = rows[is_kth]
        self._to_beat[full_rows] = self._rounded(scores[is_kth])
        self._floors[full_rows] = (self._to_beat[full_rows] - self._margin).clip(
            0
        ) * self._norms[full_rows]

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield ``query``, ``key`` and ``score`` of the top-k candidates."""
        self.settle()
        for start, end in pairwise(
            [*range(0, len(self._names), PANEL_ROWS), len(self._names)]
        ):
            rows, keys, scores = self._held(np.arange(start, end))
            yield pa.record_batch(
                {"query": self._names.take(rows), "key": keys, "score": scores}
            )

    def _held(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slots = concat_ranges(self._starts[rows], self._filled[rows])
        return (
            np.repeat(rows, self._filled[rows]),
            self._keys[slots],
            self._scores[slots],
        )

    def _shortlist(
        self, queries: _StripAxis, approx_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells that may enter the top k, plus the first k if zeros may qualify."""
        thresholds = self._floors[queries.places]
        depths = self._depths[queries.places]
        has_capacity = thresholds < 0
        if not has_capacity.any():
            return fast_nonzero(
                approx_scores > thresholds.astype(approx_scores.dtype)[:, None]
            )
        lower_bounds = _kth_largest_lower_bound(
            approx_scores, depths
        ) - self._margin * np.sqrt(queries.squared_norms)
        thresholds = np.maximum(thresholds, lower_bounds)
        mask = approx_scores > thresholds.clip(0).astype(approx_scores.dtype)[:, None]
        mask_prefix = mask[:, : depths.max()]
        mask_prefix |= (
            np.arange(mask_prefix.shape[1])
            < np.where(has_capacity & (thresholds <= 0), depths, 0)[:, None]
        )
        return fast_nonzero(mask)

    def _rounded(self, scores: np.ndarray) -> np.ndarray:
        return scores if self._decimals is None else scores.round(self._decimals)


def best_per_query(
    queries: pa.Table,
    candidates: pa.Table,
    decimals: int | None = None,
    both_ways: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Return each query's top ``depth`` candidates, including zero scores; lower keys win ties.

    With ``both_ways``, every row is both a query and a candidate, and each dot product is reused
    for both directions.
    """
    if decimals is None and is_large_count_tile(queries, candidates, both_ways):
        return best_matches(queries, candidates, both_ways)
    accumulators = [_TopKAccumulator(queries, len(candidates), decimals)]
    if both_ways and queries is not candidates:
        accumulators.append(_TopKAccumulator(candidates, len(queries), decimals))
    for left_axis, right_axis, dots in _strip_products(queries, candidates):
        # On a diagonal tile, pairs within the strip's column range already occur in both orders.
        is_mirrored = (
            queries is candidates and left_axis.places.start >= right_axis.places.start
        )
        if left_axis.places.start == 0:
            accumulators[0].settle()
        accumulators[0].offer(left_axis, right_axis, dots)
        if both_ways and not is_mirrored:
            accumulators[-1].offer(right_axis, left_axis, dots.T)
    return (batch for acc in accumulators for batch in acc.batches())


def top_k_in_groups(groups: pa.ListArray, depth: int) -> pa.RecordBatch:
    """Return each member's top ``depth`` matches above its ``floor`` for a batch of small tiles."""
    members = groups.flatten()
    keys = np.asarray(members.field("key"))
    thresholds = np.asarray(members.field("floor"))
    vectors = SparseRows(members.field("vector"))
    results = []
    for start, end in pairwise(np.asarray(groups.offsets) - groups.offsets[0].as_py()):
        squared_norms = vectors.squared_norms[start:end]
        scores = cosine_scores(
            vectors.dots_among(start, end), squared_norms[:, None], squared_norms
        )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :depth]
        scores = np.take_along_axis(scores, top_indices, axis=1)
        mask = scores > thresholds[start:end, None]
        results.append(
            (mask.sum(axis=1), keys[start + top_indices[mask]], scores[mask])
        )
    sizes, *flat_arrays = map(np.concatenate, zip(*results))
    offsets = np.append(0, np.cumsum(sizes[sizes > 0]))
    list_arrays = (pa.ListArray.from_arrays(offsets, values) for values in flat_arrays)
    return pa.record_batch([keys[sizes > 0], *list_arrays], ["query", "keys", "scores"])


def pairs_above(
    left: pa.Table, right: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that score at least ``threshold``, with the lower key first."""
    for left_axis, right_axis, dots in _strip_products(left, right):
        row_thresholds = (
            np.sqrt(left_axis.squared_norms) * (threshold - _SCORE_MARGIN)
        ).astype(np.float32)
        rows, columns = fast_nonzero(dots * right_axis.scale > row_thresholds[:, None])
        if not len(rows):
            continue
        scores = _scores(dots, left_axis, right_axis, rows, columns)
        a = left_axis.keys[rows]
        b = right_axis.keys[columns]
        mask = (scores >= threshold) & (a < b if left is right else a != b)
        low = np.minimum(a, b)[mask]
        high = np.maximum(a, b)[mask]
        pair_dots = dots[rows[mask], columns[mask]].astype(np.float64)
        yield pa.record_batch(
            {"low": low, "high": high, "dot": pair_dots, "score": scores[mask]}
        )


def spanning_edges(
    left: pa.Table, right: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Link each row to the minimum key in its component of pairs scoring at least ``threshold``.

    Union-find preserves the tile's connectivity with at most one edge per row, regardless of the
    number of pairs.
    """
    keys = np.union1d(left["key"], right["key"])
    root = np.arange(len(keys))
    for pairs in pairs_above(left, right, threshold):
        a, b = (
            root[np.searchsorted(keys, pairs[endpoint])] for endpoint in ("low", "high")
        )
        while (roots_differ := a != b).any():
            a, b = a[roots_differ], b[roots_differ]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
            a, b = root[a], root[b]
    has_parent = root != np.arange(len(keys))
    yield pa.record_batch({"low": keys[root[has_parent]], "high": keys[has_parent]})


def score_summary(
    left: pa.Table, right: pa.Table, stride: int
) -> Iterator[pa.RecordBatch]:
    """Downsample a tile's pairwise scores to the median of every ``stride`` sorted values."""
    for left_panel, right_panel, dots in _panel_products(left, right):
        scores = cosine_scores(
            dots, left_panel.squared_norms[:, None], right_panel.squared_norms
        )
        if left_panel is right_panel:
            scores = scores[np.tri(left_panel.count, k=-1, dtype=bool)]
        yield pa.record_batch(
            {"score": np.sort(scores, axis=None)[stride // 2 :: stride]}
        )


def _strip_products(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[_StripAxis, _StripAxis, np.ndarray]]:
    """Yield dot products in short, wide strips, visiting each row's candidates in key order."""
    left_block = _Block(left)
    for right_panel in (left_block if left is right else _Block(right)).panels(
        PANELS_PER_STRIP * PANEL_ROWS
    ):
        index = TermIndex(right_panel)
        right_axis = right_panel.side(slice(0, right_panel.count))
        for left_panel in left_block.panels(PANEL_ROWS):
            if left is right and left_panel.first >= right_axis.places.stop:
                break
            for rows, dots in index.strips(left_panel):
                yield left_panel.side(rows), right_axis, dots


def _panel_products(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[_Panel, _Panel, np.ndarray]]:
    """Yield the dot products of each pair of panels exactly once."""
    left_block = _Block(left)
    for i, right_panel in enumerate(
        (left_block if left is right else _Block(right)).panels(PANEL_ROWS)
    ):
        index = TermIndex(right_panel)
        for left_panel in islice(
            left_block.panels(PANEL_ROWS), i if left is right else None
        ):
            yield left_panel, right_panel, index.dot_products(left_panel)
        if left is right:
            yield right_panel, right_panel, index.dot_products(right_panel)


def _scores(
    dots: np.ndarray,
    left: _StripAxis,
    right: _StripAxis,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    return cosine_scores(
        dots[rows, columns], left.squared_norms[rows], right.squared_norms[columns]
    )


def _kth_largest_lower_bound(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a lower bound on each row's k-th largest value, with k given by ``counts``.

    At least k cells in a row are as large as its k-th largest stripe maximum. The bound falls back
    to 0 if k exceeds the number of stripes.
    """
    height, width = values.shape
    num_stripes = min(_NUM_STRIPES, width)
    maxima = (
        values[:, : width - width % num_stripes]
        .reshape(height, num_stripes, -1)
        .max(axis=2)
    )
    lower_bounds = np.sort(maxima, axis=1)[
        np.arange(height), -counts.clip(1, num_stripes)
    ]
    return np.where(counts <= num_stripes, lower_bounds, 0)
