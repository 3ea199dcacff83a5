"""Benchmark decontamination using approximate word-level matching.

An item that allows k edits is split into k + 1 pieces, so any match contains at least one piece
unchanged. Documents are scanned for exact piece matches, and the words around each hit are verified
with bit-parallel edit distance (Myers 1999). The search finds every match within the edit budget
and does not shuffle document text.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import (
    sizes_to_offsets,
    chunk_batches,
    segment_ids,
    concat_ranges,
    make_text_udf,
)
from reelkin.llm.corpus import (
    fingerprint,
    select_id_and_text,
    join_narrow,
    unused_column_prefix,
    sanitized_text,
)
from reelkin.llm.words import Words, fold_words, mix_hash, rolling_hashes, windows
from reelkin.session import materialize_as_table

ERROR_PERCENT = 20
# Approximate size of each item block sent to the tasks. Every block costs one corpus scan.
BLOCK_BYTES = 16 << 20

_MIN_FILTER_BITS = 20
_WORDS_PER_CHUNK = 1 << 18
_MATCH_SCHEMA = "item_id long, distance long, start long, end long"


def find_leaks(
    docs: DataFrame, items: DataFrame, error_percent: int = ERROR_PERCENT
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair where the document contains the item's ``text``.

    Matching ignores case, punctuation and whitespace. Up to ``error_percent`` of an item's words,
    rounded down, may be inserted, deleted or substituted. Each row has the minimum edit
    ``distance`` and the ``start`` and ``end`` (exclusive) code point offsets of the first passage
    at that distance.

    Texts that are null or have no words never match, on either side. Items are deduplicated. Each
    row of ``docs`` is searched in full and reported independently, even with a null or duplicate
    ID. Other columns are ignored, and the result is empty if either input is empty.
    """
    return _find_leaks_by_key(
        "doc_id", select_id_and_text(docs), _split_item_blocks(items), error_percent
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, error_percent: int = ERROR_PERCENT
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, leaving the rest unchanged. IDs are ignored.

    The first item block is applied as a single-scan filter, regardless of how many rows match.
    Only matches from the remaining blocks need to be joined back to the documents.
    """
    first_block, *remaining_blocks = _split_item_blocks(items)
    if remaining_blocks:
        key_col = unused_column_prefix(docs)
        keyed = docs.withColumn(key_col, fingerprint(sanitized_text()))
        leaks = _find_leaks_by_key(
            key_col,
            keyed.select(key_col, sanitized_text()),
            remaining_blocks,
            error_percent,
        )
        docs = join_narrow(
            keyed, leaks.select(key_col).distinct(), key_col, "anti"
        ).drop(key_col)
    index = _PieceIndex(first_block.toArrow(), error_percent)
    leak_udf = make_text_udf(lambda texts: [index.leaking(texts)], "leaks boolean")
    return docs.filter(~leak_udf(sanitized_text())["leaks"])


def best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    # Bit vectors of vertical (v) and horizontal (h) +1/-1 deltas, one bit per distance matrix row.
    v_pos, v_neg = full_mask, 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _split_item_blocks(items: DataFrame) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more blocks of about ``BLOCK_BYTES``."""
    items = items.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    item_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(item_bytes / BLOCK_BYTES)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return [items.filter(block_id == block) for block in range(num_blocks)]


def _find_leaks_by_key(
    key: str, texts: DataFrame, blocks: list[DataFrame], error_percent: int
) -> DataFrame:
    """Find leaks in (``key``, ``text``) rows, holding one item block in memory at a time."""
    schema = f"{key} {dict(texts.dtypes)[key]}, {_MATCH_SCHEMA}"

    def search_block(block: DataFrame) -> DataFrame:
        index = _PieceIndex(block.toArrow(), error_percent)
        return texts.mapInArrow(lambda batches: index.search(batches, key), schema)

    materialized = [materialize_as_table(search_block(block)) for block in blocks[1:]]
    return reduce(lambda acc, df: acc.union(df), materialized, search_block(blocks[0]))


class _BloomFilter:
    """A probabilistic set of hashes that allows false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray):
        bits = max(len(hashes).bit_length() + 3, _MIN_FILTER_BITS)
        self._shift = 64 - bits
        self._marks = np.zeros(1 << bits, bool)
        self._marks[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        return self._marks[(hashes >> self._shift).view(np.int64)]


class _PieceIndex:
    """A search index for one item block, storing its words and its pieces by length and hash."""

    def __init__(self, items: pa.Table, error_percent: int):
        if not 0 <= error_percent < 100:
            raise ValueError("error_percent must be from 0 to 99.")
        words = fold_words(items["text"].combine_chunks())
        self._ids = items["item_id"]
        self._words = words.hashes()
        self._bounds = words.bounds
        self._sizes = words.counts()
        self._budgets = self._sizes * error_percent // 100

        piece_counts = np.where(self._sizes > 0, self._budgets + 1, 0)
        item = segment_ids(piece_counts)
        widths = self._sizes[item] // piece_counts[item]
        offsets = concat_ranges(0, piece_counts) * widths
        hashes = rolling_hashes(self._words, self._bounds[item] + offsets, widths)
        order = np.argsort(hashes)
        self._pieces = hashes[order]
        self._items = item[order]
        self._offsets = offsets[order]
        self._widths = np.unique(widths).tolist()
        self._words_before = sizes_to_offsets(self._sizes[self._items])

    @cached_property
    def _piece_sieve(self) -> _BloomFilter:
        return _BloomFilter(self._pieces)

    @cached_property
    def _word_sieve(self) -> _BloomFilter:
        return _BloomFilter(_hash_with_item(self._words, segment_ids(self._sizes)))

    def search(
        self, batches: Iterator[pa.RecordBatch], key: str
    ) -> Iterator[pa.RecordBatch]:
        """Search document batches and yield batches of leaks, each with its document's ``key``."""
        for chunk in chunk_batches(batches):
            words = fold_words(chunk["text"])
            if leaks := self._matches(words):
                doc, item, distance, start, end = map(np.array, zip(*leaks))
                ids = chunk[key].take(doc), self._ids.take(item).combine_chunks()
                names = [key, "item_id", "distance", "start", "end"]
                yield pa.record_batch(
                    [*ids, distance, *words.spans(start, end - 1)], names
                )

    def leaking(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that contain any item."""
        return np.isin(
            np.arange(len(texts)), [doc for doc, *_ in self._matches(fold_words(texts))]
        )

    def _matches(self, words: Words) -> list[tuple[int, ...]]:
        """Return ``(doc, item, distance, start, end)`` for each best match, using word offsets."""
        hashes = words.hashes()
        return [
            (doc, item, *match)
            for (doc, item), regions in self._regions(words, hashes).items()
            if (match := self._verify(item, hashes, regions))
        ]

    def _hits(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece indices and word offsets of exact piece matches, in bounded chunks."""
        for width in self._widths:
            starts, _ = windows(words, width)
            window_hashes = rolling_hashes(hashes, starts, width)
            is_candidate = self._piece_sieve.may_hold(window_hashes)
            starts, window_hashes = starts[is_candidate], window_hashes[is_candidate]
            low, high = (
                np.searchsorted(self._pieces, window_hashes, side)
                for side in ("left", "right")
            )
            chunk_ids = (
                np.cumsum(self._words_before[high] - self._words_before[low])
                // _WORDS_PER_CHUNK
            )
            for chunk in np.split(
                np.arange(len(chunk_ids)), np.flatnonzero(np.diff(chunk_ids)) + 1
            ):
                counts = high[chunk] - low[chunk]
                yield concat_ranges(low[chunk], counts), np.repeat(
                    starts[chunk], counts
                )

    def _regions(self, words: Words, hashes: np.ndarray) -> dict:
        """Return the candidate word ranges around each hit, keyed by document and item.

        A match can lose no more of an item's words than the edit budget, so ranges with too little
        overlap are pruned. This avoids verifying thousands of items at every occurrence of a
        phrase they all share.
        """
        regions = defaultdict(set)
        for piece, hit in self._hits(words, hashes):
            item = self._items[piece]
            doc = np.searchsorted(words.bounds, hit, "right") - 1
            aligned_start = hit - self._offsets[piece]
            max_edits = self._budgets[item]
            start = np.maximum(aligned_start - max_edits, words.bounds[doc])
            end = np.minimum(
                aligned_start + self._sizes[item] + max_edits, words.bounds[doc + 1]
            )
            region_ids = segment_ids(end - start)
            region_hashes = _hash_with_item(
                hashes[concat_ranges(start, end - start)], item[region_ids]
            )
            overlap = np.bincount(
                region_ids[self._word_sieve.may_hold(region_hashes)],
                minlength=len(item),
            )
            is_candidate = overlap >= self._sizes[item] - max_edits
            for row in np.stack([doc, item, start, end], axis=1)[is_candidate].tolist():
                regions[row[0], row[1]].add((row[2], row[3]))
        return regions

    def _verify(
        self, item: int, hashes: np.ndarray, regions: set
    ) -> tuple[int, int, int] | None:
        """Return the distance and word range of an item's best match, or None if over budget."""
        pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
        matches = []
        for start, end in _merge_regions(regions):
            distance, length = best_match(pattern, hashes[start:end].tolist())
            matches.append((distance, start, start + length))
        distance, start, end = min(matches)
        if distance > self._budgets[item]:
            return None
        _, length = best_match(pattern[::-1], hashes[start:end][::-1].tolist())
        return distance, end - length, end


def _hash_with_item(hashes: np.ndarray, item: np.ndarray) -> np.ndarray:
    return mix_hash(hashes + item.view(np.uint64))


def _merge_regions(regions: set) -> list[list[int]]:
    merged = []
    for start, end in sorted(regions):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
