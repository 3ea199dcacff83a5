"""Tokenization of text batches, and 64-bit hashing of words and word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    flatten_utf8,
)

BLANKS = " \t\n\v\f\r"

_NOT_BLANK = np.array([chr(byte) not in BLANKS for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``max_bytes`` bytes, eight bytes at a time."""
        sizes = np.clip(self.ends - self.starts, 0, max_bytes)
        block_counts = (sizes + 7) >> 3
        byte_offsets = 8 * concat_ranges(0, block_counts)
        remaining = np.repeat(sizes, block_counts) - byte_offsets
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1
        )
        values = uint64_view[np.repeat(self.starts, block_counts) + byte_offsets]
        values &= _LOW_BYTES[np.minimum(remaining, 8)]
        return np.add.reduceat(
            mix_hash(values + remaining.view(np.uint64) * _BASE),
            sizes_to_offsets(block_counts)[:-1],
        )

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a string array."""
        sizes = self.ends[indices] - self.starts[indices]
        word_bytes = self.data[concat_ranges(self.starts[indices], sizes)]
        return to_binary_array(word_bytes, sizes_to_offsets(sizes)).cast(pa.string())

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of word ranges within their texts, in code points."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        text_start = self.text_starts[np.searchsorted(self.bounds, first, "right") - 1]
        origin, start, end = (
            offset - np.searchsorted(continuations, offset)
            for offset in (text_start, self.starts[first], self.ends[last])
        )
        return start - origin, end - origin


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (``BLANKS``), preserving case and punctuation."""
    return _split(texts, _NOT_BLANK)


def fold_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase sequences of Unicode letters, digits and marks."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
    return _split(pc.utf8_lower(cleaned), _ALPHANUMERIC)


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Hash the n-grams of ``sizes`` words at ``starts``. Cost is independent of n-gram size."""
    powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), _INVERSE_BASE, np.uint64))
    prefix_sums = np.pad(np.cumsum(hashes * powers), (1, 0))
    return mix_hash(
        (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverses[starts]
    )


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each sliding window of ``width`` words, and the count per text."""
    counts = np.maximum(words.counts() - width + 1, 0)
    return concat_ranges(words.bounds[:-1], counts), counts


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def _split(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    data, text_starts = flatten_utf8(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))
