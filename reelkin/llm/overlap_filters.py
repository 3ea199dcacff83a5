"""PPJoin+ filters (Xiao et al. 2008) and exact verification for one tile of ordered sets."""

import numpy as np

from reelkin.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges

SUFFIX_DEPTH = 2

_WORDS_PER_CHUNK = 1 << 20


class OrderedSets:
    """A batch of a few hundred sets, storing only their potentially shared tokens, rarest first."""

    def __init__(
        self,
        sizes: np.ndarray,
        prefix_lengths: np.ndarray,
        token_counts: np.ndarray,
        tokens: np.ndarray,
    ):
        vocabulary, self._ranks = np.unique(tokens, return_inverse=True)
        self._sizes = sizes
        self._bounds = sizes_to_offsets(token_counts)
        self._owners = segment_ids(token_counts)
        self._prefixes = prefix_lengths
        self._stride = len(vocabulary) + 1
        self._keys = self._owners * self._stride + self._ranks

    def links(
        self, a: np.ndarray, b: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set pairs ``(a[i], b[i])`` with Jaccard similarity of at least ``percent``."""
        min_overlap = -(-percent * (self._sizes[a] + self._sizes[b]) // (100 + percent))
        passes_length = np.minimum(self._sizes[a], self._sizes[b]) >= min_overlap
        a = a[passes_length]
        b = b[passes_length]
        min_overlap = min_overlap[passes_length]

        prefix_overlap = self._overlap(
            a, b, concat_ranges(self._bounds[:-1], self._prefixes)
        )
        candidates = np.flatnonzero(prefix_overlap > 0)
        # Depth 0 is the positional filter; the deeper pass is the suffix filter.
        for depth in (0, SUFFIX_DEPTH):
            upper_bound = prefix_overlap[candidates] + self._suffix_bound(
                a[candidates], b[candidates], depth
            )
            candidates = candidates[upper_bound >= min_overlap[candidates]]

        candidates = candidates[
            self._overlap(a[candidates], b[candidates], slice(None))
            >= min_overlap[candidates]
        ]
        return a[candidates], b[candidates]

    def _overlap(
        self, a: np.ndarray, b: np.ndarray, token_indices: np.ndarray | slice
    ) -> np.ndarray:
        """Return each pair's intersection size, counting only the tokens at ``token_indices``."""
        ranks = self._ranks[token_indices]
        bitsets = np.zeros((len(self._sizes), ranks.max() // 64 + 1), np.uint64)
        np.add.at(
            bitsets,
            (self._owners[token_indices], ranks // 64),
            1 << (ranks % 64).view(np.uint64),
        )
        overlap = np.zeros(len(a), np.int64)
        chunk_size = _WORDS_PER_CHUNK // bitsets.shape[1] + 1
        for start in range(0, len(a), chunk_size):
            chunk = slice(start, start + chunk_size)
            overlap[chunk] = np.bitwise_count(
                bitsets[a[chunk]] & bitsets[b[chunk]]
            ).sum(axis=1)
        return overlap

    def _suffix_bound(self, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound on suffix overlap by bisecting the suffixes ``depth`` times."""

        def compute_bound(a_low, a_high, b_low, b_high, depth: int) -> np.ndarray:
            if depth == 0:
                return np.minimum(a_high - a_low, b_high - b_low)
            a_mid = (a_low + a_high) // 2
            pivot = self._ranks.take(a_mid, mode="clip")
            b_mid = np.clip(self._position(b, pivot), b_low, b_high)
            left_bound = compute_bound(a_low, a_mid, b_low, b_mid, depth - 1)
            return left_bound + compute_bound(a_mid, a_high, b_mid, b_high, depth - 1)

        last_prefix_rank = self._ranks[self._bounds[:-1] + self._prefixes - 1]
        first_suffix_rank = np.minimum(last_prefix_rank[a], last_prefix_rank[b]) + 1
        a_low = self._position(a, first_suffix_rank)
        b_low = self._position(b, first_suffix_rank)
        return compute_bound(
            a_low, self._bounds[a + 1], b_low, self._bounds[b + 1], depth
        )

    def _position(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._keys, set_ids * self._stride + ranks)


def label_components(num_sets: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each set with the lowest index in its component, given the edges ``(a[i], b[i])``."""
    labels = np.arange(num_sets)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
