"""The similarity model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame

# Model defaults: recommendations per title, vocabulary size, and minimum document frequency.
NEIGHBORS = 5
VOCABULARY_SIZE = 5000
MIN_MOVIES_PER_TERM = 2

# "self" excludes an item from its own neighbor list. "first" excludes the top-ranked item, so an
# item appears in its own list when it ties with one that has a lower key.
Exclude = Literal["self", "first"]


@dataclass(frozen=True)
class Model:
    """Count vectors over one vocabulary and, once computed, every item's nearest neighbors.

    Attributes:
        key: The unique 64-bit key column of ``features``. Ties are broken by lowest key. It is
            ``id`` for a movie-level model, and a sequence number for one over all landed records.
        stop_words: The words removed from descriptions.
        vocabulary: ``term``, ``term_index``, ``occurrences`` and ``movies``. Its size is fixed
            in training, which makes it safe to collect and to broadcast.
        features: ``key``, ``name``, any other passthrough columns, ``tag_count`` and ``vector``.
        exclude: Which item to exclude from each neighbor list.
        neighbors: ``key``, ``rank``, ``neighbor_<key>`` and ``score``.
        neighbor_count: The number of ranks in ``neighbors``. Longer lists are scored on demand.
    """

    key: str
    stop_words: Sequence[str]
    vocabulary: DataFrame
    features: DataFrame
    exclude: Exclude = "self"
    neighbors: DataFrame | None = None
    neighbor_count: int = 0

    @property
    def vectors(self) -> DataFrame:
        """Each item's key and ``vector``."""
        return self.features.select(self.key, "vector")

    @cached_property
    def terms(self) -> list[str]:
        """The vocabulary terms in index order."""
        return self.per_term("term")

    def per_term(self, column: str) -> list:
        """Return a column of the vocabulary as a list in index order."""
        table = self.vocabulary.select("term_index", column).toArrow()
        return table.sort_by("term_index")[column].to_pylist()
