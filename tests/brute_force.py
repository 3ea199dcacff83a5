"""Brute-force similarity on a dense matrix, used as a reference for the distributed code."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

VECTOR_SCHEMA = "id long, vector struct<terms: array<int>, weights: array<int>>"


class Matrix:
    """Pairwise cosine similarities for rows of term counts, ordered by ascending id."""

    def __init__(self, counts: np.ndarray, ids: list[int] | None = None):
        self.counts = counts
        self.ids = ids or [7 * row - 20 for row in range(len(counts))]
        self.dots = counts.astype(float) @ counts.T
        squared_norms = self.dots.diagonal()
        self.scores = self.dots / np.sqrt(
            np.maximum(np.outer(squared_norms, squared_norms), 1)
        )

    @classmethod
    def of(cls, vectors: DataFrame) -> "Matrix":
        """Build a matrix by collecting a DataFrame with ``id`` and ``vector`` columns."""
        rows = sorted(vectors.select("id", "vector.*").collect())
        counts = np.zeros(
            (len(rows), 1 + max(max(row.terms, default=0) for row in rows)), int
        )
        for dense, row in zip(counts, rows):
            dense[row.terms] = row.weights
        return cls(counts, [row.id for row in rows])

    @classmethod
    def random(cls, size: int, terms: int = 30, seed: int = 0) -> "Matrix":
        """Generate counts with common and rare terms, ties, zero rows and about 1/3 duplicates."""
        rng = np.random.default_rng(seed)
        counts = rng.poisson(1.5 / np.arange(1, terms + 1), (size, terms))
        counts[rng.random(size) < 1 / 3] = counts[counts.sum(axis=1).argmax()]
        counts[rng.random(size) < 0.05] = 0
        counts[-1] = 3 * counts[-2]
        return cls(counts)

    def records(self) -> list[tuple]:
        """Return ``(id, vector)`` rows."""
        return [
            (
                key,
                {
                    "terms": np.flatnonzero(row).tolist(),
                    "weights": row[row > 0].tolist(),
                },
            )
            for key, row in zip(self.ids, self.counts)
        ]

    def vectors(self, spark: SparkSession) -> DataFrame:
        """Return the rows as a DataFrame in descending id order."""
        return make_df(spark, self.records()[::-1], VECTOR_SCHEMA)

    def ranked(self, row: int) -> list[tuple[int, float]]:
        """Return ``(id, score)`` for all rows, sorted by descending similarity to ``row``."""
        return sorted(
            zip(self.ids, self.scores[row].tolist()), key=lambda pair: -pair[1]
        )

    def neighbors(self, k: int, exclude: str = "self") -> list[tuple]:
        """Return each row's top ``k`` neighbors as ``(id, rank, neighbor_id, score)`` rows."""
        results = []
        for row, key in enumerate(self.ids):
            ranked = self.ranked(row)
            candidates = (
                ranked[1:]
                if exclude == "first"
                else [pair for pair in ranked if pair[0] != key]
            )
            results += [
                (key, rank, *neighbor)
                for rank, neighbor in enumerate(candidates[:k], 1)
            ]
        return results

    def pairs(self, threshold: float) -> list[tuple]:
        """Return ``(id_a, id_b, dot, score)`` for pairs scoring at least ``threshold``."""
        indices = np.argwhere(np.triu(self.scores >= threshold, 1))
        return [
            (self.ids[a], self.ids[b], self.dots[a, b], self.scores[a, b])
            for a, b in indices
        ]


def connected_components(nodes: list[int], edges: list[tuple]) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
