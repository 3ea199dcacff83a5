"""Tests that approximate search and sketches stay within their documented error bounds."""

import random
from collections import Counter

import numpy as np
import pytest

from reelkin.operators import sketches
from reelkin.operators.features import fit_movies
from reelkin.operators.latent import latent_vectors
from reelkin.operators.neighbors import top_k_neighbors
from tests.brute_force import Matrix
from tests.inputs import (
    EDGE_CASE_MOVIES,
    STOP_WORDS,
    timestamp_at,
    make_landed_df,
    make_movie,
    make_themed_movies,
)
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on themed movies, sequels with two extra words, duplicates and edge cases."""
    themed = make_themed_movies(3000, themes=20)
    sequels = [
        {
            **movie,
            "id": f"9000{movie['id']}",
            "description": f"{movie['description']} any1 any2",
        }
        for movie in themed[100:250]
    ]
    duplicates = [make_movie(-n, "Copy", "t1w1 t1w2 t2w3", "G1") for n in range(10, 70)]
    return fit_movies(
        make_landed_df(spark, themed + sequels + duplicates + EDGE_CASE_MOVIES),
        STOP_WORDS,
    )


@pytest.fixture(scope="module")
def matrix(model):
    return Matrix.of(model.vectors)


def assert_near_optimal(actual: list[tuple], matrix: Matrix) -> None:
    ids, ranks, neighbor_ids, scores = (
        np.array(column).reshape(-1, 5) for column in zip(*actual)
    )
    assert ids[:, 0].tolist() == matrix.ids and (ranks == [1, 2, 3, 4, 5]).all()
    assert (ids != neighbor_ids).all() and all(
        len(set(neighbors)) == 5 for neighbors in neighbor_ids
    )
    neighbor_indices = np.searchsorted(matrix.ids, neighbor_ids)
    assert np.array_equal(
        scores, np.take_along_axis(matrix.scores, neighbor_indices, axis=1)
    )
    top_scores = -np.sort(2 * np.eye(len(ids)) - matrix.scores, axis=1)[:, :5]
    assert (
        scores >= top_scores[:, -1:]
    ).mean() >= 0.8 and scores.sum() >= 0.95 * top_scores.sum()


def test_score_quantiles_have_rank_error_within_half_a_percent(model, matrix):
    scores = matrix.scores[np.triu_indices(len(matrix.ids), 1)]
    quantiles = rows(sketches.score_quantiles(model.vectors))
    assert [percentile for percentile, _ in quantiles] == list(sketches.PERCENTILES)
    for percentile, score in quantiles:
        assert 100 * (scores < score).mean() <= percentile + 0.5
        assert 100 * (scores <= score).mean() >= percentile - 0.5


def test_latent_vectors_retain_near_optimal_spectral_energy(model, matrix):
    embeddings = np.array([value for *_, value in rows(latent_vectors(model))]).reshape(
        -1, 32
    )
    unit_vectors = (
        matrix.counts / np.sqrt(np.maximum(matrix.dots.diagonal(), 1))[:, None]
    )
    max_energy = np.linalg.eigvalsh(unit_vectors.T @ unit_vectors)[-32:].sum()
    assert (
        0.9 * max_energy <= (embeddings**2).sum() <= max_energy
        and (embeddings**2).sum(axis=1).max() <= 1 + 1e-12
    )
    assert (embeddings[:60] == embeddings[0]).all()


def test_latent_vectors_are_lossless_for_small_vocabulary(seven_movies):
    embeddings = np.array(
        [value for *_, value in rows(latent_vectors(seven_movies))]
    ).reshape(7, 32)
    assert embeddings @ embeddings.T == pytest.approx(
        Matrix.of(seven_movies.vectors).scores
    )
    assert not embeddings[:, 8:].any()


def test_frequent_tags_finds_heavy_hitters_when_tail_exceeds_sketch_capacity(spark):
    rng = random.Random(7)
    tags = [str(int(rng.paretovariate(0.5))) for _ in range(60_000)] + [""] * 500
    tags += [f"once{number}" for number in range(120_000)]
    rng.shuffle(tags)
    tags_df = make_df(
        spark, [(tags[offset::100],) for offset in range(100)], "tags array<string>"
    )
    actual = rows(sketches.frequent_tags(tags_df))
    counts = Counter(tags)
    total = len(tags)
    assert {tag for tag in counts if counts[tag] >= 0.001 * total} <= {
        tag for tag, *_ in actual
    }
    for tag, estimate, reported_total in actual:
        assert (
            counts[tag] >= 0.0008 * total
            and abs(estimate - counts[tag]) <= 0.0002 * total
        )
        assert reported_total == total


def test_distinct_movie_counts_ignore_duplicates_and_invalid_ids(spark):
    ids_by_day = [
        ["x", None],
        [f"{n % 30_000}" for n in range(40_000)],
        ["12.0", " 12", "-1"],
    ]
    landed = [
        (timestamp_at(86_400 * day + 86_399), raw_id)
        for day, ids in enumerate(ids_by_day)
        for raw_id in ids
    ]
    result_df = sketches.distinct_movies_per_day(
        make_df(spark, landed, "landed_at timestamp, id string")
    )
    dates, row_counts, daily_distinct, cumulative_distinct = zip(*rows(result_df))
    assert [date.day for date in dates] == [1, 2, 3] and row_counts == (2, 40_000, 3)
    assert daily_distinct == pytest.approx((0, 30_000, 2), rel=0.05)
    assert cumulative_distinct == pytest.approx((0, 30_000, 30_001), rel=0.05)
