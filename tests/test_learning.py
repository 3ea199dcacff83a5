"""Tests that genre, rating, cluster and topic models recover synthetic signal without fitting noise."""

import random
from collections import Counter

import numpy as np
import pytest

from reelkin.operators import learning
from reelkin.operators.records import cast_numeric
from reelkin.plans import learning as learning_queries
from reelkin.plans.common import fit_landed_model
from reelkin.schema import RAW_MOVIE_SCHEMA
from tests.brute_force import Matrix
from tests.inputs import STOP_WORDS, make_movie, make_themed_movies
from tests.support import make_df, get_physical_plan, rows, sample_dir

MOVIES = [
    *make_themed_movies(600),
    make_movie(-1, "No text"),
    make_movie(-2, "No genre", "t3w1 t3w2 t3w3 t3w4", ", Drama"),
    make_movie(-3, "Nothing shared", "unheard", "Odd", "Rare", rating="3,5"),
]


def make_typed_movies_df(spark, movies):
    return cast_numeric(make_df(spark, movies, RAW_MOVIE_SCHEMA))


def cluster_purity(cluster_by_id: dict[int, int]) -> float:
    """Return the fraction of themed movies that have their cluster's most common genre."""
    counts = Counter(
        (cluster_by_id[int(movie["id"])], movie["genre"]) for movie in MOVIES[:600]
    )
    top_genre_counts = {
        cluster: count for (cluster, _), count in reversed(counts.most_common())
    }
    return sum(top_genre_counts.values()) / 600


def test_genres_are_predicted_for_every_movie(spark):
    predictions = learning.predict_genre(
        make_typed_movies_df(spark, MOVIES), STOP_WORDS
    )
    accuracy, baseline_accuracy = learning.genre_accuracy(predictions)
    assert accuracy > 0.95 and baseline_accuracy < 0.2
    actual = {
        movie_id: (label, predicted) for movie_id, label, predicted in rows(predictions)
    }
    assert actual[-2] == (None, "g3") and len(actual) == len(MOVIES)
    assert all(predicted for _, predicted in actual.values())


def test_classifies_1000_genres_with_disjoint_vocabularies(spark):
    def make_genre_movie(movie_id: int) -> dict:
        genre = movie_id % 1000
        return make_movie(
            movie_id,
            None,
            " ".join(f"g{genre}w{word}" for word in range(8)),
            f"G{genre}",
        )

    predictions = learning.predict_genre(
        make_typed_movies_df(spark, map(make_genre_movie, range(3000))), STOP_WORDS
    )
    assert learning.genre_accuracy(predictions)[0] == 1


def test_genre_predictions_are_independent_of_broadcast_limit(spark, monkeypatch):
    rng = random.Random(3)
    movies = make_typed_movies_df(
        spark, [{**movie, "genre": rng.choice("ABCDEF")} for movie in MOVIES]
    )
    expected = rows(learning.predict_genre(movies, STOP_WORDS))
    monkeypatch.setattr(learning, "BROADCAST_COUNTS", 200)
    assert rows(learning.predict_genre(movies, STOP_WORDS)) == expected


def test_exploded_word_genre_rows_are_not_shuffled(spark, nothing_is_small):
    movies = [(1, "a", ["x"]), (2, "a", ["x", "y"]), (3, None, ["y"])]
    examples = make_df(spark, movies, "id long, label string, words array<string>")
    genres = make_df(
        spark, [("a", 2, 3)], "genre string, movies long, genre_length long"
    )
    plan = get_physical_plan(learning._predict_naive_bayes(examples, genres))
    assert 0 < plan.find("Generate inline") < plan.find("Exchange")


def test_genre_accuracy_beats_baseline_on_sample_data(spark):
    predictions = learning_queries.predict_genre(spark, sample_dir("sf0.01"))
    accuracy, baseline_accuracy = learning.genre_accuracy(predictions)
    assert accuracy >= baseline_accuracy + 0.25


def test_predictions_have_no_label_leakage(spark):
    rng = random.Random(8)
    randomly_labeled = [
        {**movie, "genre": rng.choice("ABCD"), "rating": rng.choice("15")}
        for movie in MOVIES
    ]
    movies = make_typed_movies_df(spark, randomly_labeled)
    assert learning.genre_accuracy(learning.predict_genre(movies, STOP_WORDS))[0] < 0.35
    rmse, baseline_rmse = learning.rating_rmse(
        learning.predict_rating(movies, STOP_WORDS)
    )
    assert 0.97 * baseline_rmse < rmse < 1.15 * baseline_rmse


def test_ratings_are_predicted_in_range_for_every_movie(spark):
    predictions = learning.predict_rating(
        make_typed_movies_df(spark, MOVIES), STOP_WORDS
    )
    rmse, baseline_rmse = learning.rating_rmse(predictions)
    assert rmse < 0.5 * baseline_rmse
    assert predictions.filter("predicted BETWEEN 0 AND 5").count() == len(MOVIES)


def test_rating_model_does_not_overfit_with_as_many_terms_as_movies(spark):
    predictions = learning_queries.predict_rating(spark, sample_dir("sf0.1"))
    rmse, baseline_rmse = learning.rating_rmse(predictions)
    assert rmse < 0.8 * baseline_rmse


def test_clusters_recover_themes_and_exclude_zero_vectors(spark):
    assignments = rows(
        learning.cluster_movies(make_typed_movies_df(spark, MOVIES), STOP_WORDS)
    )
    sizes = Counter(cluster for _, cluster, _ in assignments)
    assert assignments[0] == (-3, None, None) and len(sizes) > 15
    assert all(size == sizes[cluster] for _, cluster, size in assignments[1:])
    assert (
        cluster_purity({movie_id: cluster for movie_id, cluster, _ in assignments})
        > 0.8
    )


def test_clusters_are_balanced_and_coherent_on_sample_data(spark):
    matrix = Matrix.of(fit_landed_model(spark, sample_dir("sf0.01")).vectors)
    assignments = rows(learning_queries.cluster_movies(spark, sample_dir("sf0.01")))
    clusters = np.array([cluster for _, cluster, _ in assignments], float)
    sizes = Counter(clusters[clusters >= 0])
    assert len(sizes) >= 15 and max(sizes.values()) <= sizes.total() / 2
    intra_cluster_mask = np.triu(clusters == clusters[:, None], 1)
    all_pairs_mask = np.triu(np.outer(clusters >= 0, clusters >= 0), 1)
    assert (
        matrix.scores[intra_cluster_mask].mean()
        >= 1.5 * matrix.scores[all_pairs_mask].mean()
    )


def test_topics_recover_themes_and_impute_missing_ones(spark):
    topic_weights = learning.description_topics(
        make_typed_movies_df(spark, MOVIES), STOP_WORDS, topics=12
    )
    dominant_topics = dict(rows(topic_weights.filter("stands_in"), "id", "topic"))
    assert cluster_purity(dominant_topics) > 0.6 and not {-1, -3} & set(dominant_topics)
    totals = rows(topic_weights.filter("id >= 0").groupBy("id").sum("weight"))
    assert [total for _, total in totals] == pytest.approx([1] * 600)
