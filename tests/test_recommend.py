"""Tests for recommendations, using a model small enough to verify by hand."""

from dataclasses import replace

import pytest

from reelkin.operators import neighbors, recommend
from reelkin.operators.neighbors import add_neighbors
from reelkin.plans import recommending, recommending_sql
from tests.inputs import START, make_catalog_rows, make_movie, make_object_rows, table
from tests.support import assert_matches_sql, rows, sample_dir

# "Alpha" is the title of two movies, "Beta" has a three-way tie,
# "Twin" has the same vector as "Alpha", and "Omega" has no terms.
EXPECTED_RECOMMENDATIONS = {
    "self": {
        "Alpha": [7, 2, 3, 4, 5],
        "Beta": [1, 3, 7, 5, 4],
        "Omega": [1, 2, 3, 4, 5],
        "Twin": [1, 2, 3, 4, 5],
    },
    "first": {
        "Alpha": [7, 2, 3, 4, 5],
        "Beta": [1, 3, 7, 5, 4],
        "Omega": [2, 3, 4, 5, 6],
        "Twin": [7, 2, 3, 4, 5],
    },
}


def make_requests_df(spark, *titles):
    return table(
        spark,
        "title_requests",
        [(n, 1, START, title) for n, title in enumerate(titles)],
    )


@pytest.mark.parametrize("exclude", EXPECTED_RECOMMENDATIONS)
@pytest.mark.parametrize("stored", [2, 5])
def test_recommendations_are_independent_of_stored_neighbor_count(
    spark, seven_movies, exclude, stored
):
    model = add_neighbors(replace(seven_movies, exclude=exclude), stored)
    ids_by_title = EXPECTED_RECOMMENDATIONS[exclude]
    result_df = recommend.similar_titles(
        model, make_requests_df(spark, *ids_by_title, "alpha", None, "Twin")
    )
    expected = [
        (title, *ranked)
        for title in ids_by_title
        for ranked in enumerate(ids_by_title[title], 1)
    ]
    assert rows(result_df, "title", "rank", "neighbor_id") == expected


def test_cards_prefer_catalog_values_and_include_every_catalog_match(
    spark, seven_movies
):
    movies = [
        make_movie("7.0", "Twin I", poster_filename="7.jpg"),
        make_movie(2),
        make_movie(7, "Twin II"),
    ]
    catalog_df = table(spark, "movie_catalog", make_catalog_rows(movies))
    objects_df = table(
        spark, "bucket_objects", make_object_rows({"posters/7.jpg": b""})
    )
    cards_df = recommend.recommend(seven_movies, catalog_df, objects_df, "Alpha", k=3)
    assert rows(cards_df, "rank", "match_no", "name", "poster_url") == [
        (1, 1, "Twin I", "/movies/posters/7.jpg"),
        (1, 2, "Twin II", "placeholder"),
        (2, 1, "Beta", "placeholder"),
        (3, 0, "Gamma", "placeholder"),
    ]
    assert recommend.recommend(
        seven_movies, catalog_df, objects_df, "Unknown"
    ).isEmpty()


def test_explanations_report_term_contributions_to_dot_product(spark, seven_movies):
    explanations_df = recommend.explain_requests(
        seven_movies, make_requests_df(spark, "Alpha")
    )
    assert rows(explanations_df) == [
        (1, 2, 1, "robot", 2, 2 / 3),
        (1, 2, 2, "Space", 1, 1 / 3),
        (1, 7, 1, "robot", 4, 4 / 7),
        (1, 7, 2, "Action", 1, 1 / 7),
        (1, 7, 3, "Space", 1, 1 / 7),
    ]


def test_session_recommendations_exclude_requested_movies(spark, seven_movies):
    requests_df = make_requests_df(spark, "Alpha", "Twin", "Twin", "Beta", "Omega")
    result_df = recommend.recommend_for_sessions(seven_movies, requests_df)
    assert rows(result_df, "rank", "neighbor_id", "picks") == [
        (1, 3, 4),
        (2, 5, 4),
        (3, 4, 4),
    ]


def test_session_without_terms_falls_back_to_lowest_ids(spark, seven_movies):
    result_df = recommend.recommend_for_sessions(
        seven_movies, make_requests_df(spark, "Omega")
    )
    assert rows(result_df, "rank", "neighbor_id", "score") == [
        (n, n, 0) for n in range(1, 6)
    ]


def test_splitting_large_session_searches_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BARRED_PER_PART", 1)
    data_dir = sample_dir("sf0.01")
    result = recommending.recommend_for_session(spark, data_dir).toArrow()
    assert {1, 2, 3} <= set(result["picks"].to_pylist())
    assert_matches_sql(result, recommending_sql.RECOMMEND_FOR_SESSION, data_dir)
