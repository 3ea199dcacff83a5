"""Queries that serve recommendations from the model for user requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import recommend
from reelkin.operators.features import fit_records
from reelkin.operators.titles import most_requested
from reelkin.plans.common import fit_landed_model, build_landed_store
from reelkin.session import ensure_parallelism
from reelkin.sources.model_store import load_model
from reelkin.sources.tables import read_stop_words, read_table


def recommend_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each title request from a saved model, enriched with catalog names and posters."""
    return recommend.recommend_requests(
        load_model(build_landed_store(spark, data_dir)),
        read_table(spark, data_dir, "title_requests"),
        read_table(spark, data_dir, "movie_catalog"),
        read_table(spark, data_dir, "bucket_objects"),
    )


def recommend_top_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for the most requested title, from a single scan of the features."""
    model = fit_landed_model(spark, data_dir)
    return recommend.recommend(
        model,
        read_table(spark, data_dir, "movie_catalog"),
        read_table(spark, data_dir, "bucket_objects"),
        most_requested(
            model.features, read_table(spark, data_dir, "title_requests")
        ).title,
    )


def recommend_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend landed rows for each title without deduplicating, dropping the top-ranked row."""
    landed_df = read_table(spark, data_dir, "landed_rows")
    model = fit_records(ensure_parallelism(landed_df), read_stop_words(spark, data_dir))
    requests_df = read_table(spark, data_dir, "title_requests")
    neighbors_df = recommend.similar_titles(model, requests_df)
    neighbor_cols = [
        F.col(f"neighbor_{name}").alias(name) for name in ("seq", "id", "name")
    ]
    enriched_df = recommend.with_neighbor_columns(neighbors_df, model, ["id", "name"])
    return enriched_df.select("title", "rank", *neighbor_cols, "score")


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shared terms that contribute most to each requested recommendation's score."""
    requests_df = read_table(spark, data_dir, "title_requests")
    return recommend.explain_requests(fit_landed_model(spark, data_dir), requests_df)


def recommend_untrained_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearest neighbors for catalog movies not in the training data, without retraining."""
    catalog_df = read_table(spark, data_dir, "movie_catalog")
    neighbors_df = recommend.recommend_untrained(
        fit_landed_model(spark, data_dir), catalog_df
    )
    return neighbors_df.select("id", "rank", "name", "neighbor_id", "score")


def search_then_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, recommend movies similar to the first hit that is in the model."""
    return recommend.recommend_after_search(
        fit_landed_model(spark, data_dir),
        read_table(spark, data_dir, "search_requests"),
        read_table(spark, data_dir, "movie_catalog"),
    ).select("search_text", "rank", "id", "neighbor_id", "score")


def search_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies against the search terms by content rather than title."""
    requests_df = read_table(spark, data_dir, "search_requests")
    matches_df = recommend.search_by_content(
        fit_landed_model(spark, data_dir), requests_df
    )
    movie_cols = [F.col(f"neighbor_{name}").alias(name) for name in ("id", "name")]
    return matches_df.select("search_text", "rank", *movie_cols, "score")


def recommend_for_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies similar to the combined titles requested in each session."""
    requests_df = read_table(spark, data_dir, "title_requests")
    neighbors_df = recommend.recommend_for_sessions(
        fit_landed_model(spark, data_dir), requests_df
    )
    return neighbors_df.select("session_id", "rank", "picks", "neighbor_id", "score")


def neighbors_with_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend only movies with an available poster, filtering before taking the top k."""
    neighbors_df = recommend.recommend_with_posters(
        fit_landed_model(spark, data_dir, carry=["poster_filename"]),
        read_table(spark, data_dir, "title_requests"),
        read_table(spark, data_dir, "bucket_objects"),
    )
    poster_col = F.col("neighbor_poster_filename").alias("poster_filename")
    return neighbors_df.select("id", "rank", "neighbor_id", poster_col, "score")
