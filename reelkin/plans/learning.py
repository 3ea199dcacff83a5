"""Machine learning queries on movie text."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import learning
from reelkin.operators.latent import latent_vectors
from reelkin.operators.records import cast_numeric, last_per_id
from reelkin.plans.common import fit_landed_model
from reelkin.schema import CONTENT_COLUMNS
from reelkin.sources.tables import read_stop_words, read_table


def cluster_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the movies into 20 clusters by content similarity."""
    return learning.cluster_movies(
        _read_latest_movies(spark, data_dir), read_stop_words(spark, data_dir)
    )


def latent_movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each count vector to 32 dimensions, preserving similarity as far as possible."""
    return latent_vectors(fit_landed_model(spark, data_dir))


def predict_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary genre from the description, to impute missing labels and audit others."""
    return learning.predict_genre(
        _read_latest_movies(spark, data_dir), read_stop_words(spark, data_dir)
    )


def predict_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from movie content, to impute missing ratings."""
    return learning.predict_rating(
        _read_latest_movies(spark, data_dir), read_stop_words(spark, data_dir)
    )


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the descriptions, as a fallback for missing themes."""
    return learning.description_topics(
        _read_latest_movies(spark, data_dir), read_stop_words(spark, data_dir)
    )


def _read_latest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    landed_df = read_table(spark, data_dir, "landed_rows")
    return cast_numeric(last_per_id(landed_df, ("rating", *CONTENT_COLUMNS)))
