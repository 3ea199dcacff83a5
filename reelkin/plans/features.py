"""Queries on tags, the vocabulary and count vectors."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import evaluation, features
from reelkin.operators.records import before_last_day, last_per_id
from reelkin.operators.sketches import frequent_tags
from reelkin.plans.common import fit_landed_model, build_landed_store
from reelkin.schema import CONTENT_COLUMNS
from reelkin.session import ensure_parallelism
from reelkin.sources.model_store import load_model
from reelkin.sources.tables import read_stop_words, read_table


def movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each movie's tags in order, with the source field of each tag."""
    movies_df = last_per_id(read_table(spark, data_dir, "landed_rows"), CONTENT_COLUMNS)
    return features.list_tags(movies_df, read_stop_words(spark, data_dir))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary from the most frequent tags that appear in multiple movies."""
    landed_df = read_table(spark, data_dir, "landed_rows")
    return _fit_landed_vocabulary(landed_df, read_stop_words(spark, data_dir))


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the count vectors and vocabulary, then return the stored term counts per movie."""
    return features.postings(load_model(build_landed_store(spark, data_dir)))


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's L2 norm and its number of in-vocabulary tags."""
    norms_df = features.vector_norms(fit_landed_model(spark, data_dir).features)
    return norms_df.withColumnRenamed("tag_count", "tags")


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vocabulary terms added, removed or reindexed by the last day's landed rows."""
    landed_df = read_table(spark, data_dir, "landed_rows")
    stop_words = read_stop_words(spark, data_dir)
    old_vocab_df, new_vocab_df = (
        _fit_landed_vocabulary(df, stop_words)
        for df in (before_last_day(landed_df), landed_df)
    )
    return evaluation.vocabulary_drift(old_vocab_df, new_vocab_df)


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tags across all landed rows, including replays."""
    landed_df = read_table(spark, data_dir, "landed_rows")
    return frequent_tags(
        features.with_tags(
            ensure_parallelism(landed_df), read_stop_words(spark, data_dir)
        )
    )


def _fit_landed_vocabulary(landed_df: DataFrame, stop_words: list[str]) -> DataFrame:
    movies_df = last_per_id(landed_df, CONTENT_COLUMNS)
    return features.fit_vocabulary(features.with_tags(movies_df, stop_words))
