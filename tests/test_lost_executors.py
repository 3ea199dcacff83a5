"""Tests that query results are unchanged when all executor state is lost between steps."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reelkin.plans import (
    browsing,
    browsing_sql,
    landed,
    landed_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, sample_dir


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when their host is lost."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        block_manager.blockManagerId().host()
    )
    for rdd_id in list(context.getPersistentRDDs()):
        block_manager.removeRdd(rdd_id)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (browsing.search_titles, browsing_sql.SEARCH_TITLES),
        (landed.movie_revision_history, landed_sql.MOVIE_REVISION_HISTORY),
        (streams.topic_to_recommendations, streams_sql.TOPIC_TO_RECOMMENDATIONS),
    ],
    ids=["search", "history", "land, train and recommend"],
)
def test_query_recovers_from_executor_loss(spark, monkeypatch, query, sql):
    original_checkpoint = DataFrame.checkpoint
    data_dir = sample_dir("sf0.01")

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    result_df = query(spark, data_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_matches_sql(result_df.toArrow(), sql, data_dir)
