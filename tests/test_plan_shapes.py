"""Tests for physical plan properties required to scale to large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from reelkin.operators.features import count_vectors, with_tags
from reelkin.operators.messages import decode_valid_messages
from reelkin.operators.neighbors import limit_duplicate_vectors, top_k_neighbors
from reelkin.operators.posters import distinct_assets, flag_posters
from reelkin.operators.records import last_per_id
from reelkin.plans import (
    browsing,
    browsing_sql,
    recommending,
    recommending_sql,
    streams,
)
from reelkin.plans.common import fit_landed_model
from reelkin.session import materialize
from reelkin.sources.tables import read_table
from tests.inputs import STOP_WORDS
from tests.support import (
    assert_matches_sql,
    max_partition_fraction,
    get_physical_plan,
    sample_dir,
    scalable_plans_only,
)


def sample(spark, name):
    return read_table(spark, sample_dir("sf0.001"), name)


def test_deduplication_uses_partial_aggregation_and_column_pruning(spark):
    plan = get_physical_plan(last_per_id(sample(spark, "landed_rows"), ["name"]))
    assert re.search(r"Exchange.*partial_max_by", plan, re.DOTALL)
    assert "ReadSchema: struct<seq:bigint,id:string,name:string>" in plan


def test_count_vectors_avoids_shuffles_and_python_udfs(spark):
    plan = get_physical_plan(
        count_vectors(with_tags(sample(spark, "landed_rows"), STOP_WORDS), ["a"])
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_duplicate_vectors_are_limited_before_shuffle(seven_movies):
    plan = get_physical_plan(limit_duplicate_vectors(seven_movies.vectors, 6))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_per_tile_top_k_is_not_sorted_before_shuffle(seven_movies):
    plan = get_physical_plan(top_k_neighbors(seven_movies.vectors))
    downstream_plan, _ = plan.split("FlatMapGroupsInArrow")
    assert "Sort" not in downstream_plan.rsplit("Exchange", 1)[1]


def test_filtered_messages_are_parsed_once(spark):
    plan = get_physical_plan(
        decode_valid_messages(sample(spark, "topic_messages")).filter("id > 0")
    )
    assert plan.count("regexp_replace") == 1


def test_skewed_poster_join_key_is_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    ids_df = spark.range(200_000)
    filename = F.concat(F.greatest("id", F.lit(100_000)), F.lit(".jpg"))
    objects_df = ids_df.select(F.concat(F.lit("posters/"), filename), "id")
    flagged_df = flag_posters(
        ids_df.withColumn("poster_filename", filename),
        distinct_assets(objects_df.toDF("object_name", "size_bytes")),
    )
    assert flagged_df.filter("has_poster").count() == 200_000
    assert max_partition_fraction(flagged_df.filter("has_poster")) < 0.25


def test_cross_join_is_detected_in_checkpointed_plan(spark):
    with scalable_plans_only(spark), pytest.raises(
        AssertionError, match="NestedLoopJoin"
    ):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (recommending.recommend_titles, recommending_sql.RECOMMEND_TITLES),
        (browsing.browse_catalog, browsing_sql.BROWSE_CATALOG),
    ],
    ids=["recommend", "browse"],
)
def test_page_queries_match_sql_without_broadcast_joins(
    spark, nothing_is_small, query, sql
):
    assert_matches_sql(
        query(spark, sample_dir("sf0.01")).toArrow(), sql, sample_dir("sf0.01")
    )


@pytest.mark.parametrize(
    "query", [streams.stream_recommend_requests, streams.topic_to_recommendations]
)
def test_only_requested_titles_are_scored(spark, scored_pairs, query):
    requested_ids = (
        query(spark, sample_dir("sf0.01")).toArrow()["id"].drop_null().unique()
    )
    movie_count = fit_landed_model(spark, sample_dir("sf0.01")).features.count()
    assert 0 < scored_pairs() <= len(requested_ids) * movie_count
