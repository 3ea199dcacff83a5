"""Tests that salted joins match plain joins and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from reelkin.operators import joins
from tests.support import make_df, max_partition_fraction, rows

pytestmark = pytest.mark.usefixtures("nothing_is_small")


@pytest.fixture
def no_help_from_spark(configure):
    configure("spark.sql.adaptive.enabled", "false")


def make_skewed_df(spark, value_col: str, keys: list, key_type: str = "long"):
    sampled_keys = random.Random(value_col).choices(keys, k=300)
    return make_df(
        spark,
        [(key, n) for n, key in enumerate(sampled_keys)],
        f"key {key_type}, {value_col} long",
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("hot_rows", [1, 20])
def test_lookup_matches_plain_join(spark, monkeypatch, how, hot_rows):
    monkeypatch.setattr(joins, "HOT_ROWS", hot_rows)
    left = make_skewed_df(spark, "a", [1] * 20 + [2, None] * 10 + list(range(3, 23)))
    right = make_df(
        spark, [(1, "x"), (1, "y"), (5, "z"), (None, "null")], "key int, b string"
    )
    assert rows(joins.lookup(left, right, "key", how)) == rows(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join_with_hot_keys_on_either_side(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_ROWS", 20)
    monkeypatch.setattr(joins, "SALTED_KEYS", 4)
    left = make_skewed_df(spark, "a", [1, 2, 30, None] * 10 + list(range(20)))
    right = make_skewed_df(spark, "b", [1, 3, 40, None] * 10 + list(range(20)), "int")
    assert rows(joins.skew_join(left, right, "key", how)) == rows(
        left.join(right, "key", how)
    )


def test_lookup_spreads_hot_key_across_partitions(spark, no_help_from_spark):
    left = spark.range(200_000).withColumn("key", F.greatest("id", F.lit(100_000)))
    right = spark.range(200_000).toDF("key")
    assert max_partition_fraction(left.join(right, "key")) > 0.5
    assert max_partition_fraction(joins.lookup(left, right, "key")) < 0.25


def test_lookup_spreads_duplicate_rows_across_partitions(spark, no_help_from_spark):
    left = spark.range(0, 100_000, numPartitions=100).select(
        (F.col("id") < 0).alias("key")
    )
    right = make_df(spark, [(False,), (True,)], "key boolean")
    assert max_partition_fraction(joins.lookup(left, right, "key")) < 0.35


def test_salting_handles_special_column_names_and_nested_types(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 1)
    extra_cols = {
        "a.b": F.lit(1),
        "`c": F.lit(2),
        "tags": F.array(F.create_map(F.lit("k"), "a")),
    }
    left = make_skewed_df(spark, "a", [1, 2, 3]).withColumns(extra_cols)
    right = make_df(spark, [(1,)], "key long")
    assert rows(joins.lookup(left, right, "key", "anti")) == rows(
        left.filter("key != 1")
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_skew_join_spreads_high_fan_out_across_partitions(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    df = make_df(spark, [(n, 0) for n in range(1000)], "id long, key long").coalesce(1)
    assert (
        max_partition_fraction(joins.skew_join(df, df.toDF("other", "key"), "key"))
        < 0.3
    )


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_prefilter_keeps_all_rows_with_matching_keys(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = make_skewed_df(spark, "a", list(range(20)))
    keys_df = make_df(spark, [(3,), (3,), (7,)], "key int")
    assert rows(joins.prefilter_by_keys(df, keys_df, "key")) == rows(
        df.filter("key IN (3, 7)")
    )


def test_broadcast_lookup_skips_row_counts(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    unreadable_df = spark.range(10).select(
        F.raise_error("read").cast("long").alias("id")
    )
    assert joins.lookup(unreadable_df, spark.range(5), "id").columns == ["id"]
