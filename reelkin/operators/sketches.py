"""Approximate aggregations using fixed-size sketches."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.clock import utc_date
from reelkin.operators.kernels import score_summary
from reelkin.operators.records import cast_numeric
from reelkin.operators.tiles import tile_within

PERCENTILES = (25, 50, 75, 90, 95, 99)

# Pre-aggregate into this many groups so that no single task merges every partition's sketch.
_MERGE_GROUPS = 512
# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_MIN_SCORED_CELLS = 4_000_000
_MIN_GROUP_SIZE = 256
_SCORES_PER_GROUP = 2000


def frequent_tags(tagged: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Estimate the count of each ``tag`` with at least ``min_support`` of ``total`` occurrences.

    Estimates are within ``0.1 * min_support * total`` of the true count. There are no false
    negatives, and no tag with a relative frequency below ``0.8 * min_support`` is reported.
    """
    top_k = math.ceil(1 / (0.8 * min_support))
    max_tracked = math.ceil(35 / min_support)
    tags = tagged.select(
        F.spark_partition_id().alias("part"), F.explode("tags").alias("tag")
    )
    partial_sketches = tags.groupBy(F.col("part") % _MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(tag, {max_tracked})").alias("sketch"),
        F.count("*").alias("total"),
    )
    # Merging zero sketches is an error. Group by a constant so that empty input yields no groups.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_tags = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "tag", "estimate"
    )
    return merged.select(top_tags, "total").filter(
        F.col("estimate") >= 0.9 * min_support * F.col("total")
    )


def distinct_movies_per_day(landed: DataFrame) -> DataFrame:
    """Return each UTC day's row count and approximate daily and cumulative distinct movies."""
    daily = (
        cast_numeric(landed)
        .groupBy(utc_date(F.col("landed_at")).alias("landed_on"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("id", _HLL_PRECISION).alias("ids"),
        )
    )
    # The unpartitioned window processes only one sketch per day, regardless of input size.
    cumulative_sketch = F.hll_union_agg("ids").over(Window.orderBy("landed_on"))
    return daily.select(
        "landed_on",
        "row_count",
        F.hll_sketch_estimate("ids").alias("movies"),
        F.hll_sketch_estimate(cumulative_sketch).alias("movies_so_far"),
    )


def score_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate the ``score`` at each ``percentile`` over all pairs of distinct movies.

    Movies are hashed into groups and scored pairwise within each group. This samples pairs
    uniformly in linear time, and millions of sampled pairs keep the error well under 0.5%.
    """
    row_count = max(features.count(), 1)
    group_count = max(
        1, row_count // max(_MIN_GROUP_SIZE, _MIN_SCORED_CELLS // row_count)
    )
    stride = max(1, math.comb(row_count // group_count, 2) // _SCORES_PER_GROUP)
    group_id = F.pmod(F.xxhash64("id"), group_count)
    bucketed = features.select("id", "vector", F.array(group_id)).toDF(
        "key", "vector", "cells"
    )
    scores = tile_within(bucketed).map(
        partial(score_summary, stride=stride), "score double"
    )
    estimates = scores.agg(
        F.percentile_approx("score", [p / 100 for p in percentiles]).alias("at")
    )
    return estimates.select(F.posexplode("at").alias("pos", "score")).select(
        F.lit(list(percentiles))[F.col("pos")].alias("percentile"), "score"
    )
