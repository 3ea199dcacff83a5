"""Exact nearest neighbors by cosine similarity. Zero scores are included; ties go to the lower key.

Identical vectors are scored once as a query, and only their k lowest keys are kept as candidates,
since further duplicates cannot reach the top k. A text shared by a third of the catalog therefore
costs the same as k distinct texts.

In a large search, each vector is first compared with a few thousand similar vectors. Its k-th best
score there is a lower bound for its final top k, so tiles need not rank or return lower scores.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.vectors import fingerprint, top_terms
from reelkin.model import NEIGHBORS, Exclude, Model
from reelkin.operators.counts import MAX_DEPTH, add_floors
from reelkin.operators.joins import lookup
from reelkin.operators.kernels import best_per_query
from reelkin.operators.tiles import BLOCK_ROWS, Tiling, tile_between, tile_within
from reelkin.session import MAX_TASKS, task_count

# Approximate limit on the excluded candidates that a query has to skip in one tile.
BARRED_PER_PART = 1000
# Below this many vectors, there are too few tiles to justify computing score lower bounds.
MIN_FLOORED_VECTORS = 3 * BLOCK_ROWS


def add_neighbors(model: Model, k: int = NEIGHBORS) -> Model:
    """Return a copy of the model with the top k neighbors of every item."""
    neighbors = top_k_neighbors(
        model.vectors, k=k, key=model.key, exclude=model.exclude
    )
    return replace(model, neighbors=neighbors, neighbor_count=k)


def top_k_neighbors(
    items: DataFrame,
    candidates: DataFrame | None = None,
    k: int = NEIGHBORS,
    key: str = "id",
    exclude: Exclude = "self",
    decimals: int | None = None,
) -> DataFrame:
    """Replace each item's ``vector`` with k rows of ``rank``, ``neighbor_<key>`` and ``score``.

    Neighbors come from ``candidates`` if given, otherwise from ``items``.
    """
    if exclude not in ("self", "first"):
        raise ValueError(f"exclude must be 'self' or 'first', not {exclude!r}")
    return explode_nearest_excluding(
        with_nearest(items, candidates, k + 1, key, decimals), k, key, exclude
    )


def with_nearest(
    queries: DataFrame,
    candidates: DataFrame | None,
    k: int,
    key: str = "id",
    decimals: int | None = None,
) -> DataFrame:
    """Replace each ``vector`` with ``nearest``, the ``key`` and ``score`` of its top k candidates.

    If ``candidates`` is None, the queries are compared with each other, which halves the work.
    If ``decimals`` is set, scores that are equal after rounding are treated as ties.
    """
    if candidates is None:
        tiling = tile_within(limit_duplicate_vectors(queries, k, key))
        if (
            decimals is None
            and k <= MAX_DEPTH
            and tiling.vectors >= MIN_FLOORED_VECTORS
        ):
            tiling = tile_within(with_score_lower_bounds(tiling.left, tiling.vectors))
    else:
        distinct_queries = _with_query_fingerprint(
            queries.select("vector").distinct()
        ).withColumn("depth", F.lit(k))
        tiling = tile_between(
            distinct_queries,
            limit_duplicate_vectors(candidates, k, key).select("key", "vector"),
        )
    # Repartition explicitly, or Spark sorts and limits each tile's results again before the shuffle.
    top_candidates = top_candidates_per_tile(tiling, decimals).repartition("query")
    return attach_nearest(queries, top_candidates, k, decimals)


def with_nearest_for_subset(
    items: DataFrame, subset: DataFrame, k: int, key: str = "id"
) -> DataFrame:
    """Like :func:`with_nearest`, but only for pairs of ``items`` with at least one in ``subset``.

    Subset items and their duplicates search all items, while the rest search only the subset. One
    matrix product serves both searches.
    """
    tiling = tile_between(
        limit_duplicate_vectors(subset, k, key), limit_duplicate_vectors(items, k, key)
    )
    # Deduplicate pairs within the subset, which are scored twice. Ranking reuses this shuffle.
    top_candidates = (
        top_candidates_per_tile(tiling, both_ways=True).repartition("query").distinct()
    )
    return attach_nearest(items, top_candidates, k)


def limit_duplicate_vectors(items: DataFrame, k: int, key: str = "id") -> DataFrame:
    """Keep the k lowest keys per distinct vector. Spark also applies the limit before the shuffle.

    The first row acts as the ``query`` for all its duplicates, which get ``depth`` 0.
    """
    fingerprinted = _with_query_fingerprint(
        items.select(F.col(key).alias("key"), "vector")
    )
    duplicate_rank = F.row_number().over(Window.partitionBy("query").orderBy("key"))
    limited = fingerprinted.withColumn("copy", duplicate_rank).filter(
        F.col("copy") <= k
    )
    return limited.withColumn("depth", F.when(F.col("copy") == 1, k).otherwise(0)).drop(
        "copy"
    )


def with_score_lower_bounds(items: DataFrame, count: int) -> DataFrame:
    """Add ``floor`` to each of the ``count`` items: a lower bound on its ``depth``-th best score.

    Any batch yields valid bounds, but they are tighter when its items share top-weighted terms.
    """
    parallelism = task_count(items.sparkSession)
    num_partitions = min(
        parallelism * (count // (parallelism * BLOCK_ROWS) + 1), MAX_TASKS
    )
    with_top_terms = items.withColumn("heaviest", top_terms(F.col("vector"), 3))
    # Including the key lets items with the same top terms spread across partitions.
    partitioned = with_top_terms.repartitionByRange(num_partitions, "heaviest", "key")
    sorted_items = partitioned.sortWithinPartitions("heaviest").drop("heaviest")
    return sorted_items.mapInArrow(
        add_floors, sorted_items.withColumn("floor", F.lit(0.0)).schema
    )


def find_top_candidates(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return distinct ``(query, key, score)`` rows that include each query's top ``depth`` matches."""
    return top_candidates_per_tile(tile_between(queries, candidates))


def find_top_candidates_excluding(
    queries: DataFrame, candidates: DataFrame, excluded_pairs: DataFrame, k: int
) -> DataFrame:
    """Like :func:`find_top_candidates`, for the top k after removing ``excluded_pairs``.

    ``n_barred`` holds each query's number of excluded ``(query, key)`` pairs. They could all outrank
    the other candidates, so the search depth increases by that count. Queries with many exclusions
    search the candidates in hash buckets, each with its own depth.
    """
    needs_bucketing = F.col("n_barred") > BARRED_PER_PART
    direct_queries = queries.filter(~needs_bucketing).withColumn(
        "depth", F.col("n_barred") + k
    )
    top_candidates = find_top_candidates(
        direct_queries.select("query", "vector", "depth"), candidates
    )
    # Rounding up to a power of two leaves fewer than 64 distinct bucket counts to collect.
    num_buckets = F.pow(2, F.ceil(F.log2(F.col("n_barred") / BARRED_PER_PART))).cast(
        "long"
    )
    bucketed_queries = queries.filter(needs_bucketing).select(
        "query", "vector", num_buckets.alias("parts")
    )
    if bucket_counts := [
        count for (count,) in bucketed_queries.select("parts").distinct().collect()
    ]:
        top_candidates = top_candidates.union(
            _top_candidates_by_partition(
                bucketed_queries, candidates, excluded_pairs, k, bucket_counts
            )
        )
    return top_candidates.join(excluded_pairs, ["query", "key"], "anti")


def top_candidates_per_tile(
    tiling: Tiling, decimals: int | None = None, both_ways: bool = False
) -> DataFrame:
    """Return, per tile, the ``key`` and ``score`` of each ``query``'s top ``depth`` candidates."""
    both_ways = both_ways or tiling.left is tiling.right
    kernel = partial(best_per_query, decimals=decimals, both_ways=both_ways)
    return tiling.map(
        kernel, f"query {dict(tiling.left.dtypes)['query']}, key long, score double"
    )


def keep_best(candidates: DataFrame, k: int, decimals: int | None = None) -> DataFrame:
    """Keep the top ``k`` rows per ``query`` and add their ``rank``."""
    score = F.col("score") if decimals is None else F.round("score", decimals)
    rank_window = Window.partitionBy("query").orderBy(score.desc(), "key")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def attach_nearest(
    queries: DataFrame, candidates: DataFrame, k: int, decimals: int | None = None
) -> DataFrame:
    """Join each distinct vector's top k candidates to all queries with that vector, as ``nearest``."""
    nearest = F.sort_array(F.collect_list(F.struct("rank", "key", "score"))).alias(
        "nearest"
    )
    neighbor_lists = keep_best(candidates, k, decimals).groupBy("query").agg(nearest)
    joined = lookup(
        _with_query_fingerprint(queries).drop("vector"), neighbor_lists, "query"
    ).drop("query")
    return joined.withColumn("nearest", F.coalesce("nearest", F.array()))


def explode_nearest(df: DataFrame, key: str = "id") -> DataFrame:
    """Explode ``nearest`` into rows of ``rank``, ``neighbor_<key>`` and ``score``."""
    other_columns = [name for name in df.columns if name != "nearest"]
    return df.select(*other_columns, F.posexplode("nearest")).select(
        *other_columns,
        (F.col("pos") + 1).alias("rank"),
        F.col("col.key").alias(f"neighbor_{key}"),
        "col.score",
    )


def explode_nearest_excluding(
    df: DataFrame, k: int, key: str = "id", exclude: Exclude = "self"
) -> DataFrame:
    """Apply :func:`explode_nearest` to the first k entries of ``nearest`` that are not excluded."""
    if exclude == "self":
        neighbors = F.slice(
            F.filter("nearest", lambda neighbor: neighbor["key"] != F.col(key)), 1, k
        )
    else:
        neighbors = F.slice("nearest", 2, k)
    return explode_nearest(df.withColumn("nearest", neighbors), key)


def format_neighbor_lists(neighbors: DataFrame, key: str = "id") -> DataFrame:
    """Return each item's comma-separated ``neighbor_<key>s`` in rank order, and its ``top_score``."""
    neighbor_column = f"neighbor_{key}"
    ranked_keys = F.sort_array(F.collect_list(F.struct("rank", neighbor_column)))[
        neighbor_column
    ]
    return neighbors.groupBy(key).agg(
        F.array_join(ranked_keys.cast("array<string>"), ",").alias(
            f"{neighbor_column}s"
        ),
        F.max("score").alias("top_score"),
    )


def _top_candidates_by_partition(
    queries: DataFrame,
    candidates: DataFrame,
    excluded_pairs: DataFrame,
    k: int,
    bucket_counts: list[int],
) -> DataFrame:
    """Search the candidates in ``parts`` hash buckets per query; n buckets use ids n to 2n-1."""

    def bucket_id(num_buckets: Column) -> Column:
        return (num_buckets + F.pmod(F.xxhash64("key"), num_buckets)).alias("cell")

    num_buckets = F.col("parts")
    excluded_counts = lookup(
        excluded_pairs, queries.select("query", "parts"), "query", "inner"
    )
    excluded_counts = excluded_counts.groupBy("query", bucket_id(num_buckets)).count()
    bucket_queries = queries.withColumn(
        "cell", F.explode(F.sequence(num_buckets, 2 * num_buckets - 1))
    )
    bucket_queries = bucket_queries.join(excluded_counts, ["query", "cell"], "left")
    depth = (F.zeroifnull("count") + k).alias("depth")
    bucket_queries = bucket_queries.select(
        "query", "vector", depth, F.array("cell").alias("cells")
    )
    bucket_ids = F.array(*(bucket_id(F.lit(count)) for count in bucket_counts))
    return find_top_candidates(
        bucket_queries, candidates.withColumn("cells", bucket_ids)
    )


def _with_query_fingerprint(rows: DataFrame) -> DataFrame:
    return rows.withColumn("query", fingerprint(F.col("vector")))
