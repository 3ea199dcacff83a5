"""Joins for skewed keys and for inputs of very different sizes.

Adaptive query execution detects skew from compressed sizes. Repeated keys compress so well that it
can miss them, and it cannot predict join fan-out. These joins count rows per key first and salt the
hot keys. Counted inputs are read twice, so they should be stored or materialized.
A table that is small enough to broadcast is joined without a shuffle, so no counting is needed.
"""

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.session import is_broadcastable, materialize, task_count

# A key is hot if it produces more join output rows than this.
HOT_ROWS = 10_000
# Maximum number of hot keys to salt. Any remaining key has less than 0.1% of the rows.
SALTED_KEYS = 1000
# Assumes rows with a few numeric columns, for a total of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

_SALT_COLUMNS = ("_left_salt", "_right_salt")

# Maps each hot key's hash to its number of (left, right) salt buckets.
_SaltCounts = dict[int, tuple[int, int]]


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, salting hot keys in ``rows``."""
    keys = [on] if isinstance(on, str) else on
    key_hash = _digest(rows, keys)
    salt_counts = (
        {}
        if is_broadcastable(table)
        else _allocate_hot_key_salts(rows.select(key_hash, F.lit(True)))
    )
    if not salt_counts:
        return rows.join(table, keys, how)
    rows, table = _salt_join_inputs(rows, table, key_hash, salt_counts)
    return rows.join(table, [*keys, *_SALT_COLUMNS], how).drop(*_SALT_COLUMNS)


def skew_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, counting keys on both sides and salting the hot ones."""
    key_hash = _digest(left, [on])
    salt_counts = _allocate_hot_key_salts(
        left.select(key_hash, F.lit(True)).union(right.select(key_hash, F.lit(False)))
    )
    if not salt_counts:
        return left.join(right, on, how)
    # An explicit partition count stops AQE from coalescing partitions when the input is small.
    num_partitions = task_count(left.sparkSession)
    keys = [on, *_SALT_COLUMNS]
    salted_left, salted_right = (
        df.repartition(num_partitions, *keys)
        for df in _salt_join_inputs(left, right, key_hash, salt_counts)
    )
    matched_df = salted_left.join(salted_right, keys).drop(*_SALT_COLUMNS)
    if how == "inner":
        return matched_df
    unmatched_df = lookup(left, right.select(on).distinct(), on, "anti")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def lookup_with_row_count(
    rows: DataFrame, table: DataFrame, count: int, on: str, how: str
) -> DataFrame:
    """Like :func:`lookup`, but broadcast the numeric ``table`` if its row ``count`` is small."""
    if count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), on, how)
    return lookup(rows, table, on, how)


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prefilter a large ``table`` with a semi join before joining it to far fewer ``rows``.

    Keys are compared by hash to bound their size. Every row whose key is in ``rows`` is retained.
    """
    if is_broadcastable(table):
        return table
    key_hash = _digest(table, [key])
    distinct_hashes = materialize(rows.select(key_hash.alias("_digest")).distinct())
    hashed_df = table.withColumn("_digest", key_hash)
    return lookup_with_row_count(
        hashed_df, distinct_hashes, distinct_hashes.count(), "_digest", "semi"
    ).drop("_digest")


def materialize_for_lookup(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Materialize expensive ``rows`` if a :func:`lookup` in ``table`` would read them twice."""
    return rows if is_broadcastable(table) else materialize(rows)


def column_named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def _digest(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``rows`` so that both sides hash identically."""
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))


def _allocate_hot_key_salts(key_hashes: DataFrame) -> _SaltCounts:
    """Allocate a few salt buckets per task across hot keys, in proportion to their output rows."""
    is_left = F.col("is_left")
    side_counts = [
        F.greatest(F.count_if(side), F.lit(1)).cast("double")
        for side in (is_left, ~is_left)
    ]
    key_stats = key_hashes.toDF("digest", "is_left").groupBy("digest")
    key_stats = key_stats.agg(
        (side_counts[0] * side_counts[1]).alias("rows"),
        (side_counts[0] / side_counts[1]).alias("ratio"),
    )
    hot_keys = (
        key_stats.filter(F.col("rows") > HOT_ROWS)
        .orderBy(F.desc("rows"))
        .take(SALTED_KEYS)
    )

    total_buckets = 4 * task_count(key_hashes.sparkSession)
    rows_per_bucket = max(
        math.ceil(HOT_ROWS / 4), sum(key.rows for key in hot_keys) / total_buckets
    )
    salt_counts = {}
    for key in hot_keys:
        num_buckets = math.ceil(key.rows / rows_per_bucket)
        # Equal bucket sizes on both sides minimize row replication.
        left_buckets = min(num_buckets, math.ceil(math.sqrt(num_buckets * key.ratio)))
        salt_counts[key.digest] = (left_buckets, math.ceil(num_buckets / left_buckets))
    return salt_counts


def _salt_join_inputs(
    left: DataFrame, right: DataFrame, key_hash: Column, parts: _SaltCounts
) -> tuple[DataFrame, DataFrame]:
    """Hash each side's rows into salt buckets and replicate them for each salt of the other."""

    def get_bucket_count(side: int) -> Column:
        entries = chain.from_iterable(
            (key, counts[side]) for key, counts in parts.items()
        )
        counts_by_hash = F.create_map(*map(F.lit, entries))
        return F.when(key_hash.isin(list(parts)), counts_by_hash[key_hash]).otherwise(1)

    def add_salts(rows: DataFrame, side: int, other_side: int) -> DataFrame:
        salt = F.pmod(_row_hash(rows), get_bucket_count(side))
        other_salts = F.explode(F.sequence(F.lit(0), get_bucket_count(other_side) - 1))
        return rows.withColumn(_SALT_COLUMNS[side], salt).withColumn(
            _SALT_COLUMNS[other_side], other_salts
        )

    return add_salts(left, 0, 1), add_salts(right, 1, 0)


def _row_hash(rows: DataFrame) -> Column:
    """Hash a row with its partition id, which spreads duplicates and is stable on task retries.

    Spark cannot hash maps or variants, so columns containing them are excluded.
    """
    hashable_columns = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.hash(F.spark_partition_id(), *map(column_named, hashable_columns))
