"""Snapshot diffs, upserts and revision history for movies. Empty strings are treated as null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ordering import (
    running_max,
    running_sum,
    with_range_slice,
    with_preceding_aggregate,
)
from reelkin.operators.records import (
    TRAINING_COLUMNS,
    cast_numeric,
    empty_text_to_null,
    filter_valid_ids,
)
from reelkin.schema import ATTRIBUTE_COLUMNS
from reelkin.session import materialize


def diff_movies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the movies ``added``, ``removed`` or ``changed``. Both inputs must be unique by id."""
    changed_columns = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in ATTRIBUTE_COLUMNS
    ]
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    joined = _join_old_and_new(old, new, ATTRIBUTE_COLUMNS)
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id",
        change.alias("change"),
        F.when(change == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        F.col("old.name").alias("old_name"),
        F.col("new.name").alias("new_name"),
    )


def upsert_movies(
    target: DataFrame, changes: DataFrame, columns: Sequence[str] = TRAINING_COLUMNS
) -> DataFrame:
    """Upsert whole rows by id and record the ``action`` applied to each movie."""
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("updated")
    )
    merged = _join_old_and_new(target, changes, columns).withColumn(
        "now", F.coalesce("new", "old")
    )
    return merged.select("id", "now.*", action.alias("action"))


def revision_history(landed: DataFrame) -> DataFrame:
    """Collapse each movie's consecutive identical records into numbered SCD Type 2 versions.

    The scan is range-partitioned to spread a heavily skewed movie id over many tasks. Rows are
    compared by a digest, which keeps descriptions out of the shuffles.
    """
    rows = empty_text_to_null(cast_numeric(filter_valid_ids(landed)), TRAINING_COLUMNS)
    # Adding zero normalizes -0.0 to 0.0, so both serialize to the same JSON.
    tracked_fields = F.struct(
        *TRAINING_COLUMNS, (F.col("rating") + 0.0).alias("rating")
    )
    digest = F.unhex(F.sha2(F.to_json(tracked_fields), 256)).alias("digest")
    window_args = {"order": ["seq"], "keys": ["id"]}
    hashed = materialize(
        rows.select("id", "seq", "landed_at", "name", "rating", digest)
    )
    sliced = with_range_slice(hashed, **window_args)

    sliced = with_preceding_aggregate(
        sliced, "previous", running_max(F.struct("seq", "digest")), **window_args
    )
    is_new_version = (~F.col("digest").eqNullSafe(F.col("previous.digest"))).cast("int")
    numbered = with_preceding_aggregate(
        sliced, "earlier_starts", running_sum(is_new_version), **window_args
    )
    version = (F.col("earlier_starts") + is_new_version).cast("int").alias("version")
    first = F.min_by(F.struct("name", "rating", "seq", "landed_at"), "seq").alias(
        "first"
    )
    versions = materialize(
        numbered.groupBy("id", version).agg(first, F.count("*").alias("copies"))
    )

    end_times = versions.select("id", F.col("version") - 1, "first.landed_at")
    return versions.join(
        end_times.toDF("id", "version", "valid_to"), ["id", "version"], "left"
    ).select(
        "id",
        "version",
        "first.name",
        "first.rating",
        F.col("first.seq").alias("first_seq"),
        "copies",
        F.col("first.landed_at").alias("valid_from"),
        "valid_to",
    )


def _join_old_and_new(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Full outer join on ``id`` into ``old`` and ``new`` structs, null where the id is absent."""
    old, new = (
        empty_text_to_null(df, columns).select("id", F.struct(*columns).alias(name))
        for df, name in ((old, "old"), (new, "new"))
    )
    return old.join(new, "id", "full")
