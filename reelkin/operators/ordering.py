"""Row numbers and running aggregates that avoid processing a large group in a single task.

A window function sorts each window partition in a single task. Here the rows are instead range
partitioned into slices of roughly equal size, so a large group spans many slices. Each slice (one
per Spark partition) is aggregated independently, then combined with the preceding slices' totals.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.session import is_broadcastable, materialize

SLICE_COLUMN = "_slice"

Order = Sequence[str | Column]


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum of integers, which is 0 over no rows."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum, which is null over no rows."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum, which is null over no rows."""
    return RunningAggregate(value, F.min, F.least)


def with_range_slice(
    rows: DataFrame, order: Order, keys: Sequence[str] = ()
) -> DataFrame:
    """Range partition the rows and add ``SLICE_COLUMN`` for :func:`with_preceding_aggregate`."""
    # Range boundaries are resampled on every evaluation, so materialize to keep them stable.
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def with_preceding_aggregate(
    sliced: DataFrame,
    name: str,
    running_agg: RunningAggregate,
    order: Order,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the aggregate of all preceding rows with the same non-null ``keys``."""
    frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(SLICE_COLUMN, *keys).orderBy(*order).rowsBetween(*frame)
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*frame)
    slice_totals = sliced.groupBy(SLICE_COLUMN, *keys).agg(
        running_agg.aggregate(running_agg.value).alias("_total")
    )
    # Only a slice's first group can start in an earlier slice, so this has at most one row per slice.
    preceding_totals = slice_totals.select(
        SLICE_COLUMN,
        *keys,
        running_agg.aggregate(F.col("_total")).over(slice_window).alias("_carried")
    ).dropna(subset="_carried")
    return (
        sliced.withColumn(
            name, running_agg.aggregate(running_agg.value).over(row_window)
        )
        .join(F.broadcast(preceding_totals), [SLICE_COLUMN, *keys], "left")
        .withColumn(name, running_agg.combine(F.col("_carried"), F.col(name)))
        .drop("_carried")
    )


def with_row_number(
    rows: DataFrame, order: Order, keys: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add consecutive 1-based row numbers per group of ``keys``, or globally if there are no keys."""
    if not keys:
        return _with_global_row_number(rows, order, name)
    if is_broadcastable(rows):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn(name, row_number.cast("long"))
    sliced = with_range_slice(rows, order, keys)
    indexed = with_preceding_aggregate(sliced, name, running_sum(F.lit(1)), order, keys)
    return indexed.select(*rows.columns, (F.col(name) + 1).alias(name))


def latest_rows(rows: DataFrame, n: int = 5, key: str = "seq") -> DataFrame:
    """Return the ``n`` rows with the highest key, with ``position`` numbered from oldest to newest."""
    latest = rows.orderBy(F.desc(key)).limit(n)
    return latest.withColumn("position", F.row_number().over(Window.orderBy(key)))


def _with_global_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Number rows by offsetting per-partition ids, avoiding a row-level window and its shuffle."""
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sliced = materialize(
        partitioned.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = sliced.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("rows"), F.max(name).alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy(SLICE_COLUMN)) - F.col("last")
    with_offsets = sliced.join(
        F.broadcast(slice_stats.select(SLICE_COLUMN, offset.alias("_shift"))),
        SLICE_COLUMN,
    )
    return with_offsets.select(
        *rows.columns, (F.col(name) + F.col("_shift")).alias(name)
    )
