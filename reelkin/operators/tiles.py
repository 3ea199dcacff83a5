"""Distributed block matrix multiplication.

Vectors are hashed into blocks of bounded size, and each pair of blocks is processed by one task as
a tile of the similarity matrix. Load stays balanced regardless of skew in terms or texts. The full
matrix is never materialized as rows: a kernel reduces each tile to the few results needed.

Rows may have a ``cells`` column of blocking keys. They are then compared only with rows that share
a cell, once per shared cell, and only cells too large for one task are split into blocks.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F

from reelkin.functions.vectors import term_count
from reelkin.operators.joins import lookup_with_row_count
from reelkin.operators.sparse import drain_to_table, narrowed
from reelkin.session import MAX_TASKS, core_count, materialize, task_count

# Approximate limits on the vectors and total term entries per block (about 40 MB).
BLOCK_ROWS = 65_536
BLOCK_ENTRIES = 4_000_000
# Tiles are not split below this many pairs just to increase parallelism.
MIN_TILE_PAIRS = 4_000_000
# Shuffling a vector to a cell and indexing it costs as much as computing this many scores.
SCORES_PER_FILING = 4000

Kernel = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tiling:
    """Vectors partitioned into tiles, with the estimated cost of scoring them.

    Attributes:
        left, right: The two materialized sides of the product.
        vectors: The number of input rows, counting each once per cell.
        pairs: The number of pairs to score across all tiles.
        tiles: The rows, grouped by tile.
    """

    left: DataFrame
    right: DataFrame
    vectors: int
    pairs: float
    tiles: GroupedData

    @property
    def cost(self) -> float:
        """The estimated cost of processing all tiles, in units of one score computation."""
        return self.pairs + SCORES_PER_FILING * self.vectors

    def map(self, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel(left, right)`` on each tile. On the diagonal, both are the same object."""

        def run_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Split batches as they arrive to avoid keeping both the tile and its sides in memory.
            left_chunks = []
            right_chunks = []
            is_diagonal = True
            for batch in map(narrowed, batches):
                is_shared = pc.all(pc.and_(batch["_left"], batch["_right"])).as_py()
                is_diagonal = is_diagonal and is_shared
                left_chunks.append(batch if is_shared else batch.filter(batch["_left"]))
                right_chunks.append(
                    batch if is_shared else batch.filter(batch["_right"])
                )
            left = drain_to_table(left_chunks)
            right = left if is_diagonal else drain_to_table(right_chunks)
            right_chunks.clear()
            if len(left) * len(right) > MIN_TILE_PAIRS:
                pa.default_memory_pool().release_unused()
            if len(left) and len(right):
                yield from kernel(left, right)

        log.info("Scoring %.3g pairs of vectors", self.pairs)
        return self.tiles.applyInArrow(run_tile, schema)


def tile_between(left: DataFrame, right: DataFrame) -> Tiling:
    """Tile the product of two DataFrames, each with a ``vector`` column and key columns."""
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False)), allowMissingColumns=True
    )
    is_left = F.col("_is_left")
    size_aggs = _grid_size_aggregates(
        is_left, ~is_left, F.count_if(is_left).cast("double") * F.count_if(~is_left)
    )

    row_blocks = F.col("_down")
    col_blocks = F.col("_across")
    row = F.pmod("_hash", row_blocks)
    column = F.pmod("_hash", col_blocks)
    row_tiles = F.transform(
        _indices(col_blocks),
        lambda j: _tile_assignment(row * col_blocks + j, True, False),
    )
    column_tiles = F.transform(
        _indices(row_blocks),
        lambda i: _tile_assignment(i * col_blocks + column, False, True),
    )

    assignments = F.when(is_left, row_tiles).otherwise(column_tiles)
    rows, *layout = _partition_into_tiles(
        combined, size_aggs, assignments, triangular=False
    )
    sides = rows.filter(is_left).select(*left.columns), rows.filter(~is_left).select(
        *right.columns
    )
    return Tiling(*sides, *layout)


def tile_within(df: DataFrame) -> Tiling:
    """Tile the upper triangle of a DataFrame's product with itself."""
    count = F.count("*")
    size_aggs = _grid_size_aggregates(F.lit(True), F.lit(True), count / 2 * (count - 1))
    block_count = F.col("_down")
    block = F.pmod("_hash", block_count)

    def assign_tile(other_block: Column) -> Column:
        low = F.least(block, other_block)
        high = F.greatest(block, other_block)
        # Diagonal tiles are half the work, so they are numbered to run last.
        row = F.when(low == high, block_count).otherwise(high)
        return _tile_assignment(
            F.shiftright(row * (row - 1), 1) + low,
            block <= other_block,
            block >= other_block,
        )

    rows, *layout = _partition_into_tiles(
        df, size_aggs, F.transform(_indices(block_count), assign_tile), triangular=True
    )
    materialized = rows.select(*df.columns)
    return Tiling(materialized, materialized, *layout)


def _grid_size_aggregates(
    is_left: Column, is_right: Column, pair_count: Column
) -> list[Column]:
    def count_blocks(condition: Column) -> Column:
        by_entries = F.sum(F.when(condition, F.col("_terms"))) / BLOCK_ENTRIES
        return F.ceil(
            F.greatest(F.lit(1), F.count_if(condition) / BLOCK_ROWS, by_entries)
        )

    return [
        F.count("*").alias("_vectors"),
        pair_count.alias("_pairs"),
        F.count_if(is_right).alias("_width"),
        count_blocks(is_left).alias("_down"),
        count_blocks(is_right).alias("_across"),
    ]


def _partition_into_tiles(
    rows: DataFrame, size: list[Column], assignments: Column, triangular: bool
) -> tuple[DataFrame, int, float, GroupedData]:
    """Materialize the rows, collect grid size metrics and shuffle each row to its tiles."""
    helper_columns = {
        "_hash": F.xxhash64(*rows.columns),
        "_terms": term_count(F.col("vector")),
    }
    rows = rows.withColumns(helper_columns)
    observation = Observation()
    if "cells" in rows.columns:
        rows = materialize(rows)
        return rows, *_partition_by_cell(rows, size, assignments)
    rows = materialize(rows.observe(observation, *size))
    vector_count, pair_count, width, row_blocks, col_blocks = observation.get.values()
    tasks = min(core_count(rows.sparkSession), int(pair_count) // MIN_TILE_PAIRS)
    if triangular:
        row_blocks = max(row_blocks, math.isqrt(2 * tasks))
        tile_count = row_blocks * (row_blocks + 1) // 2
    else:
        # Square tiles minimize row replication.
        col_blocks = max(
            col_blocks, min(tasks, int(width * math.sqrt(tasks / max(pair_count, 1))))
        )
        row_blocks = max(row_blocks, tasks // col_blocks)
        tile_count = row_blocks * col_blocks
    grid = {
        "_down": F.lit(row_blocks).cast("long"),
        "_across": F.lit(col_blocks).cast("long"),
    }
    # Assign partitions explicitly: hashing would give some tasks several tiles and others none.
    partition_id = (F.col("_tile") % MAX_TASKS).cast("int")
    assigned = _explode_tile_assignments(
        rows.withColumns(grid), assignments
    ).withColumn("_task", partition_id)
    partitioned = assigned.repartitionById(min(tile_count, MAX_TASKS), "_task")
    return rows, vector_count, pair_count, partitioned.groupBy("_task", "_tile")


def _partition_by_cell(
    rows: DataFrame, size: list[Column], assignments: Column
) -> tuple[int, float, GroupedData]:
    exploded = rows.withColumn("cell", F.explode("cells")).drop("cells")
    cell_stats = materialize(
        exploded.groupBy("cell").agg(*size).filter(F.col("_pairs") > 0)
    )
    totals = (F.zeroifnull(F.sum(name)) for name in ("_vectors", "_pairs"))
    cell_count, vector_count, pair_count = cell_stats.agg(F.count("*"), *totals).first()
    assigned = _explode_tile_assignments(
        lookup_with_row_count(exploded, cell_stats, cell_count, "cell", "inner"),
        assignments,
    )
    # Target about one full tile of work per task, and round the task count up to whole waves.
    full_tiles = vector_count / (4 * BLOCK_ROWS) + pair_count / BLOCK_ROWS**2
    tasks_per_wave = task_count(rows.sparkSession)
    tasks = min(tasks_per_wave * (int(full_tiles / tasks_per_wave) + 1), MAX_TASKS)
    return (
        vector_count,
        pair_count,
        assigned.repartition(tasks, "cell", "_tile").groupBy("cell", "_tile"),
    )


def _explode_tile_assignments(rows: DataFrame, assignments: Column) -> DataFrame:
    return rows.select(
        *(c for c in rows.columns if not c.startswith("_")), F.inline(assignments)
    )


def _indices(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _tile_assignment(tile: Column, left: Column | bool, right: Column | bool) -> Column:
    return F.struct(
        tile.alias("_tile"), F.lit(left).alias("_left"), F.lit(right).alias("_right")
    )
