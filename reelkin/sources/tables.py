"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.schema import TABLE_SCHEMAS
from reelkin.session import core_count, ensure_parallelism
from reelkin.sources.filesystem import Folder

MAX_STOP_WORDS = 100_000
DELIVERY_BYTES_PER_CORE = 256 << 20

# Each row holds an entire file, so rows are few and large and a row group may span several splits.
_CSV_SPLITS_PER_CORE = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog export's CSV files, rebalanced if needed for parallel parsing."""
    return ensure_parallelism(
        read_table(spark, data_dir, "catalog_files"), _CSV_SPLITS_PER_CORE
    )


def read_batch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch files, rebalanced if needed. Return no rows if nothing has landed yet."""
    if not Folder(spark, data_dir).exists("batch_files.parquet"):
        return spark.createDataFrame([], TABLE_SCHEMAS["batch_files"])
    return ensure_parallelism(
        read_table(spark, data_dir, "batch_files"), _CSV_SPLITS_PER_CORE
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, single_batch: bool = False
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive.

    A backlog is split into micro-batches of bounded size. Files may not be in ``seq`` order, so
    jobs that depend on that order must set ``single_batch`` to read the backlog all at once.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if not single_batch:
        reader = reader.option(
            "maxBytesPerTrigger", DELIVERY_BYTES_PER_CORE * core_count(spark)
        )
    # File streams reject a path to a single file, but accept a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the stop words, a short list that becomes part of the model's settings."""
    rows = read_table(spark, data_dir, "stop_words").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop list may hold at most {MAX_STOP_WORDS} words.")
    return sorted(row.word for row in rows if row.word is not None)
