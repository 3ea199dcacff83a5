"""Queries on batch files, landed rows and their source messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.jobs.landed import (
    compact_landed,
    create_training_table,
    merge_batches,
    validate_batches,
)
from reelkin.operators.changes import revision_history
from reelkin.operators.csv_records import (
    is_csv_file,
    read_batches,
    report_wrong_headers,
)
from reelkin.operators.messages import audit_fields
from reelkin.operators.ordering import latest_rows
from reelkin.operators.records import (
    cast_numeric,
    count_rows,
    select_view,
    union_batches,
)
from reelkin.operators.sketches import distinct_movies_per_day
from reelkin.plans.common import create_store
from reelkin.session import ensure_parallelism
from reelkin.sources.tables import read_batch_table, read_table


def read_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all batch files into one typed DataFrame, reporting files with an invalid header."""
    files_df = read_batch_table(spark, data_dir)
    report_wrong_headers(files_df.filter(is_csv_file()))
    return cast_numeric(read_batches(files_df))


def validate_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch file's name, header, field counts and numeric values before training."""
    files_df = read_batch_table(spark, data_dir)
    return validate_batches(files_df, create_store(spark, "validation")).table("report")


def compact_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed rows into a stored table with the latest row for each movie."""
    landed_df = read_table(spark, data_dir, "landed_rows")
    return compact_landed(landed_df, create_store(spark, "compacted")).table("movies")


def merge_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the landed rows, then upsert the new batch files into it."""
    store = create_store(spark, "training-table")
    create_training_table(read_table(spark, data_dir, "landed_rows"), store)
    return merge_batches(read_batch_table(spark, data_dir), store).table("movies")


def movie_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's SCD Type 2 history, with validity intervals, from the landed rows."""
    return revision_history(read_table(spark, data_dir, "landed_rows"))


def count_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and rows without a valid id in the catalog, landed rows and batch files."""
    sources = {
        "movie_catalog": read_table(spark, data_dir, "movie_catalog"),
        "landed_rows": read_table(spark, data_dir, "landed_rows"),
        "batch_files": read_batches(read_batch_table(spark, data_dir)),
    }
    count_dfs = (
        count_rows(df).withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    return union_batches(*count_dfs).select("source", "row_count", "unreadable_ids")


def latest_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest landed rows, oldest first, to check training data freshness."""
    landed_df = cast_numeric(read_table(spark, data_dir, "landed_rows"))
    return select_view(latest_rows(landed_df), "log", "position", "seq", "landed_at")


def approx_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of landed movies and the exact row count per day."""
    return distinct_movies_per_day(read_table(spark, data_dir, "landed_rows"))


def audit_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schema drift and malformed payloads in the topic."""
    return audit_fields(
        ensure_parallelism(read_table(spark, data_dir, "topic_messages"))
    )
