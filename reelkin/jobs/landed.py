"""Maintenance jobs for landed data. Invalid input goes to the job's ``quarantine`` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.changes import upsert_movies
from reelkin.operators.csv_records import (
    file_order,
    has_wrong_header,
    is_csv_file,
    read_batches,
)
from reelkin.operators.quality import check_batch_files
from reelkin.operators.records import (
    TRAINING_COLUMNS,
    cast_numeric,
    last_per_id,
    filter_invalid_ids,
)
from reelkin.schema import ATTRIBUTE_COLUMNS
from reelkin.sources.store import Store, Version


def validate_batches(files_df: DataFrame, store: Store) -> Version:
    """Publish a ``report`` on all batch files and copy those with bad headers to ``quarantine``."""
    invalid_files_df = files_df.filter(is_csv_file() & has_wrong_header())
    return store.publish(
        {"report": check_batch_files(files_df), "quarantine": invalid_files_df}
    )


def compact_landed(landed_df: DataFrame, store: Store) -> Version:
    """Publish ``movies``: each movie's latest record, record count and first/last landing times."""
    movies_df = last_per_id(
        landed_df,
        (*ATTRIBUTE_COLUMNS, "seq"),
        copies=F.count("*"),
        first_landed_at=F.min("landed_at"),
        last_landed_at=F.max("landed_at"),
    )
    return store.publish(
        {"movies": cast_numeric(movies_df), "quarantine": filter_invalid_ids(landed_df)}
    )


def create_training_table(landed_df: DataFrame, store: Store) -> Version:
    """Publish ``movies`` with the training columns from each movie's latest record."""
    return store.publish({"movies": last_per_id(landed_df, TRAINING_COLUMNS)})


def merge_batches(files_df: DataFrame, store: Store) -> Version:
    """Upsert each movie's last record in the batch files into the stored training table.

    The ``action`` column of ``movies`` records the merge action applied to each row.
    """
    records_df = read_batches(files_df)
    draft = store.begin(store.version())
    changes_df = last_per_id(records_df, TRAINING_COLUMNS, file_order())
    draft.replace("movies", upsert_movies(draft.table("movies"), changes_df))
    draft.replace("quarantine", filter_invalid_ids(records_df))
    return draft.commit()
