"""Batch windows, labels and dates, in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name prefix and window duration for landed batches.
BATCH_PREFIX = "batch_"
BATCH_SECONDS = 120

DAY_SECONDS = 86_400
MICROS_PER_SECOND = 1_000_000

_BATCH_FILE_PATTERN = (
    rf"(?:\A|/){BATCH_PREFIX}(\d\d\d\d)(\d\d)(\d\d)_(\d\d)(\d\d)([0-5]\d)\.csv\z"
)


def window_start(timestamp: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, seconds * MICROS_PER_SECOND))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def batch_label(timestamp: Column) -> Column:
    """Format a batch's flush time as ``batch_YYYYMMDD_HHMMSS``."""
    options = {"timeZone": "UTC", "timestampFormat": f"'{BATCH_PREFIX}'yyyyMMdd_HHmmss"}
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))


def flush_time(file_path: Column) -> Column:
    """Parse the timestamp in a ``batch_YYYYMMDD_HHMMSS.csv`` file name; other names return null."""
    parts = [
        F.regexp_extract(file_path, _BATCH_FILE_PATTERN, n).try_cast("int")
        for n in range(1, 7)
    ]
    return F.try_make_timestamp(*parts, timezone=F.lit("UTC"))
