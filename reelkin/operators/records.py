"""Casting, projecting and deduplicating movie records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.clock import DAY_SECONDS, window_start
from reelkin.functions.numbers import read_decimal, read_id
from reelkin.functions.text import empty_as_null
from reelkin.schema import CONTENT_COLUMNS

TRAINING_COLUMNS = ("name", *CONTENT_COLUMNS)
# Column projections for training, the model, catalog enrichment and the arrival log.
VIEWS = {
    "training": ("id", *TRAINING_COLUMNS),
    "model": ("id", "name", "vector"),
    "lookup": ("id", "poster_filename", "name"),
    "log": ("name", "genre", "rating"),
}

_NUMERIC_PARSERS = {"id": read_id, "minute": read_decimal, "rating": read_decimal}


def cast_numeric(
    df: DataFrame, columns: Sequence[str] = tuple(_NUMERIC_PARSERS)
) -> DataFrame:
    """Cast string ``id``, ``minute`` and ``rating`` columns to numbers; invalid values become null."""
    string_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    return df.withColumns(
        {name: _NUMERIC_PARSERS[name](F.col(name)) for name in string_columns}
    )


def select_view(df: DataFrame, view: str, *extra_columns: str | Column) -> DataFrame:
    """Select any ``extra_columns``, followed by the columns of one of the ``VIEWS``."""
    return df.select(*extra_columns, *VIEWS[view])


def fill_text_nulls(
    df: DataFrame, columns: Sequence[str] = CONTENT_COLUMNS
) -> DataFrame:
    """Replace nulls in ``columns`` with empty strings."""
    return df.fillna("", subset=list(columns))


def empty_text_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings in ``columns`` with nulls, as a CSV round trip would."""
    return df.withColumns({name: empty_as_null(F.col(name)) for name in columns})


def has_rows(df: DataFrame) -> bool:
    """Return whether the DataFrame is non-empty, reading as little data as possible."""
    return not df.isEmpty()


def count_rows(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and the count of null or invalid ids, ``unreadable_ids``."""
    invalid_id_count = F.count_if(F.col("id").isNull()).alias("unreadable_ids")
    return cast_numeric(df).agg(F.count("*").alias("row_count"), invalid_id_count)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def filter_valid_ids(df: DataFrame) -> DataFrame:
    """Return the rows with a valid ``id``, cast to a number."""
    return cast_numeric(df, ["id"]).filter(F.col("id").isNotNull())


def filter_invalid_ids(raw_df: DataFrame) -> DataFrame:
    """Return the rows with a null or unparseable ``id``, keeping their raw values."""
    return raw_df.filter(read_id(F.col("id")).isNull())


def last_per_id(
    df: DataFrame,
    columns: Sequence[str],
    order: str | Column = "seq",
    **aggregates: Column
) -> DataFrame:
    """Return ``columns`` from the last row per id, including nulls, plus any ``aggregates``.

    Duplicates are partially aggregated before the shuffle, so replayed records do not cause skew.
    """
    return _deduplicate_by_id(df, F.max_by(F.struct(*columns), order), aggregates)


def first_per_id(
    df: DataFrame, columns: Sequence[str], order: str | Column = "row_no"
) -> DataFrame:
    """Return ``columns`` from the first row per id, including nulls."""
    return _deduplicate_by_id(df, F.min_by(F.struct(*columns), order), {})


def last_day_start(landed: DataFrame) -> Column:
    """Return the start of the UTC day of the latest ``landed_at``, as a literal."""
    midnight_micros = F.unix_micros(window_start(F.max("landed_at"), DAY_SECONDS))
    return F.timestamp_micros(
        F.lit(landed.agg(midnight_micros).first()[0]).cast("long")
    )


def before_last_day(landed: DataFrame) -> DataFrame:
    """Keep the rows that landed before the UTC day of the latest ``landed_at``."""
    return landed.filter(F.col("landed_at") < last_day_start(landed))


def _deduplicate_by_id(
    df: DataFrame, row_selector: Column, aggregates: dict[str, Column]
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped = (
        filter_valid_ids(df).groupBy("id").agg(row_selector.alias("_row"), *agg_exprs)
    )
    return grouped.select("id", "_row.*", *aggregates)
