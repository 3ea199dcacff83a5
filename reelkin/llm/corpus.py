"""Corpus table schemas and document-level transformations shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.joins import MAX_BROADCAST_ROWS, column_named, lookup
from reelkin.session import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a text for use as a grouping or join key."""
    return F.unhex(F.left(F.sha2(value, 256), F.lit(32)))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`sanitized_text`."""
    return docs.select(F.col("doc_id").cast("long"), sanitized_text())


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    temp_col = unused_column_prefix(docs)
    with_struct = docs.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def join_narrow(
    rows: DataFrame, lookup_table: DataFrame, on: str, how: str
) -> DataFrame:
    """Join ``rows`` to a lookup table with a few fixed-width columns and one row per key.

    Triggers a count of the lookup table. A small table is broadcast to avoid shuffling ``rows``
    and their text; otherwise ``rows`` is shuffled with its hot keys salted.
    """
    lookup_table = materialize(lookup_table)
    if lookup_table.count() <= MAX_BROADCAST_ROWS:
        joined = rows.join(F.broadcast(lookup_table), on, how)
    else:
        joined = lookup(rows, lookup_table, on, how)
    added_cols = [name for name in joined.columns if name not in rows.columns]
    return joined.select(*map(column_named, [*rows.columns, *added_cols]))


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row per ``key``, which must be fixed-width and non-null.

    Only rows with duplicate keys are grouped, after map-side partial aggregation.
    """
    key_col = unused_column_prefix(docs)
    keyed = docs.withColumn(key_col, key)
    duplicate_flags = keyed.groupBy(key_col).agg(
        (F.count("*") > 1).alias(f"{key_col}_repeats")
    )
    flagged = join_narrow(
        keyed, duplicate_flags.filter(f"{key_col}_repeats"), key_col, "left"
    )
    is_unique = F.col(f"{key_col}_repeats").isNull()
    deduplicated = flagged.filter(is_unique).union(
        flagged.filter(~is_unique).dropDuplicates([key_col])
    )
    return deduplicated.drop(key_col, f"{key_col}_repeats")


def unused_column_prefix(docs: DataFrame) -> str:
    """Return a prefix for temporary columns that no column of ``docs`` starts with."""
    prefix = "_work"
    while any(column.lower().startswith(prefix) for column in docs.columns):
        prefix = f"_{prefix}"
    return prefix
