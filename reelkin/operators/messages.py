"""Encoding, decoding and auditing messages. Decoding supports streaming and batch DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.messages import decode_json, encode_json, field_kinds
from reelkin.operators.records import cast_numeric
from reelkin.schema import MOVIE_COLUMNS


def encode_messages(movies: DataFrame) -> DataFrame:
    """Return one ``payload`` per row, with id, minute and rating as JSON numbers."""
    return cast_numeric(movies).select(encode_json().alias("payload"))


def decode_messages(
    messages: DataFrame, columns: Sequence[str] = MOVIE_COLUMNS
) -> DataFrame:
    """Add the ``good`` validity flag and the typed movie ``columns`` (null for malformed payloads)."""
    # Filters are not pushed through a generator, so each payload is parsed only once.
    movie = F.explode(F.array(decode_json(F.col("payload"), columns)))
    return messages.withColumn("_movie", movie).select(
        *messages.columns, F.col("_movie").isNotNull().alias("good"), "_movie.*"
    )


def decode_valid_messages(
    messages: DataFrame, columns: Sequence[str] = MOVIE_COLUMNS
) -> DataFrame:
    """Decode messages and keep those whose payload is a JSON object."""
    return decode_messages(messages, columns).filter("good").drop("good")


def audit_fields(messages: DataFrame) -> DataFrame:
    """Count messages by field and value type to detect schema drift.

    Missing movie columns are reported as ``absent``. Invalid payloads are reported as ``malformed``
    under an empty field name.
    """

    def build_entry(field: Column, kind: str) -> Column:
        return F.struct(field.alias("field"), F.lit(kind).alias("kind"))

    field_types = F.col("kinds")
    missing_fields = F.array_except(F.lit(list(MOVIE_COLUMNS)), field_types["field"])
    audit_entries = F.coalesce(
        F.concat(
            F.array_distinct(field_types),
            F.transform(missing_fields, lambda name: build_entry(name, "absent")),
        ),
        F.array(build_entry(F.lit(""), "malformed")),
    )
    return (
        messages.select("seq", field_kinds(F.col("payload")).alias("kinds"))
        .select("seq", F.inline(audit_entries))
        .groupBy("field", "kind", F.col("field").isin(*MOVIE_COLUMNS).alias("known"))
        .agg(
            F.count("*").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
