"""Streaming jobs that upsert into or join with the movie catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.functions.display import display_name
from reelkin.operators.joins import lookup, prefilter_by_keys
from reelkin.operators.messages import decode_messages, decode_valid_messages
from reelkin.operators.posters import distinct_assets, flag_posters
from reelkin.operators.records import (
    VIEWS,
    cast_numeric,
    first_per_id,
    last_per_id,
    select_view,
)
from reelkin.schema import ATTRIBUTE_COLUMNS
from reelkin.session import cached, materialize
from reelkin.sources.store import Draft, Store
from reelkin.streaming.deliveries import FLUSH_INTERVAL, commit_micro_batches


def upsert_catalog(
    messages: DataFrame,
    catalog: DataFrame,
    store: Store,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Upsert messages by id into a table seeded with the first catalog row of each movie.

    Each micro-batch writes only the affected movies. Messages without a valid id go to
    ``quarantine``.
    """
    if store.latest() is None:
        seed_columns = {"last_seq": F.lit(None).cast("long"), "in_catalog": F.lit(True)}
        movies = cast_numeric(first_per_id(catalog, ATTRIBUTE_COLUMNS))
        store.publish({"movies": movies.withColumns(seed_columns)})

    def upsert_batch(batch_df: DataFrame, draft: Draft) -> None:
        is_invalid = F.col("id").isNull()
        invalid_payload = F.when(is_invalid, F.col("payload"))
        with cached(
            decode_messages(batch_df).withColumn("payload", invalid_payload)
        ) as decoded:
            latest = last_per_id(decoded, ATTRIBUTE_COLUMNS, last_seq=F.max("seq"))
            draft.append(
                "movies",
                latest.withColumn("in_catalog", F.lit(False)),
                _get_latest_rows,
            )
            draft.append(
                "quarantine", decoded.filter(is_invalid).select(*batch_df.columns)
            )

    return commit_micro_batches(messages, store, upsert_batch, interval)


def read_upserted_catalog(store: Store) -> DataFrame:
    """Return each movie's current row, its ``last_seq`` and its ``origin``."""
    origin = (
        F.when(F.col("last_seq").isNull(), "catalog")
        .when(F.col("in_catalog"), "both")
        .otherwise("topic")
    )
    return (
        _get_latest_rows(store.table("movies"))
        .withColumn("origin", origin)
        .drop("in_catalog")
    )


def enrich_arrivals(
    messages: DataFrame,
    catalog: DataFrame,
    listing: DataFrame,
    store: Store,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Append each valid message to ``enriched`` with a poster URL, preferring catalog values.

    The catalog and listing are snapshotted when the stream starts.
    """
    catalog_lookup = first_per_id(catalog, ["name", "poster_filename"])
    catalog_lookup = materialize(
        catalog_lookup.select("id", F.struct("name", "poster_filename").alias("listed"))
    )
    assets = materialize(distinct_assets(listing))

    def enrich_batch(batch_df: DataFrame, draft: Draft) -> None:
        incoming = materialize(
            select_view(
                decode_valid_messages(batch_df, VIEWS["lookup"]), "lookup", "seq"
            )
        )
        joined = materialize(
            lookup(
                incoming, prefilter_by_keys(catalog_lookup, incoming, "id"), "id"
            ).select(
                "seq",
                "id",
                F.col("listed").isNotNull().alias("in_catalog"),
                display_name(F.col("listed.name"), F.col("name")).alias("name"),
                F.coalesce("listed.poster_filename", "poster_filename").alias(
                    "poster_filename"
                ),
            )
        )
        poster_keys = joined.select(F.col("poster_filename").alias("poster_name"))
        enriched = flag_posters(
            joined, prefilter_by_keys(assets, poster_keys, "poster_name")
        )
        draft.append("enriched", enriched.select(*joined.columns, "poster_url"))

    return commit_micro_batches(messages, store, enrich_batch, interval)


def _get_latest_rows(movies: DataFrame) -> DataFrame:
    """Return the row with the highest ``last_seq`` for each movie.

    Wrapping ``last_seq`` in a struct makes the null on catalog rows sort lowest.
    """
    columns = (*ATTRIBUTE_COLUMNS, "last_seq")
    return last_per_id(
        movies, columns, F.struct("last_seq"), in_catalog=F.bool_or("in_catalog")
    )
