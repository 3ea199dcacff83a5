"""Streaming ingestion of topic messages into CSV batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.functions.clock import batch_label
from reelkin.operators.csv_records import read_batches
from reelkin.operators.messages import decode_messages, decode_valid_messages
from reelkin.operators.records import cast_numeric
from reelkin.session import cached
from reelkin.sources.csv_files import read_csv_folder, write_batch
from reelkin.sources.store import Draft, Store
from reelkin.streaming.deliveries import (
    FLUSH_INTERVAL,
    append_rows,
    commit_micro_batches,
    deduplicate_stream,
)


def land_stream(
    messages: DataFrame, store: Store, interval: str | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Write each micro-batch's valid messages as one CSV batch, and the rest to ``quarantine``.

    Records are written in ``seq`` order, so file order identifies each movie's latest record.
    """

    def land_batch(batch_df: DataFrame, draft: Draft) -> None:
        invalid_payload = F.when(~F.col("good"), F.col("payload"))
        with cached(
            decode_messages(batch_df).withColumn("payload", invalid_payload)
        ) as decoded:
            counts = F.count_if("good"), F.count_if(~F.col("good"))
            valid_count, invalid_count, label = decoded.select(
                *counts, batch_label(F.now())
            ).first()
            if valid_count:
                write_batch(decoded.filter("good").orderBy("seq"), draft, label)
            if invalid_count or "quarantine" not in draft:
                draft.append(
                    "quarantine",
                    decoded.filter(~F.col("good")).select(*batch_df.columns),
                )

    return commit_micro_batches(messages, store, land_batch, interval)


def read_landed_records(store: Store) -> DataFrame:
    """Return the typed landed records, each with the ``batch_label`` of its CSV batch."""
    records = cast_numeric(read_batches(read_csv_folder(store.spark, store.root)))
    return records.withColumn(
        "batch_label", F.element_at(F.split("file_path", "/"), -2)
    )


def deduplicate_messages(
    messages: DataFrame, path: str, interval: str | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Append valid messages, deduplicated by payload. The output can be ingested as a topic."""
    hashed = messages.withColumn("payload_sha256", F.sha2("payload", 256))
    deduplicated = decode_valid_messages(
        deduplicate_stream(hashed, "payload_sha256"), ["id", "name"]
    )
    return append_rows(deduplicated, path, interval)
