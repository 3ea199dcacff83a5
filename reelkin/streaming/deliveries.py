"""Exactly-once streaming sinks.

Every job takes a trigger ``interval`` between micro-batches; with ``None`` it processes the
available data and stops. Checkpoints are stored inside each job's output directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelkin.functions.clock import BATCH_SECONDS
from reelkin.session import ensure_parallelism
from reelkin.sources.store import Draft, Store

FLUSH_INTERVAL = f"{BATCH_SECONDS} seconds"
LIVE_INTERVAL = "5 seconds"
DEDUP_SALT_BUCKETS = 64

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def commit_micro_batches(
    stream: DataFrame,
    store: Store,
    write_fn: Callable[[DataFrame, Draft], None],
    interval: str | None,
    output_mode: str = "append",
    then: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Commit each micro-batch as one store version, and call ``then`` after the commit.

    ``write_fn`` receives a draft containing the previous version's tables. Commits are idempotent:
    each version records its query and batch ids, so a micro-batch replayed after a crash is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart at zero with a new checkpoint, but the query id changes too.
        batch_key = f"{store.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}/{batch_id}"
        latest = store.latest()
        if latest is not None and latest.notes.get("delivery") == batch_key:
            # Stateful operators upstream save their state only when their rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            draft = store.begin(latest)
            write_fn(
                ensure_parallelism(_rebind_to_session(batch_df, store.spark)), draft
            )
            draft.commit(delivery=batch_key)
        if then is not None:
            then()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return _start_query(writer, store.root, interval)


def append_rows(stream: DataFrame, path: str, interval: str | None) -> StreamingQuery:
    """Append a stream to a Parquet table using Spark's built-in exactly-once file sink."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", path), path, interval
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, regardless of how far apart the duplicates arrive.

    Streaming deduplication does not pre-aggregate, so a salted pass first reduces hot-key skew.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id() % DEDUP_SALT_BUCKETS)
    return salted.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])


def _rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``spark``, since stateful streams disable AQE in their own session."""
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def _start_query(
    writer: DataStreamWriter, root: str, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
