"""Queries that run a streaming job over all available data in a table and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelkin.operators.recommend import with_neighbor_columns, similar_titles
from reelkin.plans.common import build_landed_store, create_store
from reelkin.schema import MOVIE_COLUMNS
from reelkin.session import work_folder
from reelkin.sources.model_store import load_model
from reelkin.sources.store import Store
from reelkin.sources.tables import read_stop_words, read_table, stream_table
from reelkin.streaming import catalog, landing, monitoring, serving, training


def land_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic to CSV batch files and return the records read back from them."""
    store = _run_until_caught_up(
        landing.land_stream, _read_topic_stream(spark, data_dir)
    )
    return landing.read_landed_records(store).select("batch_label", *MOVIE_COLUMNS)


def topic_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, train on the landed files, and serve requests from the published model."""
    batch_store = create_store(spark, "batches")
    model_store = create_store(spark, "models")
    topic_df = _read_topic_stream(spark, data_dir, whole=True)
    stop_words = read_stop_words(spark, data_dir)
    if (
        training.land_and_train(topic_df, stop_words, batch_store, model_store, k=0)
        is None
    ):
        neighbor_schema = "neighbor_id long, neighbor_name string, score double"
        return spark.createDataFrame(
            [], f"title string, rank int, id long, {neighbor_schema}"
        )
    model = load_model(model_store)
    neighbors_df = similar_titles(model, read_table(spark, data_dir, "title_requests"))
    enriched_df = with_neighbor_columns(neighbors_df, model)
    return enriched_df.select(
        "title", "rank", "id", "neighbor_id", "neighbor_name", "score"
    )


def stream_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of valid messages."""
    return _run_until_caught_up(
        monitoring.running_total, _read_topic_stream(spark, data_dir)
    ).table("total")


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion dashboard: running total, and the open batch's size and latest rows."""
    return monitoring.read_panel(
        _run_until_caught_up(monitoring.dashboard, _read_topic_stream(spark, data_dir))
    )


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per batch window, with the batch label and running total."""
    return monitoring.read_batch_counts(
        _run_until_caught_up(
            monitoring.batch_counts, _read_topic_stream(spark, data_dir)
        )
    )


def stream_batch_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest messages in each batch window."""
    return monitoring.read_batch_tail(
        _run_until_caught_up(monitoring.batch_tail, _read_topic_stream(spark, data_dir))
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages that arrive more than one batch window behind the latest event time seen."""
    return _run_until_caught_up(
        monitoring.late_messages, _read_topic_stream(spark, data_dir, whole=True)
    ).table("late")


def stream_producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize producer activity into runs, revealing the stalls between them."""
    store = _run_until_caught_up(
        monitoring.producer_runs, _read_topic_stream(spark, data_dir)
    )
    return monitoring.read_producer_runs(store)


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages to drop those replayed after a producer restart."""
    output_path = work_folder(spark, "distinct-messages")
    landing.deduplicate_messages(
        _read_topic_stream(spark, data_dir), output_path, interval=None
    ).awaitTermination()
    return spark.read.parquet(output_path).select("payload_sha256", "seq", "id", "name")


def stream_upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into the catalog, keeping one current row per movie."""
    catalog_df = read_table(spark, data_dir, "movie_catalog")
    store = _run_until_caught_up(
        catalog.upsert_catalog, _read_topic_stream(spark, data_dir), catalog_df
    )
    return catalog.read_upserted_catalog(store)


def stream_enrich_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming message with the movie's catalog name and poster URL."""
    lookup_dfs = [
        read_table(spark, data_dir, name)
        for name in ("movie_catalog", "bucket_objects")
    ]
    return _run_until_caught_up(
        catalog.enrich_arrivals, _read_topic_stream(spark, data_dir), *lookup_dfs
    ).table("enriched")


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the tag counts and vocabulary as movies are added and revised."""
    stop_words = read_stop_words(spark, data_dir)
    store = _run_until_caught_up(
        training.track_vocabulary, _read_topic_stream(spark, data_dir), stop_words
    )
    return store.table("vocabulary")


def stream_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of title requests from a saved model."""
    model_store = build_landed_store(spark, data_dir)
    requests_df = stream_table(spark, data_dir, "title_requests")
    return _run_until_caught_up(
        serving.answer_requests, requests_df, model_store
    ).table("answers")


def stream_score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming movie not seen in training to its nearest neighbor in the model."""
    model_store = build_landed_store(spark, data_dir)
    return _run_until_caught_up(
        serving.score_arrivals, _read_topic_stream(spark, data_dir), model_store
    ).table("matches")


def _read_topic_stream(
    spark: SparkSession, data_dir: str, whole: bool = False
) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages", whole)


def _run_until_caught_up(
    job: Callable[..., StreamingQuery], stream_df: DataFrame, *job_args
) -> Store:
    """Run a streaming job until all available input is processed; return its new output store."""
    store = create_store(stream_df.sparkSession, job.__name__)
    job(stream_df, *job_args, store, interval=None).awaitTermination()
    return store
