"""Queries that train and publish a model. They return no rows if there is no training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.clock import DAY_SECONDS
from reelkin.functions.vectors import term_count
from reelkin.jobs import deployment
from reelkin.jobs.training import (
    landed_records,
    train,
    train_and_publish,
    update_and_publish,
)
from reelkin.model import Model
from reelkin.operators.recommend import with_neighbor_columns
from reelkin.operators.records import last_day_start
from reelkin.plans.common import create_store, publish_to_new_store
from reelkin.session import work_folder
from reelkin.sources.model_store import load_model
from reelkin.sources.tables import read_batch_table, read_stop_words, read_table


def train_similarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model trained on each movie's latest row and return the stored neighbors."""
    store = create_store(spark, "models")
    landed = read_table(spark, data_dir, "landed_rows")
    if train_and_publish(landed, read_stop_words(spark, data_dir), store) is None:
        schema = "id long, rank int, name string, neighbor_id long, score double"
        return spark.createDataFrame([], schema)
    model = load_model(store)
    enriched_neighbors = model.neighbors.join(model.features, "id")
    return enriched_neighbors.select("id", "rank", "name", "neighbor_id", "score")


def train_from_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model with one item per batch record and return the stored neighbors."""
    store = create_store(spark, "models")
    records = landed_records(read_batch_table(spark, data_dir))
    if (
        train_and_publish(
            records, read_stop_words(spark, data_dir), store, dedupe=False
        )
        is None
    ):
        fields = "neighbor_no long, neighbor_id long, score double"
        return spark.createDataFrame(
            [], f"item_no long, rank int, id long, name string, {fields}"
        )
    model = load_model(store)
    return with_neighbor_columns(
        model.neighbors.join(model.features, "seq"), model, ["id"]
    ).select(
        F.col("seq").alias("item_no"),
        "rank",
        "id",
        "name",
        F.col("neighbor_seq").alias("neighbor_no"),
        "neighbor_id",
        "score",
    )


def setup_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new deployment with the catalog, posters and model, and return row counts."""
    stores = deployment.Deployment(spark, work_folder(spark, "deployment"))
    deployment.setup_and_train(
        deployment.Inputs.from_tables(spark, data_dir), stores, dedupe=False
    )
    return stores.inventory()


def update_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the previous model with the last day's rows and flag new neighbors."""
    landed = read_table(spark, data_dir, "landed_rows")
    is_new = F.col("landed_at") >= last_day_start(landed)
    store = publish_to_new_store(
        train(landed.filter(~is_new), read_stop_words(spark, data_dir))
    )
    stored = load_model(store).neighbors.select(
        "id", "neighbor_id", F.lit(False).alias("entered")
    )
    updated = load_model(
        store, update_and_publish(landed.filter(is_new), store)
    ).neighbors
    flagged = updated.join(stored, ["id", "neighbor_id"], "left").fillna(
        {"entered": True}
    )
    return flagged.select("id", "rank", "neighbor_id", "score", "entered")


def expire_model_versions(
    spark: SparkSession, data_dir: str, days: int = 4, keep: int = 1
) -> DataFrame:
    """Publish daily models for the last ``days`` days, pin the first and expire superseded ones."""
    store = create_store(spark, "models")
    landed = read_table(spark, data_dir, "landed_rows")
    stop_words = read_stop_words(spark, data_dir)
    midnight = F.unix_seconds(last_day_start(landed))
    published = {}
    for day in range(1, days + 1):
        cutoff = F.timestamp_seconds(midnight + (day + 1 - days) * DAY_SECONDS)
        training_rows = landed.filter(F.col("landed_at") < cutoff)
        if version := train_and_publish(training_rows, stop_words, store, k=0):
            published[day] = version, _count_model_contents(load_model(store, version))
            if day == 1:
                store.pin(version)
            store.expire(keep)

    report = []
    for day, (version, model_stats) in published.items():
        if size_bytes := store.stored_bytes(version):
            status = "pinned" if day == 1 else "current"
            model_stats = _count_model_contents(load_model(store, version))
        else:
            status = "expired"
        report.append((day, status, *model_stats, size_bytes))
    schema = "version int, status string, movies long, terms long, counts long, stored_bytes long"
    return spark.createDataFrame(report, schema)


def _count_model_contents(model: Model) -> tuple[int, int, int]:
    movies, nonzeros = model.features.agg(
        F.count("*"), F.sum(term_count(F.col("vector")))
    ).first()
    return movies, model.vocabulary.count(), nonzeros
