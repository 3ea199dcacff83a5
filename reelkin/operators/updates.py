"""Incremental model updates that upsert movies without rescoring every pair."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.model import Model
from reelkin.operators.features import vectorize
from reelkin.operators.joins import lookup
from reelkin.operators.neighbors import (
    explode_nearest_excluding,
    with_nearest_for_subset,
)
from reelkin.operators.records import TRAINING_COLUMNS, last_per_id
from reelkin.session import materialize_as_table


def update_model(model: Model, landed: DataFrame) -> Model:
    """Upsert rows with a new id or a higher ``seq``, keeping the model's vocabulary.

    The resulting neighbors match a full recomputation, so the update is idempotent.
    """
    if model.key != "id" or "seq" not in model.features.columns:
        raise ValueError(
            "Only a model of movies that carries their seq can be updated."
        )
    existing = model.features.select("id", "seq", "vector").toDF(
        "id", "held_seq", "held_vector"
    )
    upserts = vectorize(model, last_per_id(landed, (*TRAINING_COLUMNS, "seq")))
    upserts = upserts.join(existing, "id", "left").filter(
        "held_seq IS NULL OR seq > held_seq"
    )
    vector_changed = ~F.col("vector").eqNullSafe(F.col("held_vector"))
    upserts = upserts.select(*model.features.columns, vector_changed.alias("moved"))
    upserts = materialize_as_table(upserts)

    features = model.features.join(upserts, "id", "anti").unionByName(
        upserts.drop("moved")
    )
    updated = replace(model, features=materialize_as_table(features))
    if model.neighbors is None:
        return updated
    changed = upserts.filter("moved").select("id", "vector")
    return replace(updated, neighbors=_refresh_neighbors(updated, changed))


def _refresh_neighbors(model: Model, changed: DataFrame) -> DataFrame:
    """Recompute neighbors for changed movies and for movies that had one as a neighbor.

    All other movies are scored only against this stale subset.
    """
    k, vectors = model.neighbor_count, model.vectors
    invalidated = lookup(
        model.neighbors, changed.select("id").toDF("neighbor_id"), "neighbor_id", "semi"
    )
    stale_ids = materialize_as_table(
        invalidated.select("id").union(changed.select("id")).distinct()
    )
    recomputed = explode_nearest_excluding(
        with_nearest_for_subset(vectors, vectors.join(stale_ids, "id", "semi"), k + 1),
        k,
    )

    candidates = recomputed.unionByName(
        model.neighbors.join(stale_ids, "id", "anti")
    ).repartition("id")
    candidates = candidates.dropDuplicates(["id", "neighbor_id"])
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("score"), "neighbor_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
