"""Model evaluation metrics, and drift between training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.text import genre_labels
from reelkin.model import Model
from reelkin.operators.joins import lookup
from reelkin.session import materialize


def vocabulary_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label terms as ``entered``, ``left`` or ``stayed``, with old and new indices and counts."""
    old, new = (
        df.select("term", "term_index", "occurrences").toDF(
            "term", f"{prefix}_index", f"{prefix}_occurrences"
        )
        for df, prefix in ((old, "old"), (new, "new"))
    )
    change = (
        F.when(F.col("old_index").isNull(), "entered")
        .when(F.col("new_index").isNull(), "left")
        .otherwise("stayed")
    )
    return old.join(new, "term", "full").select(
        "term",
        change.alias("change"),
        "old_index",
        "new_index",
        "old_occurrences",
        "new_occurrences",
    )


def neighbor_churn(old: Model, new: Model) -> DataFrame:
    """For each movie in the new model, count the neighbors retained from the old one (``kept``)."""
    before = _ranked_ids(old).toDF("id", "before")
    after = _ranked_ids(new).toDF("id", "after")
    retained_ids = F.array_intersect(F.coalesce("before", F.array()), "after")
    return after.join(before, "id", "left").select(
        "id",
        F.col("before").isNull().alias("is_new"),
        F.size(retained_ids).alias("kept"),
        F.get("before", 0).alias("old_top_id"),
        F.get("after", 0).alias("new_top_id"),
    )


def exposure(model: Model) -> DataFrame:
    """Count each movie's appearances as a neighbor: total, top-ranked, zero-score and mutual."""
    # Grouping by unordered pair finds mutual neighbors without scanning the table twice.
    pairs = model.neighbors.groupBy(
        F.least("id", "neighbor_id"), F.greatest("id", "neighbor_id")
    )
    pair_edges = pairs.agg(
        F.collect_list(F.struct("neighbor_id", "rank", "score")).alias("ways")
    )
    edges = pair_edges.select(
        (F.size("ways") == 2).alias("is_mutual"), F.inline("ways")
    )
    counts = edges.groupBy(F.col("neighbor_id").alias("id")).agg(
        F.count("*").alias("times_listed"),
        F.count_if(F.col("rank") == 1).alias("times_first"),
        F.count_if(F.col("score") == 0).alias("times_filler"),
        F.count_if("is_mutual").alias("mutual"),
    )
    return model.features.select("id", "name").join(counts, "id", "left").fillna(0)


def genre_agreement(model: Model) -> DataFrame:
    """Measure how often neighbors share each genre ``label``. Features must include ``genre``."""
    movie_labels = model.features.select(
        "id", genre_labels(F.col("genre")).alias("labels")
    )
    neighbor_labels = movie_labels.toDF("neighbor_id", "their_labels")
    neighbors = lookup(materialize(model.neighbors), neighbor_labels, "neighbor_id")
    pairs = movie_labels.join(neighbors, "id", "left").withColumn(
        "label", F.explode("labels")
    )
    match_count = F.count_if(F.array_contains("their_labels", F.col("label")))
    return pairs.groupBy("label").agg(
        F.count_if(F.coalesce("rank", F.lit(1)) == 1).alias("movies"),
        F.count("rank").alias("pairs"),
        match_count.alias("agreeing"),
        F.try_divide(match_count, F.count("rank")).alias("agreement"),
        F.avg("score").alias("mean_score"),
    )


def _ranked_ids(model: Model) -> DataFrame:
    ranked = F.sort_array(F.collect_list(F.struct("rank", "neighbor_id")))[
        "neighbor_id"
    ]
    neighbor_lists = model.neighbors.groupBy("id").agg(ranked.alias("ids"))
    return model.features.join(neighbor_lists, "id", "left").select(
        "id", F.coalesce("ids", F.array())
    )
