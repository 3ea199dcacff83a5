"""Similarity matrix rows and row means, computed with only a linear scan of the features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.vectors import cosine, dot_with, entries, squared_norm
from reelkin.model import NEIGHBORS, Exclude, Model


def score_against(model: Model, query_key: int | None) -> DataFrame:
    """Compute each item's cosine similarity to the query item. An unknown key returns no rows.

    Adds ``query_<key>`` and ``score`` to the item columns.
    """
    query_key = F.lit(query_key).cast("long")
    query = (
        model.features.filter(F.col(model.key) == query_key).select("vector.*").first()
    )
    weights = dict(zip(query.terms, query.weights)) if query else {}
    dense = [weights.get(index, 0.0) for index in range(len(model.terms))]
    vector = F.col("vector")
    query_norm = F.lit(float(sum(weight**2 for weight in dense)))
    score = cosine(dot_with(vector, dense), squared_norm(vector), query_norm)
    scored = model.features.withColumns(
        {f"query_{model.key}": query_key, "score": score}
    )
    return scored.drop("vector", "tag_count").filter(F.lit(query is not None))


def top_k_similar(
    scores: DataFrame, k: int = NEIGHBORS, exclude: Exclude = "self", key: str = "id"
) -> DataFrame:
    """Return the top ``k`` rows of :func:`score_against` by score, with a ``rank`` column."""
    order = [F.desc("score"), key]
    if exclude == "first":
        candidates = scores.orderBy(*order).offset(1)
    else:
        candidates = scores.filter(F.col(key) != F.col(f"query_{key}")).orderBy(*order)
    return candidates.limit(k).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order))
    )


def mean_similarity(model: Model) -> DataFrame:
    """Add each item's ``mean_score`` against all other items, or null if there are none.

    The sum of an item's scores is the dot product of its unit vector with the sum of all unit
    vectors, which avoids pairwise scoring.
    """
    with_norm = model.features.withColumn("norm", F.sqrt(squared_norm(F.col("vector"))))
    exploded = with_norm.select("norm", F.inline(entries(F.col("vector"))))
    per_term = exploded.groupBy("term_index").agg(
        F.sum(F.col("weight") / F.col("norm"))
    )
    totals = dict(per_term.collect())
    dense = [totals.get(index, 0.0) for index in range(max(totals, default=-1) + 1)]
    score_sum = F.try_divide(dot_with(F.col("vector"), dense), "norm") - 1
    other_count = F.lit(model.features.count() - 1)
    mean = F.try_divide(
        F.least(F.greatest(score_sum, F.lit(0.0)), other_count), other_count
    )
    return with_norm.withColumn("mean_score", mean).drop("vector", "norm")
