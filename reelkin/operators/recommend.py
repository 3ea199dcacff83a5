"""Recommendations from a model.

Results are computed once per distinct title and then joined to the requests, so a popular title
costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.display import PAGE_SIZE, display_name
from reelkin.functions.text import content_words
from reelkin.functions.vectors import entries, zero_vector
from reelkin.model import NEIGHBORS, Model
from reelkin.operators.features import count_vectors, assemble_vectors, vectorize
from reelkin.operators.joins import (
    skew_join,
    lookup,
    prefilter_by_keys,
    materialize_for_lookup,
)
from reelkin.operators.neighbors import (
    find_top_candidates_excluding,
    keep_best,
    explode_nearest,
    top_k_neighbors,
    with_nearest,
)
from reelkin.operators.ordering import with_row_number
from reelkin.operators.posters import distinct_assets, flag_posters
from reelkin.operators.records import (
    TRAINING_COLUMNS,
    first_per_id,
    select_view,
    filter_valid_ids,
)
from reelkin.operators.scores import score_against, top_k_similar
from reelkin.operators.search import match_searches, distinct_search_texts
from reelkin.operators.titles import find_by_title, requested_picks, title_picks
from reelkin.session import is_broadcastable, materialize, materialize_as_table

_CARD_COLUMNS = ("rank", "match_no", "neighbor_id", "name", "score", "poster_url")


def get_neighbors(model: Model, seed_items: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """Join ``seed_items`` on the model's key to the ``rank``, key and ``score`` of their neighbors.

    Precomputed neighbors are used if there are enough. Otherwise only the seed items are scored.
    """
    if k <= model.neighbor_count:
        seed_items = materialize(seed_items)
        precomputed = model.neighbors.filter(F.col("rank") <= k)
        return seed_items.join(
            prefilter_by_keys(precomputed, seed_items, model.key), model.key
        )
    queries = materialize_as_table(seed_items.join(model.vectors, model.key))
    return top_k_neighbors(queries, model.vectors, k, model.key, model.exclude)


def with_neighbor_columns(
    neighbors: DataFrame, model: Model, columns: Sequence[str] = ("name",)
) -> DataFrame:
    """Add the model's ``columns`` for each neighbor, as ``neighbor_<column>``."""
    prefixed_columns = [
        F.col(name).alias(f"neighbor_{name}") for name in (model.key, *columns)
    ]
    attributes = model.features.select(*prefixed_columns)
    return lookup(
        materialize_for_lookup(neighbors, attributes),
        attributes,
        f"neighbor_{model.key}",
        "inner",
    )


def similar_titles(model: Model, requests: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """Return the neighbors of each distinct requested ``title``; unknown titles produce no rows."""
    return get_neighbors(model, requested_picks(model.features, requests, model.key), k)


def enrich_with_catalog(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join the catalog on ``neighbor_id`` to add the display ``name`` and ``poster_filename``.

    ``match_no`` numbers the catalog rows for an id in ``row_no`` order, and is 0 if none match.
    """

    def with_match_number(df: DataFrame) -> DataFrame:
        return with_row_number(df, ["row_no"], ["neighbor_id"], "match_no").drop(
            "row_no"
        )

    catalog_lookup = select_view(filter_valid_ids(catalog), "lookup", "row_no")
    catalog_lookup = catalog_lookup.withColumnRenamed("id", "neighbor_id")
    if is_broadcastable(catalog_lookup):
        enriched = recommendations.join(
            with_match_number(catalog_lookup), "neighbor_id", "left"
        )
    else:
        recommendations = materialize(recommendations)
        matches = materialize(
            with_match_number(
                prefilter_by_keys(catalog_lookup, recommendations, "neighbor_id")
            )
        )
        enriched = skew_join(recommendations, matches, "neighbor_id", "left")
    return enriched.withColumns(
        {
            "match_no": F.zeroifnull("match_no").cast("int"),
            "name": display_name(F.col("name"), F.col("neighbor_name")),
        }
    )


def recommend_requests(
    model: Model,
    requests: DataFrame,
    catalog: DataFrame,
    listing: DataFrame,
    k: int = NEIGHBORS,
) -> DataFrame:
    """Return similar movies, with catalog names and posters, for each distinct title request."""
    cards = _build_cards(similar_titles(model, requests, k), model, catalog, listing)
    recommendations = lookup(
        requests.select("request_id", "title").distinct(), cards, "title", "inner"
    )
    return recommendations.select("request_id", *_CARD_COLUMNS)


def recommend(
    model: Model,
    catalog: DataFrame,
    listing: DataFrame,
    title: str | None,
    k: int = NEIGHBORS,
) -> DataFrame:
    """Return the movies most similar to one title in rank order, using at most a feature scan."""
    key = model.key
    (seed_key,) = find_by_title(model.features, title, key).select(key).first() or (
        None,
    )
    if k <= model.neighbor_count:
        neighbors = model.neighbors.filter(
            (F.col(key) == seed_key) & (F.col("rank") <= k)
        )
    else:
        ranked = top_k_similar(score_against(model, seed_key), k, model.exclude, key)
        neighbors = ranked.select("rank", F.col(key).alias(f"neighbor_{key}"), "score")
    return (
        _build_cards(neighbors, model, catalog, listing)
        .select(*_CARD_COLUMNS)
        .orderBy("rank", "match_no")
    )


def explain_requests(
    model: Model, requests: DataFrame, num_terms: int = 3
) -> DataFrame:
    """Return the shared terms that contribute most to each requested recommendation's score."""
    seed_items = requested_picks(model.features, requests).select("id")
    pairs = get_neighbors(model, seed_items).join(model.vectors, "id")

    def get_term_weight(vector_column: str) -> Column:
        position = F.array_position(f"{vector_column}.terms", F.col("term_index"))
        return F.element_at(f"{vector_column}.weights", position.cast("int")).cast(
            "long"
        )

    shared_term = F.explode(F.array_intersect("vector.terms", "neighbor_vector.terms"))
    contributions = (
        with_neighbor_columns(pairs, model, ["vector"])
        .withColumn("term_index", shared_term)
        .withColumn(
            "product", get_term_weight("vector") * get_term_weight("neighbor_vector")
        )
        .join(F.broadcast(model.vocabulary), "term_index")
    )
    pair_window = Window.partitionBy("id", "neighbor_id")
    term_rank = (
        F.row_number()
        .over(pair_window.orderBy(F.desc("product"), "term"))
        .alias("term_rank")
    )
    share = (F.col("product") / F.sum("product").over(pair_window)).alias("share")
    ranked = contributions.select(
        "id", "neighbor_id", term_rank, "term", "product", share
    )
    return ranked.filter(F.col("term_rank") <= num_terms)


def recommend_untrained(
    model: Model, catalog: DataFrame, k: int = NEIGHBORS
) -> DataFrame:
    """Find neighbors in the model for catalog movies that it was not trained on."""
    unseen_movies = first_per_id(catalog, TRAINING_COLUMNS).join(
        model.features, "id", "anti"
    )
    queries = materialize(vectorize(model, unseen_movies).drop("tag_count"))
    return explode_nearest(with_nearest(queries, model.features, k))


def recommend_after_search(
    model: Model, requests: DataFrame, catalog: DataFrame, k: int = NEIGHBORS
) -> DataFrame:
    """For each distinct, non-empty search, return the neighbors of its first hit in the model."""
    valid_movies = filter_valid_ids(catalog.select("row_no", "id", "name"))
    model_movies = valid_movies.join(model.features, "id", "semi")
    hits = match_searches(
        model_movies, distinct_search_texts(requests).filter(F.col("search_text") != "")
    )
    seed_items = hits.groupBy("search_text").agg(F.min_by("id", "row_no").alias("id"))
    return get_neighbors(model, seed_items, k)


def search_by_content(
    model: Model, requests: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Rank the movies sharing a term with each distinct search text, tokenized as a description."""
    search_texts = requests.select("search_text").distinct()
    tokenized = search_texts.withColumn(
        "tags", content_words(F.col("search_text"), model.stop_words)
    )
    results = with_nearest(
        count_vectors(tokenized, model.terms).drop("tag_count"), model.features, k
    )
    return with_neighbor_columns(
        explode_nearest(results).filter(F.col("score") > 0), model
    )


def recommend_for_sessions(
    model: Model, requests: DataFrame, k: int = NEIGHBORS
) -> DataFrame:
    """Rank unrequested movies against the summed count vectors of each session's requested movies."""
    session_titles = (
        requests.select(F.col("session_id").alias("query"), "title").dropna().distinct()
    )
    matched_titles = lookup(
        session_titles, title_picks(model.features), "title", "inner"
    )
    seed_items = materialize(matched_titles.select("query", F.col("id").alias("key")))
    candidates = model.vectors.withColumnRenamed("id", "key")
    seed_counts = seed_items.groupBy("query").agg(F.count("*").alias("picks"))
    seed_terms = lookup(seed_items, candidates, "key").select(
        "query", F.inline(entries(F.col("vector")))
    )
    term_weights = seed_terms.groupBy("query", "term_index").agg(
        F.sum("weight").alias("weight")
    )
    profiles = seed_counts.join(
        assemble_vectors(term_weights, "query"), "query", "left"
    )
    profiles = profiles.withColumn("vector", F.coalesce("vector", zero_vector()))
    queries = profiles.select("query", "vector", F.col("picks").alias("n_barred"))
    recommendations = keep_best(
        find_top_candidates_excluding(queries, candidates, seed_items, k), k
    ).join(seed_counts, "query")
    return recommendations.withColumnsRenamed(
        {"query": "session_id", "key": "neighbor_id"}
    )


def recommend_with_posters(
    model: Model, requests: DataFrame, listing: DataFrame, k: int = NEIGHBORS
) -> DataFrame:
    """Find each requested movie's neighbors among the movies whose poster is available.

    The model's features must include ``poster_filename``.
    """
    candidates = flag_posters(model.features, distinct_assets(listing)).filter(
        "has_poster"
    )
    queries = model.vectors.join(
        requested_picks(model.features, requests), "id", "semi"
    )
    neighbors = top_k_neighbors(materialize(queries), candidates, k)
    return with_neighbor_columns(neighbors, model, ["poster_filename"])


def _build_cards(
    neighbors: DataFrame, model: Model, catalog: DataFrame, listing: DataFrame
) -> DataFrame:
    with_names = with_neighbor_columns(
        neighbors, model, ["name"] if model.key == "id" else ["name", "id"]
    )
    assets = distinct_assets(listing)
    return flag_posters(
        materialize_for_lookup(enrich_with_catalog(with_names, catalog), assets), assets
    )
