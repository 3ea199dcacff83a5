"""Streaming model serving. Each micro-batch uses the latest complete version in the model store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.operators.features import vectorize
from reelkin.operators.joins import lookup, prefilter_by_keys
from reelkin.operators.messages import decode_valid_messages
from reelkin.operators.neighbors import format_neighbor_lists, with_nearest
from reelkin.operators.recommend import get_neighbors
from reelkin.operators.records import filter_valid_ids
from reelkin.operators.titles import requested_picks
from reelkin.schema import CONTENT_COLUMNS
from reelkin.session import materialize
from reelkin.sources.model_store import load_model
from reelkin.sources.store import Draft, Store
from reelkin.streaming.deliveries import (
    FLUSH_INTERVAL,
    LIVE_INTERVAL,
    commit_micro_batches,
    deduplicate_stream,
)


def answer_requests(
    requests: DataFrame,
    models: Store,
    store: Store,
    interval: str | None = LIVE_INTERVAL,
) -> StreamingQuery:
    """Append each distinct request to ``answers`` with the matched item and its neighbors."""

    def answer_batch(batch_df: DataFrame, draft: Draft) -> None:
        model = load_model(models)
        batch_requests = materialize(batch_df)
        candidates = prefilter_by_keys(
            model.features, batch_requests.withColumnRenamed("title", "name"), "name"
        )
        matches = materialize(requested_picks(candidates, batch_requests, model.key))
        neighbor_lists = format_neighbor_lists(get_neighbors(model, matches), model.key)
        answers = lookup(
            batch_requests, matches.join(neighbor_lists, model.key, "left"), "title"
        )
        neighbors_column = f"neighbor_{model.key}s"
        draft.append(
            "answers",
            answers.select("request_id", "title", model.key, neighbors_column),
        )

    deduplicated = deduplicate_stream(
        requests.select("request_id", "title"), "request_id"
    )
    return commit_micro_batches(deduplicated, store, answer_batch, interval)


def score_arrivals(
    messages: DataFrame,
    models: Store,
    store: Store,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """For each message about a movie not in the model, append its nearest neighbor to ``matches``."""

    def score_batch(batch_df: DataFrame, draft: Draft) -> None:
        model = load_model(models)
        columns = ("id", *CONTENT_COLUMNS)
        movies = filter_valid_ids(decode_valid_messages(batch_df, columns))
        movies = materialize(movies.select("seq", *columns))
        known_ids = prefilter_by_keys(model.features.select("id"), movies, "id")
        unseen_movies = materialize(
            vectorize(model, lookup(movies, known_ids, "id", "anti"))
        )
        nearest = F.get("nearest", 0)
        matches = with_nearest(unseen_movies, model.vectors, 1, model.key).select(
            "seq",
            "id",
            nearest["key"].alias(f"neighbor_{model.key}"),
            nearest["score"].alias("score"),
        )
        draft.append("matches", matches)

    return commit_micro_batches(messages, store, score_batch, interval)
