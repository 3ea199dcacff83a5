"""Streaming queries for monitoring the topic.

Windows are epoch-aligned tumbling windows on ``sent_at``. There is no watermark, so late messages
still count in their event-time window. State is a few rows per window, so it grows with elapsed
time rather than message volume.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.functions.clock import (
    BATCH_SECONDS,
    MICROS_PER_SECOND,
    batch_label,
    window_start,
)
from reelkin.operators.messages import decode_messages, decode_valid_messages
from reelkin.operators.ordering import (
    latest_rows,
    running_max,
    running_sum,
    with_range_slice,
    with_preceding_aggregate,
)
from reelkin.operators.records import VIEWS, select_view
from reelkin.session import cached
from reelkin.sources.store import Draft, Store
from reelkin.streaming.deliveries import LIVE_INTERVAL, commit_micro_batches

TAIL_ROWS = 5
# A panel snapshot stays available to readers until this many newer ones have been published.
MAX_RETAINED_PANELS = 12

_BATCH_MICROS = BATCH_SECONDS * MICROS_PER_SECOND


def running_total(
    messages: DataFrame, store: Store, interval: str | None = LIVE_INTERVAL
) -> StreamingQuery:
    """Maintain ``total``, a single-row table with the number of valid messages received so far."""
    total = decode_valid_messages(messages, ["id"]).agg(
        F.count("*").alias("total_messages")
    )
    return commit_micro_batches(
        total,
        store,
        lambda batch_df, draft: draft.replace("total", batch_df),
        interval,
        "complete",
    )


def batch_counts(
    messages: DataFrame, store: Store, interval: str | None = LIVE_INTERVAL
) -> StreamingQuery:
    """Count valid and malformed messages per window."""
    valid_count = F.count_if("good").alias("good")
    return _aggregate_windows(
        decode_messages(messages, ["id"]), [valid_count], store, interval
    )


def read_batch_counts(store: Store) -> DataFrame:
    """Return each window's label and counts, and the ``running_total`` of valid messages."""
    order_by = ["window_start"]
    windows = with_range_slice(_get_latest_totals(store.table("windows")), order_by)
    window_end = F.timestamp_micros(F.unix_micros("window_start") + _BATCH_MICROS)
    return with_preceding_aggregate(
        windows, "earlier", running_sum(F.col("good")), order_by
    ).select(
        "window_start",
        batch_label(window_end).alias("batch_label"),
        F.col("good").alias("messages"),
        (F.col("received") - F.col("good")).alias("malformed"),
        (F.col("earlier") + F.col("good")).alias("running_total"),
    )


def batch_tail(
    messages: DataFrame, store: Store, interval: str | None = LIVE_INTERVAL
) -> StreamingQuery:
    """Log the latest events per window, storing only the latest ones from each micro-batch."""

    def append_tail(batch_df: DataFrame, draft: Draft) -> None:
        draft.append(
            "tail",
            _get_latest_per_window(_parse_log_events(batch_df)),
            _get_latest_per_window,
        )

    return commit_micro_batches(messages, store, append_tail, interval)


def read_batch_tail(store: Store) -> DataFrame:
    """Return the latest events per window, with ``position`` numbered from oldest to newest."""
    position = F.row_number().over(Window.partitionBy("window_start").orderBy("seq"))
    tail = _get_latest_per_window(store.table("tail"))
    return select_view(tail, "log", "window_start", position.alias("position"), "seq")


def dashboard(
    messages: DataFrame, store: Store, interval: str | None = LIVE_INTERVAL
) -> StreamingQuery:
    """Maintain ``panel``: the newest window's latest events and count, plus the overall total.

    The table also serves as the query's state. Its counters are carried forward from the first row
    only, to avoid double counting.
    """
    counters = ("total_messages", "batch_messages")

    def update_panel(batch_df: DataFrame, draft: Draft) -> None:
        events = _parse_log_events(batch_df).withColumns(
            {name: F.lit(1) for name in counters}
        )
        if "panel" in draft:
            prior_counts = {
                name: F.when(F.col("position") == 1, F.col(name)) for name in counters
            }
            events = events.unionByName(
                draft.table("panel").withColumns(prior_counts).drop("position")
            )
        with cached(events):
            start_micros = F.unix_micros("window_start").alias("start")
            windows = events.groupBy(start_micros).agg(
                *(F.sum(name).alias(name) for name in counters)
            )
            latest_start, *counts = windows.agg(
                F.max("start"),
                F.sum("total_messages"),
                F.max_by("batch_messages", "start"),
            ).first()
            counter_cols = {
                name: F.lit(count).cast("long") for name, count in zip(counters, counts)
            }
            panel = latest_rows(
                events.filter(start_micros == latest_start), TAIL_ROWS
            ).withColumns(counter_cols)
            draft.replace("panel", panel)

    expire_snapshots = partial(store.expire, MAX_RETAINED_PANELS)
    return commit_micro_batches(
        messages, store, update_panel, interval, then=expire_snapshots
    )


def read_panel(store: Store) -> DataFrame:
    """Return the newest window's latest events, with the panel's counters on every row."""
    event_cols = ("position", "seq", *VIEWS["log"])
    return store.table("panel").select(
        *event_cols, "total_messages", "window_start", "batch_messages"
    )


def late_messages(
    messages: DataFrame, store: Store, interval: str | None = LIVE_INTERVAL
) -> StreamingQuery:
    """Append to ``late`` the messages more than one window behind the ``sent_at`` high-water mark.

    Micro-batches must arrive in ``seq`` order. The high-water mark is persisted between them in the
    store's ``notes``.
    """

    def append_late_messages(batch_df: DataFrame, draft: Draft) -> None:
        sent_micros = F.unix_micros("sent_at")
        prior_max = F.lit(draft.notes.get("clock")).cast("long")
        sliced = with_range_slice(batch_df.select("seq", "sent_at"), ["seq"])
        high_water_mark = F.greatest("earlier", prior_max)
        delays = with_preceding_aggregate(
            sliced, "earlier", running_max(sent_micros), ["seq"]
        ).select(
            "seq",
            "sent_at",
            F.timestamp_micros(high_water_mark).alias("high_water"),
            (high_water_mark - sent_micros).alias("late_micros"),
        )
        draft.append("late", delays.filter(F.col("late_micros") > _BATCH_MICROS))
        draft.notes["clock"] = sliced.agg(
            F.greatest(F.max(sent_micros), prior_max)
        ).first()[0]

    return commit_micro_batches(messages, store, append_late_messages, interval)


def producer_runs(
    messages: DataFrame, store: Store, interval: str | None = LIVE_INTERVAL
) -> StreamingQuery:
    """Track each window's ``sent_at`` and ``seq`` bounds, from which producer runs are derived.

    The topic has no key, so a session window would run in a single task. Tumbling windows
    distribute the work, and no gap within a window is long enough to end a run.
    """
    agg_exprs = [
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    ]
    return _aggregate_windows(messages, agg_exprs, store, interval)


def read_producer_runs(store: Store) -> DataFrame:
    """Sessionise messages into producer runs; a gap longer than one window starts a new run."""
    order_by = ["window_start"]
    windows = with_range_slice(_get_latest_totals(store.table("windows")), order_by)
    windows = with_preceding_aggregate(
        windows, "previous", running_max(F.col("last_sent")), order_by
    )
    gap_micros = F.unix_micros("first_sent") - F.unix_micros("previous")
    new_run_start = F.when(
        gap_micros.isNull() | (gap_micros > _BATCH_MICROS), F.col("first_sent")
    )
    windows = with_preceding_aggregate(
        windows, "earlier_start", running_max(new_run_start), order_by
    )
    return windows.groupBy(
        F.coalesce(new_run_start, "earlier_start").alias("run_start")
    ).agg(
        F.max("last_sent").alias("run_end"),
        F.sum("received").alias("messages"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )


def _window_start_column() -> Column:
    return window_start(F.col("sent_at")).alias("window_start")


def _parse_log_events(messages: DataFrame) -> DataFrame:
    return select_view(
        decode_valid_messages(messages, VIEWS["log"]),
        "log",
        _window_start_column(),
        "seq",
    )


def _get_latest_per_window(arrivals: DataFrame) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy("window_start").orderBy(F.desc("seq"))
    )
    return (
        arrivals.withColumn("age", recency_rank)
        .filter(F.col("age") <= TAIL_ROWS)
        .drop("age")
    )


def _aggregate_windows(
    stream_df: DataFrame, agg_exprs: list[Column], store: Store, interval: str | None
) -> StreamingQuery:
    """Aggregate in Spark's state store and upsert the windows updated by each micro-batch."""
    windows = stream_df.groupBy(_window_start_column()).agg(
        F.count("*").alias("received"), *agg_exprs
    )

    def upsert(updates_df: DataFrame, draft: Draft) -> None:
        draft.append("windows", updates_df.hint("rebalance"), _get_latest_totals)

    return commit_micro_batches(windows, store, upsert, interval, "update")


def _get_latest_totals(windows: DataFrame) -> DataFrame:
    """Return each window's latest stored update, identified by the highest ``received`` count."""
    latest = F.max_by(F.struct(*windows.columns), "received").alias("newest")
    return windows.groupBy("window_start").agg(latest).select("newest.*")
