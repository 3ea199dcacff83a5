"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import hashlib
import re
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelkin.operators.messages import decode_valid_messages
from reelkin.operators.neighbors import add_neighbors
from reelkin.operators.records import empty_text_to_null
from reelkin.plans import streams_sql
from reelkin.plans.common import fit_landed_model, publish_to_new_store
from reelkin.plans.streams import stream_late_messages
from reelkin.schema import CONTENT_COLUMNS, MOVIE_COLUMNS, TABLE_SCHEMAS
from reelkin.sources.store import Draft, Store
from reelkin.sources.tables import read_table, stream_table
from reelkin.streaming import catalog, landing, monitoring, serving
from tests.inputs import (
    HEADER,
    START,
    make_movie,
    make_edge_case_tables,
    payload,
    write_tables,
)
from tests.support import make_arrow_table, assert_matches_sql, rows


class IncrementalSource:
    """A Parquet streaming source that receives one batch of records at a time."""

    def __init__(self, spark, base_dir: Path, name: str = "topic_messages"):
        self.folder = base_dir / "feed"
        self.schema = TABLE_SCHEMAS[name]
        self.folder.mkdir()
        self.stream = spark.readStream.schema(self.schema).parquet(str(self.folder))

    def deliver(self, records) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(make_arrow_table(records, self.schema), self.folder / "_pending")
        (self.folder / "_pending").rename(self.folder / f"{file_index}.parquet")

    def run(self, start_query, batches) -> None:
        """Write each batch to the source and restart the query to process it."""
        for records in batches:
            self.deliver(records)
            start_query(self.stream).awaitTermination()

    def run_with_crashes(self, start_query, batches) -> None:
        """Crash and restart just before the second batch commits and just after the third does."""
        original_commit = Draft.commit

        def crash_before_commit(draft, **metadata):
            raise OSError("power cut")

        def crash_after_commit(draft, **metadata):
            original_commit(draft, **metadata)
            raise OSError("power cut")

        self.run(start_query, batches[:1])
        for records, failing_commit in zip(
            batches[1:], (crash_before_commit, crash_after_commit), strict=True
        ):
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(Draft, "commit", failing_commit)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    self.run(start_query, [records])
            start_query(self.stream).awaitTermination()


def make_ordered_batches(name: str = "topic_messages") -> list[list]:
    records = make_edge_case_tables()[name]
    return [records[:5], records[5:14], records[14:]]


def make_out_of_order_batches(name: str = "topic_messages") -> list[list]:
    return [make_edge_case_tables()[name][offset::3] for offset in (0, 2, 1)]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), make_edge_case_tables())


@pytest.fixture(scope="module")
def models(spark, data_dir):
    return publish_to_new_store(add_neighbors(fit_landed_model(spark, data_dir)))


@pytest.fixture
def feed(spark, tmp_path):
    return IncrementalSource(spark, tmp_path)


def test_backlog_is_split_into_micro_batches_unless_order_sensitive(
    spark, store, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("reelkin.sources.tables.DELIVERY_BYTES_PER_CORE", 1)
    messages_df = read_table(spark, data_dir, "topic_messages")
    messages_df.repartition(3).write.parquet(str(tmp_path / "topic_messages.parquet"))

    backlog_stream = stream_table(spark, str(tmp_path), "topic_messages")
    monitoring.running_total(backlog_stream, store, None).awaitTermination()
    assert store.version().number == 3
    assert_matches_sql(
        store.table("total").toArrow(), streams_sql.STREAM_RUNNING_TOTAL, data_dir
    )
    late_messages = stream_late_messages(spark, str(tmp_path)).toArrow()
    assert_matches_sql(late_messages, streams_sql.STREAM_LATE_MESSAGES, data_dir)


def test_batch_from_new_checkpoint_is_not_skipped_as_replay(
    spark, feed, store, tmp_path
):
    feed.run(
        lambda stream: landing.land_stream(stream, store, None),
        [[(1, START, payload(make_movie(1)))]],
    )
    restored_dir = tmp_path / "restored"
    shutil.copytree(
        tmp_path / "store", restored_dir, ignore=shutil.ignore_patterns("_checkpoint")
    )
    store = Store(spark, str(restored_dir))
    feed.run(
        lambda stream: landing.land_stream(stream, store, None),
        [[(2, START, payload(make_movie(2)))]],
    )
    assert (2,) in rows(landing.read_landed_records(store), "id")


def test_every_message_is_landed_or_quarantined_exactly_once(
    spark, feed, store, data_dir, tmp_path
):
    feed.run_with_crashes(
        lambda stream: landing.land_stream(stream, store, None), make_ordered_batches()
    )
    valid_df = decode_valid_messages(read_table(spark, data_dir, "topic_messages"))
    expected_df = empty_text_to_null(
        valid_df, ["name", "poster_filename", *CONTENT_COLUMNS]
    )
    landed_df = landing.read_landed_records(store)
    assert rows(landed_df, *MOVIE_COLUMNS) == rows(expected_df, *MOVIE_COLUMNS)
    assert (
        rows(store.table("quarantine")) == make_edge_case_tables()["topic_messages"][:6]
    )
    assert all(
        re.fullmatch(r"batch_\d{8}_\d{6}", label)
        for (label,) in rows(landed_df, "batch_label")
    )

    csv_paths = list(tmp_path.rglob("*.csv"))
    assert csv_paths and all(
        path.read_text("utf-8").startswith(HEADER) for path in csv_paths
    )
    assert not list(tmp_path.glob("store/v*01/batch_*"))


@pytest.mark.parametrize(
    ("job", "read", "sql"),
    [
        (
            monitoring.running_total,
            lambda store: store.table("total"),
            streams_sql.STREAM_RUNNING_TOTAL,
        ),
        (
            monitoring.batch_counts,
            monitoring.read_batch_counts,
            streams_sql.STREAM_BATCH_COUNTS,
        ),
        (
            monitoring.batch_tail,
            monitoring.read_batch_tail,
            streams_sql.STREAM_BATCH_TAIL,
        ),
        (monitoring.dashboard, monitoring.read_panel, streams_sql.STREAM_DASHBOARD),
        (
            monitoring.producer_runs,
            monitoring.read_producer_runs,
            streams_sql.STREAM_PRODUCER_RUNS,
        ),
    ],
    ids=["total", "counts", "tail", "dashboard", "runs"],
)
def test_monitoring_views_count_late_messages_exactly_once(
    feed, store, data_dir, job, read, sql
):
    feed.run_with_crashes(
        lambda stream: job(stream, store, None), make_out_of_order_batches()
    )
    assert_matches_sql(read(store).toArrow(), sql, data_dir)


def test_late_message_watermark_persists_across_restarts(feed, store, data_dir):
    feed.run_with_crashes(
        lambda stream: monitoring.late_messages(stream, store, None),
        make_ordered_batches(),
    )
    assert_matches_sql(
        store.table("late").toArrow(), streams_sql.STREAM_LATE_MESSAGES, data_dir
    )


def test_upsert_keeps_highest_offset_regardless_of_arrival_order(
    spark, feed, store, data_dir
):
    seed_df = read_table(spark, data_dir, "movie_catalog")
    feed.run_with_crashes(
        lambda stream: catalog.upsert_catalog(stream, seed_df, store, None),
        make_out_of_order_batches(),
    )
    upserted_catalog = catalog.read_upserted_catalog(store).toArrow()
    assert_matches_sql(upserted_catalog, streams_sql.STREAM_UPSERT_CATALOG, data_dir)
    assert store.table("quarantine").count() == 11


def test_arrivals_are_enriched_exactly_once_across_restarts(
    spark, feed, store, data_dir
):
    lookup_dfs = [
        read_table(spark, data_dir, name)
        for name in ("movie_catalog", "bucket_objects")
    ]
    feed.run_with_crashes(
        lambda stream: catalog.enrich_arrivals(stream, *lookup_dfs, store, None),
        make_ordered_batches(),
    )
    enriched = store.table("enriched").toArrow()
    assert_matches_sql(enriched, streams_sql.STREAM_ENRICH_ARRIVALS, data_dir)


def test_messages_are_deduplicated_across_restarts(spark, feed, store):
    original, reformatted = b'{"id": 1}', b'{"id":1}'
    payload_batches = [
        [original, original, None],
        [reformatted, original, b"{"],
        [reformatted, original],
    ]
    message_batches = [
        [(seq, START, body) for body in batch]
        for seq, batch in enumerate(payload_batches)
    ]
    feed.run(
        lambda stream: landing.deduplicate_messages(stream, store.root, None),
        message_batches,
    )
    digests = [hashlib.sha256(body).hexdigest() for body in (original, reformatted)]
    deduplicated_rows = rows(
        spark.read.parquet(store.root), "seq", "payload_sha256", "id"
    )
    assert deduplicated_rows == [(0, digests[0], 1), (1, digests[1], 1)]


def test_duplicate_requests_are_answered_exactly_once(
    spark, tmp_path, store, models, data_dir
):
    IncrementalSource(spark, tmp_path, "title_requests").run_with_crashes(
        lambda stream: serving.answer_requests(stream, models, store, None),
        make_out_of_order_batches("title_requests"),
    )
    answers = store.table("answers").toArrow()
    assert_matches_sql(answers, streams_sql.STREAM_RECOMMEND_REQUESTS, data_dir)


def test_unseen_movies_are_scored_exactly_once(feed, store, models, data_dir):
    feed.run_with_crashes(
        lambda stream: serving.score_arrivals(stream, models, store, None),
        make_ordered_batches(),
    )
    matches = store.table("matches").toArrow()
    assert_matches_sql(matches, streams_sql.STREAM_SCORE_ARRIVALS, data_dir)
