"""Tests for batch job reporting, quarantining, atomicity and idempotency."""

import pytest
from pyspark.sql import functions as F

from reelkin.jobs import catalog, deployment, landed, posters
from reelkin.operators.posters import distinct_assets
from reelkin.sources.assets import list_assets, read_assets
from tests.inputs import (
    EDGE_CASE_MOVIES,
    SEVEN_MOVIES,
    STOP_WORDS,
    to_csv_text,
    make_file_rows,
    make_landed_df,
    make_movie,
    table,
)
from tests.support import rows


def make_batch_files_df(spark, movies, **extra_files):
    return table(
        spark,
        "batch_files",
        make_file_rows({"a.csv": to_csv_text(movies), **extra_files}),
    )


def make_unreadable(files_df):
    return files_df.withColumn("body", F.raise_error("unreadable").cast("string"))


def test_catalog_is_replaced_atomically(spark, store, caplog):
    catalog.land_catalog(make_batch_files_df(spark, [make_movie(1)]), store)
    catalog.land_catalog(
        make_batch_files_df(spark, [make_movie(2)] * 2, wrong="id\n3"), store
    )
    assert "1 file(s) with a wrong header; the first is wrong" in caplog.text
    with pytest.raises(Exception, match="unreadable"):
        catalog.land_catalog(
            make_unreadable(make_batch_files_df(spark, [make_movie(4)])), store
        )
    with pytest.raises(ValueError, match="no records"):
        catalog.land_catalog(make_batch_files_df(spark, [], wrong="id\n5"), store)
    assert rows(store.table("catalog"), "record_no", "id") == [(1, 2), (2, 2)]


def test_poster_uploads_upsert_by_name_and_deduplicate_content(spark, store):
    def upload(bodies):
        version = posters.ingest_assets(
            table(spark, "poster_files", make_file_rows(bodies)), store
        )
        actions = [
            action
            for _, action in rows(version.table("listing"), "object_name", "action")
        ]
        stored = rows(posters.stored_posters(version), "object_name", "body")
        return actions, [body for _, body in stored]

    initial_files = {
        "_a.jpg": b"",
        "b.jpg": b"\x00\xff",
        "c.JPG": b"c",
        "sub/d.jpg": b"d",
    }
    assert upload(initial_files) == (["added", "added"], [b"", b"\x00\xff"])
    assert upload({"b.jpg": b"new"}) == (["kept", "replaced"], [b"", b"new"])
    assert upload(initial_files) == (["same", "replaced"], [b"", b"\x00\xff"])
    assert store.table("contents").count() == 3


def test_assets_are_read_and_listed_from_local_directory(spark, tmp_path):
    root = tmp_path / "my bucket"
    bodies = {
        "posters/a b+%20.jpg": b"1",
        "posters/old/c.jpg": b"22",
        "other/d.jpg": b"333",
    }
    bodies |= {"posters/.é.jpg": b"", "_drafts/_e.gz": b"4"}
    for name, body in bodies.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body)
    assert dict(rows(read_assets(spark, str(root)), "file_path", "body")) == bodies
    assets_df = distinct_assets(list_assets(spark, str(root)))
    top_level = [(".é.jpg", 1, 0, True), ("a b+%20.jpg", 1, 1, True)]
    assert rows(assets_df) == [*top_level, ("c.jpg", 1, 2, False)]


def test_missing_directory_lists_as_empty_but_raises_on_read(spark, tmp_path):
    assert list_assets(spark, str(tmp_path / "missing")).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_assets(spark, str(tmp_path / "missing"))


def test_validation_quarantines_bad_headers_and_continues(spark, store):
    batches = make_batch_files_df(
        spark, [make_movie("x", rating="bad")], **{"b.csv": "id\n1", "c.tmp": "id\n1"}
    )
    version = landed.validate_batches(batches, store)
    assert rows(version.table("quarantine"), "file_path", "body") == [
        ("b.csv", "id\n1")
    ]
    assert rows(
        version.table("report"), "file_path", "status", "bad_ids", "bad_ratings"
    ) == [
        ("a.csv", "ok", 1, 1),
        ("b.csv", "bad_header", 0, 0),
        ("c.tmp", "ignored", 0, 0),
    ]


def test_compaction_accounts_for_every_row_and_is_idempotent(spark, store):
    first_run, rerun = (
        landed.compact_landed(make_landed_df(spark, EDGE_CASE_MOVIES), store)
        for _ in "12"
    )
    valid_row_count = first_run.table("movies").agg(F.sum("copies")).first()[0]
    assert valid_row_count + first_run.table("quarantine").count() == len(
        EDGE_CASE_MOVIES
    )
    assert rows(first_run.table("movies")) == rows(rerun.table("movies"))


def test_merge_upserts_atomically_and_is_idempotent(spark, store):
    existing_movies = [
        make_movie(1, "Kept"),
        make_movie(2, "Same", ""),
        make_movie(3, "Old", "text"),
    ]
    landed.create_training_table(make_landed_df(spark, existing_movies), store)
    batches = make_batch_files_df(
        spark,
        [
            make_movie(2, "Same"),
            make_movie(3, "Mid"),
            make_movie(3),
            make_movie(4),
            make_movie("x"),
        ],
    )
    with pytest.raises(Exception, match="unreadable"):
        landed.merge_batches(make_unreadable(batches), store)
    assert store.table("movies").count() == 3

    merged = landed.merge_batches(batches, store)
    expected = [(1, "Kept", "kept"), (2, "Same", "same"), (3, None, "updated")]
    expected.append((4, None, "inserted"))
    assert rows(merged.table("movies"), "id", "name", "action") == expected
    assert rows(merged.table("quarantine"), "id") == [("x",)]
    rerun = landed.merge_batches(batches, store)
    assert rows(rerun.table("movies").drop("action")) == rows(
        merged.table("movies").drop("action")
    )


def test_setup_failure_skips_training_and_training_failure_preserves_setup(
    spark, tmp_path
):
    stores = deployment.Deployment(spark, str(tmp_path))
    valid_files = make_batch_files_df(spark, SEVEN_MOVIES)

    def run(catalog_files, batch_files):
        poster_files = table(spark, "poster_files", make_file_rows({"a.jpg": b"a"}))
        inputs = deployment.Inputs(catalog_files, poster_files, batch_files, STOP_WORDS)
        deployment.setup_and_train(inputs, stores)

    with pytest.raises(Exception, match="unreadable"):
        run(make_unreadable(valid_files), valid_files)
    assert stores.model_store.latest() is None
    with pytest.raises(Exception, match="unreadable"):
        run(valid_files, make_unreadable(valid_files))
    setup_counts = {"catalog": 7, "posters": 1}
    model_counts = {"items": 7, "vocabulary": 8, "counts": 20, "neighbors": 35}
    assert dict(rows(stores.inventory())) == setup_counts | dict.fromkeys(
        model_counts, 0
    )
    run(valid_files, valid_files)
    assert dict(rows(stores.inventory())) == setup_counts | model_counts
