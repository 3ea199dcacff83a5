"""Tests for versioned tables, stored models and the shared folder."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from reelkin.session import materialize, shared_folder, run_concurrently, work_folder
from reelkin.sources import store as store_module
from reelkin.sources.filesystem import Folder
from reelkin.sources.store import VersionNotFoundError, Store
from tests.support import make_df, rows


def make_numbers_df(spark, *values):
    return make_df(spark, [(value,) for value in values], "n long")


def test_failed_publish_is_not_visible_to_readers(spark, store):
    store.publish(
        {"a": make_numbers_df(spark, 1), "b": make_numbers_df(spark, 1)}, label="first"
    )
    with pytest.raises(Exception, match="disk on fire"):
        failing_df = spark.range(1).select(F.raise_error("disk on fire").cast("long"))
        store.publish({"a": make_numbers_df(spark, 2), "b": failing_df})
    assert (store.version().notes, rows(store.table("a"))) == (
        {"label": "first"},
        [(1,)],
    )
    with pytest.raises(VersionNotFoundError, match="unfinished"):
        store.version(2)
    assert store.publish({"a": make_numbers_df(spark, 3)}).number == 3
    assert "b" not in store.version() and rows(store.version(1).table("b")) == [(1,)]


def test_reader_sees_versions_committed_before_and_after_opening(spark, store):
    store.begin().commit()
    reader = Store(spark, store.root)
    assert reader.version().number == 1
    store.begin().commit()
    assert reader.version().number == 2


def test_version_numbering_continues_after_old_versions_expire(spark, tmp_path):
    for name in ("v0000000009", "v0000000120", "v0000000030", "various"):
        (tmp_path / name).mkdir()
    assert Store(spark, str(tmp_path)).begin().number == 121


def test_expire_retains_latest_pinned_draft_and_other_run_versions(spark, store):
    Store(spark, store.root).publish({"a": make_numbers_df(spark, 1)})
    reader = Store(spark, store.root)
    for value in range(2, 7):
        store.publish({"a": make_numbers_df(spark, value)})
    store.pin(3)
    draft = store.begin()
    draft.replace("a", make_numbers_df(spark, 7))
    store.expire(keep=2)
    assert [version for version in range(1, 8) if store.stored_bytes(version)] == [
        1,
        3,
        5,
        6,
        7,
    ]
    assert rows(reader.table("a")) == [(6,)] and rows(draft.commit().table("a")) == [
        (7,)
    ]
    with pytest.raises(VersionNotFoundError, match="expired"):
        reader.version(2)


def test_interrupted_expire_retains_referenced_parts_and_completes_on_retry(
    spark, store
):
    store.publish(
        {"log": make_numbers_df(spark, 1), "state": make_numbers_df(spark, 1)}
    )
    draft = store.begin(store.version())
    draft.append("log", make_numbers_df(spark, 2))
    draft.replace("state", make_numbers_df(spark, 2))
    draft.commit()
    with patch.object(Store, "_remove_unless", side_effect=OSError), pytest.raises(
        OSError
    ):
        store.expire()
    store.expire()
    assert store.folder.names("v*1/*") == ["log"] and rows(store.table("log")) == [
        (1,),
        (2,),
    ]
    store.publish({"log": make_numbers_df(spark, 3)})
    store.expire()
    assert store.stored_bytes(1) == store.stored_bytes(2) == 0


def test_draft_does_not_modify_base_version(spark, store):
    base = store.publish({"a": make_numbers_df(spark, 1)}, count=1)
    draft = store.begin(base)
    draft.append("a", make_numbers_df(spark, 2))
    assert rows(draft.commit(count=2).table("a")) == [(1,), (2,)]
    assert (base.notes, rows(base.table("a"))) == ({"count": 1}, [(1,)])


def test_appends_are_compacted_without_data_loss(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 2)
    store.publish(
        {"log": make_numbers_df(spark, 0), "sum": make_numbers_df(spark, 100)}
    )
    for value in range(1, 10):
        draft = store.begin(store.version())
        draft.append("log", make_numbers_df(spark, value))
        draft.append(
            "sum",
            make_numbers_df(spark, value),
            lambda df: df.agg(F.sum("n").alias("n")),
        )
        draft.commit()
    assert rows(store.table("log")) == [(value,) for value in range(10)]
    assert len({path.split("/")[-3] for path in store.table("log").inputFiles()}) == 3
    assert rows(store.table("sum")) == [(9,), (36,), (100,)]


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert work_folder(spark, "test").startswith(shared_folder(spark))
    checkpoint_dir = Folder(spark, spark.sparkContext.getCheckpointDir())
    assert checkpoint_dir.uri.startswith(Folder(spark, shared_folder(spark)).uri)
    path = Path(urlparse(checkpoint_dir.uri).path)
    paths_before = set(path.iterdir())
    materialized_df = materialize(make_numbers_df(spark, 1))
    assert set(path.iterdir()) - paths_before and rows(materialized_df) == [(1,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(2).count())
        )
    assert finished == [2]
