"""Tests for reading and writing CSV. The malformed cells and files are synthetic."""

import csv
import io
import random

import pytest
from reelkin.plans.training import train_from_batch_files
from reelkin.schema import MOVIE_COLUMNS
from reelkin.sources import csv_files
from tests.inputs import HEADER, to_csv_text, make_file_rows, make_movie, table
from tests.support import rows

CSV_FRAGMENTS = [
    "a",
    "é🌙",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "\t",
    "#",
    "NaN",
    "null",
    "\u2028",
]


def random_csv_text(rng: random.Random) -> str:
    return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5)))


def test_read_catalog_preserves_row_order_and_infers_schema(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_bytes(
        to_csv_text([make_movie(n, f"M{n}", rating=n / 2) for n in (3, 1, 2)]).encode()
    )
    catalog = csv_files.read_catalog(spark, str(path), infer=True)
    assert [row.id for row in catalog.orderBy("row_no").collect()] == [3, 1, 2]
    assert dict(catalog.dtypes)["rating"] == "double"


def test_schema_inference_uses_all_splits_of_large_catalog(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 1000)
    configure("spark.sql.files.maxPartitionBytes", "700")
    movies = [make_movie(n, f"M\n{n}", minute=90, rating=3) for n in range(99)]
    movies.append(make_movie(2**40, "Last", minute="1h 30m", rating="NaN"))
    path = tmp_path / "catalog.csv"
    path.write_bytes(to_csv_text(movies).encode())
    catalog = csv_files.read_catalog(spark, str(path), infer=True)
    assert rows(catalog, "row_no", "id", "name", "minute", "rating") == [
        *((n + 1, n, f"M\n{n}", "90", 3.0) for n in range(99)),
        (100, 2**40, "Last", "1h 30m", None),
    ]


def test_read_export_folder_recurses_and_returns_relative_paths(spark, tmp_path):
    root = tmp_path / "my export"
    names = ["a b+%20é.csv", "old/part"]
    (root / "old").mkdir(parents=True)
    for name in names:
        (root / name).write_text(HEADER)
    assert rows(csv_files.read_export_folder(spark, str(root)), "file_path") == list(
        zip(names)
    )


def test_read_catalog_raises_on_header_mismatch(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text(to_csv_text([make_movie(1)], MOVIE_COLUMNS[::-1]))
    with pytest.raises(Exception, match="CSV header does not conform"):
        csv_files.read_catalog(spark, str(path)).collect()


def test_training_is_skipped_when_batch_files_table_is_missing(spark, tmp_path):
    table(spark, "stop_words", [("the",)]).write.parquet(
        str(tmp_path / "stop_words.parquet")
    )
    assert train_from_batch_files(spark, str(tmp_path)).isEmpty()
