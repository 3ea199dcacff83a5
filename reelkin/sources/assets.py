"""Listing and reading poster files in a folder or bucket.

Spark's file sources skip empty files and names that start with ``.`` or ``_``, and keep the full
listing on the driver. This module lists folders breadth-first and reads files on the executors.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.records import has_rows, union_batches
from reelkin.schema import BINARY_FILE_SCHEMA
from reelkin.session import materialize_as_table, task_count
from reelkin.sources.filesystem import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = (
    "file_path string, modified_at timestamp, size_bytes long, is_folder boolean"
)
_BATCH_BYTES = 16 << 20


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list ``file_path`` (relative to ``root``), ``modified_at`` and ``size_bytes``.

    File contents are not read. Returns no rows if the folder is missing.
    """
    uri = Folder(spark, root).uri

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(uri)
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            if entries := filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                yield pa.record_batch(
                    {
                        "file_path": [entry.path for entry in entries],
                        "modified_at": [entry.mtime for entry in entries],
                        "size_bytes": [entry.size or 0 for entry in entries],
                        "is_folder": [not entry.is_file for entry in entries],
                    }
                )

    listings = []
    folders = spark.sql("SELECT '' AS file_path")
    while not listings or has_rows(folders):
        listings.append(
            materialize_as_table(folders.mapInArrow(list_folders, _ENTRY_SCHEMA))
        )
        folders = listings[-1].filter("is_folder").repartition(task_count(spark))
    return union_batches(*listings).filter("NOT is_folder").drop("is_folder")


def list_assets(spark: SparkSession, root: str) -> DataFrame:
    """List a folder as a bucket, using each file's path as its ``object_name``."""
    return list_files(spark, root).withColumnRenamed("file_path", "object_name")


def read_assets(spark: SparkSession, root: str) -> DataFrame:
    """Return each file's ``file_path``, ``modified_at`` and ``body``. The folder must exist."""
    folder = Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder {folder.uri}.")
    uri = folder.uri

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(uri)
        for batch in batches:
            start, bodies, buffered_bytes = 0, [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), 1):
                with filesystem.open_input_file(path) as file:
                    bodies.append(file.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes > _BATCH_BYTES or end == len(batch):
                    yield batch[start:end].append_column("body", pa.array(bodies))
                    start, bodies, buffered_bytes = end, [], 0

    files = list_files(spark, root).drop("size_bytes").repartition(task_count(spark))
    return files.mapInArrow(read_contents, BINARY_FILE_SCHEMA)


def open_folder(uri: str) -> fs.FileSystem:
    """Return a PyArrow file system rooted at a :class:`Folder`'s ``uri``, for use on executors."""
    if uri.startswith("file:"):
        return fs.SubTreeFileSystem(uri.removeprefix("file:"), fs.LocalFileSystem())
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, filesystem)
