"""Reading and writing folders of CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.clock import BATCH_PREFIX
from reelkin.functions.numbers import decimal_text
from reelkin.operators.csv_records import (
    CSV_SUFFIX,
    cut_into_pieces,
    has_wrong_header,
    parse_records,
)
from reelkin.operators.quality import with_inferred_types
from reelkin.operators.records import has_rows
from reelkin.schema import (
    DECIMAL_COLUMNS,
    MOVIE_COLUMNS,
    RAW_MOVIE_SCHEMA,
    TEXT_FILE_SCHEMA,
)
from reelkin.sources.filesystem import Folder
from reelkin.sources.store import MANIFEST_GLOB, Draft, Store

RECORDS_PER_FILE = 50_000
# Files above this size are read in parallel and passed downstream in chunks.
WHOLE_FILE_BYTES = 64 << 20

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_CSV_FILES = f"*{CSV_SUFFIX}"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_BATCHES_DIR = "batches"


def read_catalog(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read catalog files as strings or, with ``infer``, infer column types from all values.

    ``row_no`` increases within each file. A missing path returns no rows; an invalid header raises.
    Both modes parse the same records and read large files in parallel.
    """
    if not Folder(spark, path).exists():
        return spark.createDataFrame([], f"row_no long, {RAW_MOVIE_SCHEMA}")
    error_msg = F.concat(
        F.lit("CSV header does not conform to the movie columns: "), "file_path"
    )
    files = read_export_folder(spark, path)
    records = parse_records(
        files.filter(F.assert_true(~has_wrong_header(), error_msg).isNull())
    )
    if infer:
        records = with_inferred_types(records)
    return records.select(F.col("record_no").alias("row_no"), *MOVIE_COLUMNS)


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all files in an export, with ``file_path`` relative to its root."""
    root = Folder(spark, path)
    files = _read_files(spark, root.uri, recursiveFileLookup=True)
    encoded_path = F.parse_url("file_path", F.lit("PATH"))
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return files.withColumn(
        "file_path", F.substr(absolute_path, F.lit(len(root.path) + 2))
    )


def read_csv_folder(
    spark: SparkSession, path: str, required: bool = False
) -> DataFrame:
    """Read a folder's top-level CSV files and landed batches into a DataFrame of files.

    Uncommitted batches are excluded. A missing folder returns no rows unless ``required`` is set.
    """
    store = Store(spark, path)
    if not (required or store.folder.exists()):
        return spark.createDataFrame([], TEXT_FILE_SCHEMA)
    files = _read_files(spark, store.root, pathGlobFilter=_CSV_FILES)
    latest_version = store.latest()
    if latest_version is None or _BATCHES_DIR not in latest_version.notes:
        return files
    is_committed = latest_version.builds_on(
        F.element_at(F.split("_metadata.file_path", "/"), -3)
    )
    batch_glob = f"{store.root}/v*/{BATCH_PREFIX}*"
    return files.union(
        _read_files(spark, batch_glob, is_committed, pathGlobFilter=_CSV_FILES)
    )


def stream_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``path`` of each new input to :func:`read_csv_folder` without reading contents.

    An input is either a top-level CSV file or the manifest that commits landed batches. The
    folder is created if it does not exist.
    """
    Folder(spark, path).create()
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = spark.readStream.format("binaryFile").schema(schema)
    return files.load(f"{path}/{{{_CSV_FILES},{MANIFEST_GLOB}}}").select("path")


def write_movies(movies: DataFrame, path: str) -> None:
    """Write typed movies to a new folder as CSV files with headers and a bounded row count."""
    formatted = movies.withColumns(
        {name: decimal_text(F.col(name)) for name in DECIMAL_COLUMNS}
    )
    writer = formatted.select(*MOVIE_COLUMNS).write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    )
    writer.csv(path)


def write_batch(movies: DataFrame, draft: Draft, label: str) -> None:
    """Write typed movies to a draft under a batch label. They become visible on commit."""
    write_movies(movies, draft.location(label))
    draft.notes[_BATCHES_DIR] = draft.notes.get(_BATCHES_DIR, 0) + 1


def _read_files(
    spark: SparkSession, path: str, predicate: Column | bool = True, **options
) -> DataFrame:
    """Read small files whole and large files in chunks. Both yield the same records."""
    is_large = F.col("_metadata.file_size") > WHOLE_FILE_BYTES
    files = _as_files(
        spark.read.text(path, wholetext=True, **options).filter(~is_large & predicate)
    )
    lines = spark.read.text(path, lineSep="\n", **options).filter(is_large & predicate)
    return files.union(cut_into_pieces(_as_lines(lines))) if has_rows(lines) else files


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file_path", metadata={}),
        F.col("_metadata.file_modification_time").alias("modified_at", metadata={}),
    ]


def _as_files(texts: DataFrame) -> DataFrame:
    body = F.concat(F.ltrim("value", F.lit(_BYTE_ORDER_MARK)), F.lit("\n")).alias(
        "body"
    )
    return texts.select(
        *_file_metadata_columns(), body, F.lit(0).cast("long").alias("earlier_records")
    )


def _as_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        *_file_metadata_columns(),
        F.col("_metadata.file_block_start").alias("split", metadata={}),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
