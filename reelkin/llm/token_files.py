"""Read and write token ids as ORC files sorted by ``doc_id``.

ORC stores integers run-length encoded, in stripes that can be read in parallel. Since the rows are
sorted, a filter on ``doc_id`` can use stripe and row group statistics to skip non-matching data.
Bloom filters do the same for missing ids that fall within a min/max range.

A dataset is a directory containing ``documents`` (one file per shard) and ``shards``, a small index
that is written last and stores the number of tokens preceding each shard.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.llm.arrays import sizes_to_offsets
from reelkin.llm.corpus import select_id_and_text
from reelkin.llm.tokens import encode_batches
from reelkin.session import task_count

SHARD_TEXT_BYTES = 256 << 20
# Caps the size of the index, which readers broadcast. Past this limit, shards get larger instead.
MAX_SHARDS = 1_000_000
STRIPE_BYTES = 16 << 20
INDEX_STRIDE = 1000

_DOCUMENTS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, preceding long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    eos_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each row's text, append ``eos_id``, and write a new dataset to ``path``.

    ``tokenizer_json`` is the serialized tokenizer. A null or empty text encodes to just ``eos_id``.
    Every row is a document: null ids sort first, and rows with the same id are ordered by text
    hash. Long texts are not truncated, other columns are ignored, and empty input writes an empty
    dataset. If the dataset already exists, the write fails without modifying it.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = min(
        max(task_count(spark), math.ceil(text_bytes / SHARD_TEXT_BYTES)), MAX_SHARDS
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch, ids, sizes in encode_batches(batches, tokenizer_json, eos_id):
            offsets = sizes_to_offsets(sizes)
            token_columns = (
                tokens_written + offsets[:-1],
                sizes,
                pa.ListArray.from_arrays(offsets, ids),
            )
            names = ["doc_id", "shard", "offset", "n_tokens", "ids"]
            yield pa.record_batch(
                [batch["doc_id"], batch["shard"], *token_columns], names
            )
            tokens_written += len(ids)

    sort_keys = "doc_id", F.xxhash64("text")
    sorted_df = texts.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": INDEX_STRIDE,
        "orc.rows.between.memory.checks": INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded_df = sorted_df.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode_shard, _DOCUMENTS_SCHEMA
    )
    encoded_df.write.options(**options).orc(f"{path}/documents")

    shard_sizes_df = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    preceding_tokens = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes_df.select("shard", preceding_tokens.alias("preceding")).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    The read needs no shuffle, and filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shards_df = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    start = (F.col("preceding") + F.col("offset")).alias("start")
    documents_df = _read_documents(spark, path).join(F.broadcast(shards_df), "shard")
    return documents_df.select("doc_id", start, "n_tokens", "ids")


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{path}/documents")
