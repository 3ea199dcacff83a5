"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al. 2006).

The algorithm counts open sequences by remaining capacity and assigns each piece so as to minimize
the sum of squared counts. This keeps gaps of every size available, so later pieces fit exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from reelkin.llm.corpus import select_id_and_text, unused_column_prefix
from reelkin.llm.tokens import encode_batches
from reelkin.operators.ordering import with_row_number
from reelkin.session import MAX_TASKS, materialize_as_table

SEQUENCE_TOKENS = 2048
# Maximum pieces per shard. Each shard is packed independently and can waste about one sequence.
SHARD_PIECES = 20_000

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split documents longer than ``capacity``.

    ``tokenizer_json`` is a serialized tokenizer definition. Each output row has a ``piece`` index
    (zero-based per ``doc_id``), its ``start`` offset in the document, its ``length``, and its token
    ``ids`` as little-endian 32-bit integers. Only a document's first piece can be shorter than
    ``capacity``. Null or empty text yields just the EOS token.

    Every row is treated as a document, even if its ID is null or duplicated. Other columns are
    ignored, and empty input produces no pieces.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_lengths in encode_batches(
            batches, tokenizer_json, eos_id
        ):
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        token_ids.astype("<u4"), sizes_to_offsets(lengths)
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows from :func:`tokenize_into_pieces`.

    Pieces are assigned to shards round-robin by descending length, so shards have similar length
    distributions. Packing uses only the lengths. Ties are broken by ``doc_id`` and ``piece``, so
    the result is independent of input partitioning. Existing output columns are overwritten, and
    all other columns are preserved.
    """
    row_id_col = unused_column_prefix(pieces)
    keyed = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    keyed = materialize_as_table(keyed)
    n_shards = max(math.ceil(keyed.count() / SHARD_PIECES), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("position")
        first_piece_idx, offsets = pack_sum_of_squares(
            shard["length"].to_numpy(), capacity
        )
        sequence_id = shard["position"].take(first_piece_idx)
        return pa.table(
            {
                row_id_col: shard[row_id_col],
                "sequence_id": sequence_id,
                "offset": offsets,
            }
        )

    lengths = keyed.select(row_id_col, "length", "doc_id", "piece")
    sharded = with_row_number(
        lengths, [F.desc("length"), "doc_id", "piece", row_id_col]
    )
    sharded = sharded.select(
        row_id_col, "length", "position", (F.col("position") % n_shards).alias("shard")
    )
    assignments = sharded.repartition(min(n_shards, MAX_TASKS), "shard").groupBy(
        "shard"
    )
    assignments = assignments.applyInArrow(
        pack_shard, f"{row_id_col} long, sequence_id long, offset long"
    )
    return keyed.join(assignments.hint("shuffle_hash"), row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order. For each, return the index of its sequence's first piece and its offset.

    A new sequence is opened only when the piece fits no existing gap. Ties go to the smallest gap.
    """
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens.")
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap = [[] for _ in range(capacity)]
    first_piece_idx = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        gap = capacity
        residuals = np.flatnonzero(gap_counts[length:])
        if len(residuals):
            cost_delta = (2 * gap_counts[residuals] + 1) * (residuals > 0) - (
                2 * gap_counts[residuals + length] - 1
            )
            gap = residuals[cost_delta.argmin()] + length
            gap_counts[gap] -= 1
            first_piece_idx[i], offsets[i] = sequences_by_gap[gap].pop(), capacity - gap
        if gap > length:
            gap_counts[gap - length] += 1
            sequences_by_gap[gap - length].append(first_piece_idx[i])
    return first_piece_idx, offsets
