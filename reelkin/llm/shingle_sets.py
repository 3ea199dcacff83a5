"""Build shingle sets for the distinct texts in a corpus, sorted by ascending shingle frequency.

Nearly all shingles occur once, so shuffling one row per shingle would move many times the corpus
size. Instead, texts are hashed into logical partitions (the ``lot`` column). Each partition emits
its shingle counts as one packed row per hash bucket, and receives global counts only for the
shingles that also occur in another text.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    chunk_batches,
    concat_ranges,
    flatten_utf8,
)
from reelkin.llm.corpus import fingerprint
from reelkin.llm.words import rolling_hashes, split_words
from reelkin.session import MAX_TASKS, task_count

PARTITION_BYTES = 8 << 20

# A token packs 11 bits of log frequency followed by 52 bits of the shingle hash.
_HASH_BITS, _STEPS_PER_DOUBLING = 52, 48
_COUNTS_SCHEMA = "bucket long, lot long, once binary, often binary, counts binary"
_TOTALS_SCHEMA = "lot long, slots binary, totals binary"
_SETS_SCHEMA = "text_key binary, first_id long, copies long, size long, prefix int, tokens array<long>"


def build_shingle_sets(
    texts: DataFrame, text_bytes: int, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Build the shingle set of each distinct ``text`` for a similarity join at ``threshold_pct``.

    ``text_bytes`` is the total size of the texts. Each output row has the ``text_key``, the lowest
    ``doc_id`` as ``first_id``, the number of ``copies`` and the set ``size``. ``tokens`` holds the
    shingles shared with other texts, rarest first, and the first ``prefix`` of them fall in the
    set's prefix. If none do, the text cannot match any other and ``tokens`` is empty.
    """
    num_partitions = max(
        task_count(texts.sparkSession), math.ceil(text_bytes / PARTITION_BYTES)
    )
    # Shingles are counted by slot (a bucket id plus 32 bits). A slot collision inflates their
    # frequency equally for every text, which can slow the join but never drops a match.
    slot_width = np.uint64(math.ceil(2**32 / num_partitions))

    def count_shingles(partition: pa.Table) -> pa.Table:
        return _count_partition_shingles(partition, shingle_size, slot_width)

    def build_sets(partition: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_ordered_sets(
            partition, totals, shingle_size, threshold_pct, slot_width
        )

    combined_df = texts.select(
        "text", fingerprint(F.col("text")).alias("text_key"), "doc_id"
    )
    combined_df = combined_df.mapInArrow(
        _combine_duplicates, "text string, text_key binary, first_id long, copies long"
    )
    distinct_df = (
        combined_df.withColumn(
            "lot", F.pmod(F.xxhash64("text_key"), F.lit(num_partitions))
        )
        .repartition(min(num_partitions, MAX_TASKS), "lot")
        .groupBy("lot", "text_key", "text")
        .agg(F.min("first_id").alias("first_id"), F.sum("copies").alias("copies"))
    )
    counts_df = distinct_df.groupBy("lot").applyInArrow(count_shingles, _COUNTS_SCHEMA)
    totals_df = counts_df.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, _TOTALS_SCHEMA
    )
    cogrouped = (
        distinct_df.toDF(*distinct_df.columns)
        .groupBy("lot")
        .cogroup(totals_df.groupBy("lot"))
    )
    return cogrouped.applyInArrow(build_sets, _SETS_SCHEMA)


def _combine_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate duplicate texts in each batch so a frequent text cannot skew its partition."""
    for batch in batches:
        indexed = pa.table(batch).append_column("row", pa.array(np.arange(len(batch))))
        groups = indexed.group_by("text_key", use_threads=False)
        aggregated = groups.aggregate(
            [("row", "min"), ("doc_id", "min"), ("row", "count")]
        )
        deduped = indexed.select(["text", "text_key"]).take(aggregated["row_min"])
        deduped = deduped.append_column("first_id", aggregated["doc_id_min"])
        yield from chunk_batches(
            deduped.append_column("copies", aggregated["row_count"]).to_batches()
        )


def _iter_shingle_hashes(
    partition: pa.Table, shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes. Fewer than ``shingle_size`` words form one shingle."""
    for chunk in chunk_batches(partition.to_batches()):
        words = split_words(pc.ascii_lower(chunk["text"]))
        widths = np.minimum(words.counts(), shingle_size)
        counts = np.where(widths > 0, words.counts() - widths + 1, 0)
        shingle_starts = concat_ranges(words.bounds[:-1], counts)
        hashes = rolling_hashes(
            words.hashes(), shingle_starts, np.repeat(widths, counts)
        )
        for start, end in pairwise(sizes_to_offsets(counts)):
            text_hashes = np.sort(hashes[start:end])
            yield np.concatenate(
                [text_hashes[:1], text_hashes[1:][text_hashes[1:] != text_hashes[:-1]]]
            )


def _count_partition_shingles(
    partition: pa.Table, shingle_size: int, slot_width: np.uint64
) -> pa.Table:
    slots = np.concatenate(
        [
            hashes // slot_width
            for hashes in _iter_shingle_hashes(partition, shingle_size)
        ]
    )
    slots, counts = np.unique(slots, return_counts=True)
    buckets = np.flatnonzero(np.bincount((slots >> 32).view(np.int64)))

    def pack_by_bucket(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        bucket_starts = np.searchsorted(slots[mask], buckets.view(np.uint64) << 32)
        return to_binary_array(
            values[mask].astype(np.uint32), np.append(bucket_starts, mask.sum())
        )

    return pa.table(
        {
            "bucket": buckets,
            "lot": np.full(len(buckets), partition["lot"][0].as_py()),
            "once": pack_by_bucket(slots, counts == 1),
            "often": pack_by_bucket(slots, counts > 1),
            "counts": pack_by_bucket(counts, counts > 1),
        }
    )


def _sum_bucket_counts(sent: pa.Table) -> pa.Table:
    singletons, singleton_sizes = _unpack(sent["once"], np.uint32)
    repeated, repeated_sizes = _unpack(sent["often"], np.uint32)
    slots, totals = np.unique(
        np.concatenate([singletons, repeated]), return_counts=True
    )
    np.add.at(
        totals,
        np.searchsorted(slots, repeated),
        _unpack(sent["counts"], np.uint32)[0] - 1,
    )
    slots = slots[totals > 1]
    totals = totals[totals > 1]

    input_slots = np.insert(
        singletons, np.repeat(np.cumsum(singleton_sizes), repeated_sizes), repeated
    )
    slot_idx = pc.index_in(input_slots, pa.array(slots)).fill_null(-1).to_numpy()
    shared_idx = np.flatnonzero(slot_idx >= 0)
    offsets = np.searchsorted(
        shared_idx, sizes_to_offsets(singleton_sizes + repeated_sizes)
    )
    global_slots = (
        input_slots[shared_idx].astype(np.uint64) | sent["bucket"][0].as_py() << 32
    )
    packed = to_binary_array(global_slots, offsets), to_binary_array(
        totals[slot_idx[shared_idx]], offsets
    )
    return pa.table([sent["lot"], *packed], ["lot", "slots", "totals"])


def _build_ordered_sets(
    partition: pa.Table,
    slot_totals: pa.Table,
    shingle_size: int,
    threshold_pct: int,
    slot_width: np.uint64,
) -> pa.Table:
    slots = _unpack(slot_totals["slots"], np.uint64)[0]
    sort_order = np.argsort(slots)
    slots = np.append(slots[sort_order], np.uint64(2**64 - 1))
    totals = _unpack(slot_totals["totals"], np.int64)[0][sort_order]
    frequency_bits = (np.log2(totals) * _STEPS_PER_DOUBLING).astype(
        np.uint64
    ) << _HASH_BITS

    sizes, prefix_lengths, tokens = [], [], []
    for hashes in _iter_shingle_hashes(partition, shingle_size):
        text_slots = hashes // slot_width
        slot_idx = np.searchsorted(slots, text_slots)
        is_shared = slots[slot_idx] == text_slots
        # Prefix filter: a matching set shares at least this many shingles, so one is in the prefix.
        min_overlap = -(-threshold_pct * len(hashes) // 100)
        prefix_length = int(is_shared.sum()) - min_overlap + 1 if len(hashes) else 0
        is_shared &= prefix_length > 0
        sorted_tokens = np.sort(
            frequency_bits[slot_idx[is_shared]] | hashes[is_shared] % (1 << _HASH_BITS)
        )
        sizes.append(len(hashes))
        prefix_lengths.append(max(prefix_length, 0))
        tokens.append(sorted_tokens.view(np.int64))

    result = partition.select(["text_key", "first_id", "copies"])
    result = result.append_column("size", pa.array(sizes, pa.int64()))
    result = result.append_column("prefix", pa.array(prefix_lengths, pa.int32()))
    return result.append_column("tokens", pa.array(tokens, pa.list_(pa.int64())))


def _unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat ``dtype`` array and the number of values per row."""
    data, offsets = flatten_utf8(packed.combine_chunks())
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize
