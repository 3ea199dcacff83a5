"""Removal of repeated passages through a sparse suffix array of words.

Every window of ``min_words`` words picks its minimiser: the *seed*, a run of about half its words,
with the least hash. Equal windows pick the same seed, so only the suffixes that start at seeds,
about one in thirteen, need sorting. Neighbours in that order are compared, and each match is
extended right and left of its seed. The result is that of comparing all windows with each other.

A seed's suffixes are compared in one task. Equal ones are merged first, and those of a seed that is
too common are settled by an aggregation over their windows instead, with the same outcome.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    chunk_batches,
    window_coverage_mask,
    concat_ranges,
    make_text_udf,
    flatten_utf8,
)
from reelkin.llm.corpus import select_id_and_text, join_narrow
from reelkin.llm.words import Words, rolling_hashes, split_words, windows
from reelkin.session import materialize_as_table

MAX_SORTED_PER_SEED = 1000

# ``version`` tells apart different texts that have the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
# The suffix at word ``position`` stands for ``windows`` windows, from ``lead`` words before it.
_ANCHOR_SCHEMA = "seed long, position int, lead int, windows int"
_SUFFIX_SCHEMA = (
    f"doc_id long, version int, {_ANCHOR_SCHEMA}, crowded boolean, context binary"
)
# Bit ``i`` says whether the window from ``position - i`` occurs first, or only, at this place.
_MATCH_FLAGS_SCHEMA = "doc_id long, version int, position int, first long, only long"
_SPANS_TYPE = "array<struct<start long, end long>>"
_DEDUP_RESULT_SCHEMA = (
    f"text string, repeated_words long, removed_words long, spans {_SPANS_TYPE}"
)
_WORD_BYTES = 4


@dataclass(frozen=True)
class _Window:
    """A window of ``words`` words: a seed, and ``reach`` more words on its two sides together."""

    words: int

    @property
    def reach(self) -> int:
        return min(self.words // 2, 62)

    @property
    def seed(self) -> int:
        return self.words - self.reach


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut out every passage of ``min_words`` or more words that also occurs earlier in the corpus.

    Words are split at ASCII white space and must agree exactly. Earlier means in a document with a
    lower ``doc_id``, or further up in the same one. Each row returns its ``doc_id``, the remaining
    ``text``, its ``repeated_words`` (first occurrences included), its ``removed_words``, and the
    removed ``spans`` in code points of the original, end exclusive.

    A null text comes back empty. Rows that repeat both id and text are one document, and each gets
    its result. Different texts of one id are ordered by hash. Rows without an id are left out.
    Long texts are searched whole, other columns are ignored, and an empty table gives no rows.
    """
    if min_words < 2:
        raise ValueError("A passage needs at least two words.")
    window = _Window(min_words)
    # Spelled as the filter that an inner join infers, so both joins share one shuffle of the texts.
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("version", F.hash("text"))
    )
    shared = materialize_as_table(_find_shared_anchors(texts, window))

    suffixes = texts.join(shared, _DOCUMENT_KEY)
    suffixes = suffixes.mapInArrow(
        lambda batches: _read_suffixes(batches, window), _SUFFIX_SCHEMA
    )
    place = F.struct(*_DOCUMENT_KEY, "position")
    suffixes = suffixes.groupBy("seed", "lead", "windows", "context").agg(
        F.min(place).alias("place"),
        (F.min(place) == F.max(place)).alias("single"),
        F.max("crowded").alias("crowded"),
    )
    verdicts = _match_flags_by_sort(suffixes.filter("not crowded"), window)
    verdicts = verdicts.union(_match_flags_by_group(suffixes.filter("crowded"), window))
    verdict = F.struct("position", "first", "only")
    verdicts = verdicts.groupBy(_DOCUMENT_KEY).agg(
        F.collect_list(verdict).alias("verdicts")
    )

    judged = texts.join(shared, _DOCUMENT_KEY, "left").join(
        verdicts, _DOCUMENT_KEY, "left"
    )
    touched = F.col("anchors").isNotNull()
    cut = make_text_udf(
        lambda *columns: _remove_duplicate_windows(*columns, window),
        _DEDUP_RESULT_SCHEMA,
    )
    cut = cut(F.when(touched, F.col("text")).otherwise(""), "anchors", "verdicts")
    return judged.withColumn("cut", cut).select(
        "doc_id",
        F.when(touched, F.col("cut.text")).otherwise(F.col("text")).alias("text"),
        "cut.repeated_words",
        "cut.removed_words",
        "cut.spans",
    )


def _find_shared_anchors(texts: DataFrame, window: _Window) -> DataFrame:
    """List, for each document that has any, the ``anchors`` whose seed occurs more than once."""
    select = make_text_udf(
        lambda chunk: [_find_anchors(chunk, window)],
        f"all array<struct<{_ANCHOR_SCHEMA}>>",
    )
    anchors = materialize_as_table(
        texts.select(*_DOCUMENT_KEY, select("text")["all"].alias("all"))
    )
    anchors = anchors.select(*_DOCUMENT_KEY, F.inline("all"))
    seeds = anchors.groupBy("seed").count().filter("count > 1")
    seeds = seeds.select(
        "seed", (F.col("count") > MAX_SORTED_PER_SEED).alias("crowded")
    )
    anchor = F.struct("seed", "position", "lead", "windows", "crowded")
    shared = join_narrow(anchors, seeds, "seed", "inner")
    return shared.groupBy(_DOCUMENT_KEY).agg(F.collect_list(anchor).alias("anchors"))


def _find_anchors(texts: pa.Array, window: _Window) -> pa.Array:
    """Find each text's minimisers. Of equal seeds in a window, the leftmost wins."""
    words = split_words(texts)
    starts = np.arange(len(words.starts) - window.seed + 1)
    seeds = rolling_hashes(words.hashes(), starts, window.seed)
    least = seeds >> 32 << 32 | starts.view(np.uint64)
    span = 1
    while span <= window.reach:
        step = min(span, window.reach + 1 - span)
        least = np.minimum(least[:-step], least[step:])
        span = span + step

    firsts, _ = windows(words, window.words)
    picked = least[firsts].astype(np.uint32).astype(np.int64)
    changes = np.flatnonzero(np.diff(picked, prepend=-1))
    positions = picked[changes]
    bounds = np.searchsorted(positions, words.bounds)
    fields = {
        "seed": seeds[positions].view(np.int64),
        "position": positions - np.repeat(words.bounds[:-1], np.diff(bounds)),
        "lead": positions - firsts[changes],
        "windows": np.diff(changes, append=len(picked)),
    }
    return pa.ListArray.from_arrays(bounds, pa.record_batch(fields).to_struct_array())


def _read_suffixes(
    batches: Iterator[pa.RecordBatch], window: _Window
) -> Iterator[pa.RecordBatch]:
    """Give each anchor its ``context``: hashes of its windows' words before and after the seed."""
    for chunk in chunk_batches(batches):
        words = split_words(chunk["text"])
        anchors, owner, position = _flatten_with_positions(chunk["anchors"], words)
        lead = anchors["lead"].to_numpy()
        sizes = anchors["windows"].to_numpy() + window.reach - 1
        around = concat_ranges(position - lead, sizes)
        around += window.seed * (around >= np.repeat(position, sizes))
        context = to_binary_array(
            words.hashes()[around].astype(np.uint32), sizes_to_offsets(sizes)
        )
        columns = [
            *chunk.select(_DOCUMENT_KEY).take(owner).columns,
            *anchors.columns,
            context,
        ]
        yield pa.record_batch(
            columns, [*_DOCUMENT_KEY, *anchors.column_names, "context"]
        )


def _match_flags_by_sort(suffixes: DataFrame, window: _Window) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compare_adjacent_suffixes(batch, window)
            for batch in _align_batches_to_seeds(batches)
        )

    after_seed = F.substr("context", _WORD_BYTES * F.col("lead") + 1)
    suffix_array = suffixes.repartition("seed").sortWithinPartitions("seed", after_seed)
    columns = "place.*", "seed", "lead", "windows", "context", "single"
    return suffix_array.select(*columns).mapInArrow(compare, _MATCH_FLAGS_SCHEMA)


def _align_batches_to_seeds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Move the borders of sorted batches so that none divides the suffixes of a seed."""
    held = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        last_seed = pc.index(batch["seed"], batch["seed"][-1]).as_py()
        held = [batch[last_seed:]]
        if last_seed:
            yield batch[:last_seed]
    yield from held


def _compare_adjacent_suffixes(
    suffixes: pa.RecordBatch, window: _Window
) -> pa.RecordBatch:
    """Two windows are equal if their suffixes match far enough both right and left of the seed."""
    seed, lead, count = (
        suffixes[name].to_numpy() for name in ("seed", "lead", "windows")
    )
    data, bounds = flatten_utf8(suffixes["context"])
    context = data.view(np.uint32)
    steps = np.arange(window.reach)
    split = (bounds[:-1] // _WORD_BYTES + lead)[:, None]
    least_lead = lead - count + 1
    trail = window.reach - least_lead
    right = context.take(split + steps, mode="clip") * (steps < trail[:, None])
    left = context.take(split - 1 - steps, mode="clip") * (steps < lead[:, None])

    by_left = np.lexsort([*left.T[::-1], seed])
    right_match = _match_lengths(seed, right)
    left_match = _match_lengths(seed, left[by_left])
    left_rank = np.argsort(by_left)
    by_place = np.lexsort(
        [suffixes[name] for name in ("position", "version", "doc_id")]
    )

    first, only = np.zeros((2, len(seed)), np.int64)
    for before in range(window.reach + 1):
        rows = by_place[((least_lead <= before) & (before <= lead))[by_place]]
        right_run = np.cumsum(right_match < window.reach - before)[rows]
        left_run = np.cumsum(left_match < before)[left_rank[rows]]
        equal = np.unique_all(right_run * (len(seed) + 1) + left_run)
        first[rows[equal.indices]] |= 1 << before
        only[rows[equal.indices[equal.counts == 1]]] |= 1 << before
    only *= suffixes["single"].to_numpy(zero_copy_only=False)
    verdicts = suffixes.select([*_DOCUMENT_KEY, "position"]).append_column(
        "first", pa.array(first)
    )
    return verdicts.append_column("only", pa.array(only))


def _match_lengths(seed: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Count the leading words that each row shares with the one above; -1 for a new seed."""
    lengths = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
    return np.concatenate([[-1], np.where(seed[1:] == seed[:-1], lengths, -1)])


def _match_flags_by_group(suffixes: DataFrame, window: _Window) -> DataFrame:
    each = suffixes.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    words = F.substr(
        "context", _WORD_BYTES * F.col("step") + 1, F.lit(_WORD_BYTES * window.reach)
    )
    before = (F.col("lead") - F.col("step")).alias("before")
    equal = each.groupBy("seed", before, F.xxhash64(words)).agg(
        F.min("place").alias("place"),
        ((F.count("*") == 1) & F.every("single")).alias("single"),
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("before"))
    return equal.select("place.*", bit, bit * F.col("single").cast("long"))


def _remove_duplicate_windows(
    texts: pa.Array, anchors: pa.Array, verdicts: pa.Array, window: _Window
) -> tuple:
    """A shared anchor's windows repeat an earlier one, unless a verdict says otherwise."""
    words = split_words(texts)
    anchors, _, position = _flatten_with_positions(anchors, words)
    suspects = concat_ranges(
        position - anchors["lead"].to_numpy(), anchors["windows"].to_numpy()
    )
    verdicts, _, judged = _flatten_with_positions(verdicts, words)

    def words_of_windows_not(cleared: str) -> np.ndarray:
        bits = verdicts[cleared].to_numpy()[:, None] >> np.arange(window.reach + 1) & 1
        row, before = np.nonzero(bits)
        remaining = suspects[~np.isin(suspects, judged[row] - before, kind="table")]
        return np.flatnonzero(
            window_coverage_mask(remaining, window.words, len(words.starts))
        )

    repeated = words_of_windows_not("only")
    removed = words_of_windows_not("first")
    opens = (np.diff(removed, prepend=-2) > 1) | np.isin(removed, words.bounds)
    first = removed[opens]
    last = removed[np.roll(opens, -1)]
    start, end = words.spans(first, last)
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    spans = pa.ListArray.from_arrays(np.searchsorted(first, words.bounds), spans)
    counts = (
        np.diff(np.searchsorted(marked, words.bounds)) for marked in (repeated, removed)
    )
    return (
        list(map(_remove_spans, texts.to_pylist(), spans.to_pylist())),
        *counts,
        spans,
    )


def _remove_spans(text: str, spans: list[dict]) -> str:
    edges = [0, *(edge for span in spans for edge in span.values()), len(text)]
    return "".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))


def _flatten_with_positions(
    lists: pa.Array, words: Words
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Flatten lists of structs. Also return each one's text, and its position among ``words``."""
    entries = pa.RecordBatch.from_struct_array(lists.flatten())
    owner = pc.list_parent_indices(lists).to_numpy()
    return entries, owner, words.bounds[owner] + entries["position"].to_numpy()
