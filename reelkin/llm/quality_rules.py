"""Rule-based quality filters that compare each document with its language's profile.

Two histograms are compared by Jensen-Shannon distance: character classes, and the language's common
words with one extra bin for all other words. Short texts have high sampling noise, so very short
ones are rejected, and for the rest the threshold is relaxed by the noise expected at their length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.arrays import (
    characters_up_to,
    chunk_batches,
    flatten_code_points,
    window_coverage_mask,
    segment_ids,
    make_text_udf,
)
from reelkin.llm.corpus import deduplicate_by_key, sanitized_text, with_struct_fields
from reelkin.llm.words import (
    BLANKS,
    Words,
    fold_words,
    rolling_hashes,
    split_words,
    windows,
)

SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:'\"()-"
CLASSES = ("blank", "symbol", "punctuation", "digit", "upper", "letter", "other")
COMMON_WORDS = 24
MIN_REFERENCE_DOCUMENTS = 5
MAX_LANGUAGES = 1000

_REPEAT_WINDOW = 3
_WORD_COUNT_CHUNK_BYTES = 4 << 20
_FIELDS = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, char_distance double, word_distance double
"""


class QualityThresholds(NamedTuple):
    """Rejection thresholds. ``chance`` is the tolerated multiple of expected sampling divergence."""

    min_words: int = 50
    max_repeat_percent: int = 50
    char_distance: float = 0.18
    word_distance: float = 0.3
    chance: float = 2.0


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over ``CLASSES`` and over common ``words`` plus a catch-all bin."""

    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def fit_language_profiles(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> dict[str, LanguageProfile]:
    """Fit a profile per ``lang`` from distinct texts with at least ``thresholds.min_words`` words.

    Class frequencies are medians and common words are ranked by document frequency, so both are
    robust to low-quality documents. Null languages and those with too few texts get no profile.
    """
    texts = docs.select("lang", sanitized_text()).dropna()
    texts = deduplicate_by_key(texts, F.xxhash64("lang", "text"))
    min_words_pattern = rf"\A\s*+(?:\S++\s*+){{{thresholds.min_words}}}+"
    texts = texts.where(F.col("text").rlike(min_words_pattern))

    permille = make_text_udf(
        lambda chunk: [_class_shares_permille(chunk)], "of array<int>"
    )("text")["of"]
    # Frequencies rounded to thousandths have low cardinality, so exact medians use little memory.
    medians = F.array(*(F.median(F.col("shares")[i]) for i in range(len(CLASSES))))
    class_stats = texts.select("lang", permille.alias("shares")).groupBy("lang")
    class_stats = class_stats.agg(medians, F.count("*").alias("texts"))
    class_stats = class_stats.where(F.col("texts") >= MIN_REFERENCE_DOCUMENTS).drop(
        "texts"
    )
    class_stats = dict(class_stats.take(MAX_LANGUAGES + 1))
    if len(class_stats) > MAX_LANGUAGES:
        raise ValueError(f"'lang' has more than {MAX_LANGUAGES} values.")

    profiles = {}
    for lang, entries in _find_common_words(
        texts.where(F.col("lang").isin(list(class_stats)))
    ).collect():
        word_counts = {entry.word: entry.uses for entry in sorted(entries)}
        other_count = word_counts.pop("") - sum(word_counts.values())
        word_shares = _normalize_counts(np.array([*word_counts.values(), other_count]))
        profiles[lang] = LanguageProfile(
            _normalize_counts(np.array(class_stats[lang])),
            list(word_counts),
            word_shares,
        )
    return dict(sorted(profiles.items()))


def apply_quality_rules(
    docs: DataFrame,
    profiles: dict[str, LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics computed over each row's full text, and a ``kept`` flag.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts ``SYMBOLS`` characters, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by a repeated trigram. ``base_failed`` flags
    rows with too few ``n_words`` or too much repetition, including all null or empty texts. Other
    rows are kept unless ``char_distance`` or ``word_distance`` exceeds its threshold; a metric
    equal to its threshold passes.

    Rows whose ``lang`` is null or has no profile use the nearest profile. If there are no profiles,
    the distances are null and only the base rules apply.

    Rows are evaluated independently, including duplicates, and empty input produces empty output.
    Existing output columns are overwritten, and all other columns are preserved.
    """
    rules_udf = make_text_udf(
        lambda texts, langs: _evaluate_rules(texts, langs, profiles, thresholds),
        _FIELDS,
    )
    return with_struct_fields(
        docs, rules_udf(sanitized_text(), F.col("lang").cast("string"))
    )


def jensen_shannon(probs: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, in [0, 1], from each row of ``probs`` to ``reference``."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    divergence = (
        entropy((probs + reference) / 2) - (entropy(probs) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _find_common_words(texts: DataFrame) -> DataFrame:
    """Return each language's common words and their counts (``uses``), with the total under ''."""
    counts = texts.mapInArrow(
        _count_words, "lang string, word string, texts long, uses long"
    )
    counts = counts.groupBy("lang", "word").agg(
        *(F.sum(c).alias(c) for c in ("texts", "uses"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("texts"), "word")
    )
    top_words = counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS + 1)
    return top_words.groupBy("lang").agg(
        F.collect_list(F.struct("rank", "word", "uses"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, _WORD_COUNT_CHUNK_BYTES):
        for lang in pc.unique(chunk["lang"]):
            words = fold_words(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
            doc_idx = segment_ids(words.counts())
            occurrences = pa.table(
                {"hash": words.hashes(), "text": doc_idx, "at": np.arange(len(doc_idx))}
            )
            aggregations = [("at", "min"), ("text", "count_distinct"), ("at", "count")]
            counts = occurrences.group_by("hash", use_threads=False).aggregate(
                aggregations
            )
            vocabulary = words.strings(counts["at_min"].to_numpy())
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts) + 1),
                    "word": pa.concat_arrays([vocabulary, pa.array([""])]),
                    "texts": np.append(
                        counts["text_count_distinct"], len(words.counts())
                    ),
                    "uses": np.append(counts["at_count"], len(doc_idx)),
                }
            )


def _evaluate_rules(
    texts: pa.Array,
    langs: pa.Array,
    profiles: dict[str, LanguageProfile],
    thresholds: QualityThresholds,
) -> tuple:
    words = split_words(texts)
    class_counts = _class_counts(texts)
    n_words = words.counts()
    n_repeats = _count_repeated_words(words)
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeats > thresholds.max_repeat_percent * n_words
    )

    normalized_words = fold_words(texts)
    hashes = normalized_words.hashes()
    doc_idx = segment_ids(normalized_words.counts())
    langs = pc.index_in(langs, pa.array(profiles, langs.type)).fill_null(-1).to_numpy()
    distances = np.full((len(texts), 2), np.nan)
    passed = np.ones(len(texts), bool)
    for lang_idx, profile in enumerate(profiles.values()):
        doc_mask = (langs == lang_idx) | (langs < 0)
        if not doc_mask.any():
            continue
        word_mask = doc_mask[doc_idx]
        word_counts = _word_counts(
            hashes[word_mask], doc_idx[word_mask], len(texts), profile
        )
        char_check = _check_divergence(
            class_counts,
            profile.class_shares,
            thresholds.char_distance,
            thresholds.chance,
        )
        word_check = _check_divergence(
            word_counts,
            profile.word_shares,
            thresholds.word_distance,
            thresholds.chance,
        )
        profile_distances = np.stack([char_check[0], word_check[0]], axis=1)
        is_closer = doc_mask & ~(distances.sum(axis=1) <= profile_distances.sum(axis=1))
        distances[is_closer], passed[is_closer] = (
            profile_distances[is_closer],
            (char_check[1] & word_check[1])[is_closer],
        )

    word_chars = class_counts.sum(axis=1) - class_counts[:, CLASSES.index("blank")]
    n_symbols = class_counts[:, CLASSES.index("symbol")]
    n_dup_lines = list(map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist()))
    base_metrics = n_words, word_chars, n_symbols, n_dup_lines, n_repeats
    return (
        *base_metrics,
        base_failed,
        ~base_failed & passed,
        *(pa.array(d, from_pandas=True) for d in distances.T),
    )


def _check_divergence(
    counts: np.ndarray, reference: np.ndarray, threshold: float, noise_factor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance and whether it is within the size-adjusted threshold."""
    distance = jensen_shannon(_normalize_counts(counts), reference)
    # Expected divergence of n samples from the reference itself (chi-squared approximation).
    expected = (len(reference) - 1) / (
        8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return distance, distance**2 <= threshold**2 + noise_factor * expected


def _class_counts(texts: pa.Array) -> np.ndarray:
    code_points, doc_idx = flatten_code_points(texts)
    chars = characters_up_to(code_points)
    masks = [
        np.isin(chars, list(class_chars))
        for class_chars in (BLANKS, SYMBOLS, PUNCTUATION)
    ]
    masks += [
        np.strings.isdigit(chars),
        np.strings.isupper(chars),
        np.strings.isalpha(chars),
    ]
    class_lookup = np.select(masks, range(len(masks)), len(masks)).astype(np.uint8)
    return _histograms(
        doc_idx, class_lookup.take(code_points), len(texts), len(CLASSES)
    )


def _word_counts(
    hashes: np.ndarray, doc_idx: np.ndarray, n_docs: int, profile: LanguageProfile
) -> np.ndarray:
    common_hashes = split_words(pa.array(profile.words, pa.string())).hashes()
    bins = (
        pc.index_in(hashes, pa.array(common_hashes))
        .fill_null(len(common_hashes))
        .to_numpy()
    )
    return _histograms(doc_idx, bins, n_docs, len(common_hashes) + 1)


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, counts = windows(words, _REPEAT_WINDOW)
    keys = rolling_hashes(words.hashes(), starts, _REPEAT_WINDOW) + segment_ids(
        counts
    ).view(np.uint64)
    ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.flatnonzero(
        window_coverage_mask(repeat_starts, _REPEAT_WINDOW, len(words.starts))
    )
    return np.diff(np.searchsorted(covered, words.bounds))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _class_shares_permille(texts: pa.Array) -> list[list[int]]:
    return np.rint(1000 * _normalize_counts(_class_counts(texts))).astype(int).tolist()


def _histograms(
    doc_idx: np.ndarray, bins: np.ndarray, n_docs: int, n_bins: int
) -> np.ndarray:
    return np.bincount(doc_idx * n_bins + bins, minlength=n_docs * n_bins).reshape(
        n_docs, n_bins
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
