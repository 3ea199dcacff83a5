"""Detect and redact credentials using only built-in Spark functions.

Three regexes match known secret formats. Other long tokens are classified by the log-likelihood
ratio of two character-level Markov chains, one fitted on random strings and one on identifiers.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.corpus import sanitized_text

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_PATTERN = "[0-9a-f]{32,}"
TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

MIN_ASSIGNED_CHARS = 8
# Excludes separator lines and placeholders like XXXX: unlikely identifiers, but not random.
MIN_DISTINCT_CHARS = 8
MIN_BITS_PER_CHAR = 0.5
SAMPLE_DOCUMENTS = 2000
MARKER = "[REDACTED]"

# Words that are common in source code, regardless of the language of the surrounding text.
CODE_WORDS = """
    action add address application array base buffer build cache call change check child class
    client column command component config content context control convert create current data
    default delete display document element error event exception field file filter find format
    function group handler header http image index input instance item key label length level line
    list load manager message method model module name node number object option order output page
    parent parse path position process property public query range read remove request response
    result return schema server service session set size source start state status stream string
    system table target test text thread time type update value version view window with write
""".split()

_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_CLASS_OF = {char: class_chars for class_chars in _CLASSES for char in class_chars}
# Interpolation weight of the character-class estimate in each transition probability.
_BACKOFF = 0.3
_CODES = 128


@dataclass(frozen=True)
class SecretModel:
    """Log2 likelihood ratios (random vs. identifier) of ASCII bigrams, indexed by ``128 * a + b``."""

    bits: list[float]

    def ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token, in bits per transition."""
        lookup = F.from_json(F.lit(json.dumps(self.bits)), "array<double>")
        total = F.aggregate(
            _transitions(token), F.lit(0.0), lambda acc, i: acc + lookup[i]
        )
        return F.try_divide(total, F.length(token) - 1)


def label_samples(docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Generate synthetic training samples (``value``, ``is_secret``) from an unlabeled corpus.

    Up to ``max_documents`` texts are sampled by hash. For each text, negatives combine two of its
    words with two ``CODE_WORDS`` in common identifier styles, and positives encode its digest in
    common key formats.
    """
    text = sanitized_text()
    text_hash = F.xxhash64(sanitized_text())

    def sample_two(words: Column) -> Column:
        count = F.greatest(F.size(words), F.lit(1))
        return F.array(
            *(
                F.get(words, F.pmod(F.hash(text_hash, F.lit(n)), count))
                for n in range(2)
            )
        )

    doc_words = _let(
        F.regexp_extract_all(F.lower(text), F.lit("[a-z]{2,20}"), 0), sample_two
    )
    words = F.array_compact(F.concat(sample_two(F.lit(CODE_WORDS)), doc_words))
    sampled = docs.filter(
        text_hash / 2.0**64 + 0.5 <= 2 * max_documents / max(docs.count(), 1)
    )
    sampled = sampled.select(
        text_hash.alias("draw"), words.alias("words"), F.sha2(text, 512).alias("hex")
    )
    sampled = sampled.distinct().orderBy("draw").limit(max_documents)

    pascal = F.array_join(F.transform("words", lambda word: F.initcap(word)), "")
    snake = F.array_join("words", "_")
    suffix = F.pmod("draw", F.lit(3000)).cast("string")
    negatives = [
        *(F.array_join("words", separator) for separator in ("", "_", "-", "/")),
        *(
            pascal,
            F.upper(snake),
            F.concat(pascal, suffix),
            F.concat_ws("_", snake, suffix),
        ),
    ]
    base64 = F.base64(F.unhex(F.left("hex", F.lit(96))))
    alphanumeric = F.translate(base64, "+/", "")
    positives = [
        *(
            base64,
            F.translate(base64, "+/", "-_"),
            F.upper(alphanumeric),
            F.lower(alphanumeric),
        ),
        F.right("hex", F.lit(32)),
    ]
    samples = [
        F.struct(value.alias("value"), F.lit(is_secret).alias("is_secret"))
        for values, is_secret in ((negatives, False), (positives, True))
        for value in values
    ]
    return sampled.select(F.inline(F.array(*samples)))


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov chains on all (``value``, ``is_secret``) rows, ignoring rows with nulls.

    If either class has no samples, the ratio cannot be estimated and the model flags no tokens.
    """
    runs = F.regexp_extract_all("value", F.lit("[A-Za-z0-9+/_-]+"), 0)
    runs = samples.dropna(subset="is_secret").select(
        "is_secret", F.explode(runs).alias("run")
    )
    transitions = runs.select(
        "is_secret", F.explode(_transitions(F.col("run"))).alias("transition")
    )
    counts = {False: Counter(), True: Counter()}
    # Safe to collect: at most one row per label and character pair.
    for is_secret, transition, count in (
        transitions.groupBy("is_secret", "transition").count().collect()
    ):
        counts[is_secret][tuple(map(chr, divmod(transition, _CODES)))] = count

    log_ratios = [0.0] * _CODES**2
    if all(counts.values()):
        p_random = _fit_markov_chain(counts[True])
        p_identifier = _fit_markov_chain(counts[False])
        for a, b in p_random:
            log_ratios[ord(a) * _CODES + ord(b)] = round(
                math.log2(p_random[a, b] / p_identifier[a, b]), 3
            )
    return SecretModel(log_ratios)


def find_secrets(
    docs: DataFrame, model: SecretModel, min_bits: float = MIN_BITS_PER_CHAR
) -> DataFrame:
    """Add a ``secrets`` column with the ``start``, ``end`` and ``kind`` of each detected secret.

    Offsets are in code points, end exclusive, and an assignment's span includes its key. Spans of
    the same kind never overlap, but spans of different kinds may. They are sorted by start, then by
    ``KINDS`` order. Null or empty text has no spans, and long text is scanned without truncation.

    Rows are scanned independently, including duplicates, and empty input produces empty output. An
    existing ``secrets`` column is overwritten, and all other columns are preserved.
    """
    secrets = _let(
        sanitized_text(), lambda text: _detect_secret_spans(text, model, min_bits)
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_bits: float = MIN_BITS_PER_CHAR,
    marker: str = MARKER,
) -> DataFrame:
    """Replace :func:`find_secrets` spans in ``text`` with ``marker``, merging overlapping spans.

    All rows and other columns are preserved. Null text and text without secrets are unchanged.
    """

    def redact(text: Column, spans: Column) -> Column:
        def rebuild_text(running_max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                prev_end = F.zeroifnull(F.get(running_max_ends, i - 1))
                gap_text = F.substr(text, prev_end + 1, span["start"] - prev_end)
                return F.when(
                    span["start"] >= prev_end, F.concat(gap_text, F.lit(marker))
                )

            trailing_text = F.substr(text, F.array_max(running_max_ends) + 1)
            return F.concat_ws("", F.transform(spans, build_segment), trailing_text)

        return F.when(
            F.size(spans) > 0,
            _let(_prefix_scan(spans["end"], F.greatest), rebuild_text),
        )

    def detect_and_redact(text: Column) -> Column:
        return _let(
            _detect_secret_spans(text, model, min_bits),
            lambda spans: redact(text, spans),
        )

    return docs.withColumn(
        "text", F.coalesce(_let(sanitized_text(), detect_and_redact), "text")
    )


def _detect_secret_spans(text: Column, model: SecretModel, min_bits: float) -> Column:
    def has_long_value(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def is_random(token: Column) -> Column:
        has_enough_distinct = (
            F.size(F.array_distinct(F.split(token, ""))) >= MIN_DISTINCT_CHARS
        )
        return has_enough_distinct & (model.ratio(token) >= min_bits)

    def accept_all(_: Column) -> Column:
        return F.lit(True)

    rules = (
        (ASSIGNMENT_PATTERN, has_long_value),
        (ACCESS_KEY_PATTERN, accept_all),
        (HEX_PATTERN, accept_all),
        (TOKEN_PATTERN, is_random),
    )
    spans_by_kind = F.array(
        *(_find_match_spans(text, rank, *rule) for rank, rule in enumerate(rules))
    )
    return F.transform(
        F.sort_array(F.flatten(F.array_compact(spans_by_kind))),
        lambda span: span.withField(
            "kind", F.lit(list(KINDS))[span["rank"]]
        ).dropFields("rank"),
    )


def _find_match_spans(
    text: Column, rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return spans of matches passing ``predicate`` (null if none) by summing match and gap lengths."""

    def to_span(match: Column, end: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        return F.when(
            predicate(match),
            F.struct(start, F.lit(rank).alias("rank"), end.alias("end")),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, _prefix_scan(lengths, lambda a, b: a + b), to_span)
        return F.when(F.exists(matches, predicate), F.array_compact(spans))

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _transitions(token: Column) -> Column:
    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.size(codes) - 1)
        return F.transform(
            next_codes, lambda code, prev_idx: codes[prev_idx] * _CODES + code
        )

    return _let(
        F.transform(F.split(token, ""), lambda char: F.ascii(char)), encode_bigrams
    )


def _fit_markov_chain(counts: Counter) -> dict[tuple[str, str], float]:
    """Convert character bigram counts to smoothed transition probabilities."""
    source_totals = Counter()
    class_counts = Counter(product(_CLASSES, repeat=2))
    for (a, b), count in counts.items():
        source_totals[a] += count
        class_counts[_CLASS_OF[a], _CLASS_OF[b]] += count
    transition_probs = {}
    for (a, source), (b, target) in product(_CLASS_OF.items(), repeat=2):
        class_prob = class_counts[source, target] / sum(
            class_counts[source, other] for other in _CLASSES
        )
        class_prob /= len(target)
        char_prob = (counts[a, b] + class_prob) / (source_totals[a] + 1)
        transition_probs[a, b] = (1 - _BACKOFF) * char_prob + _BACKOFF * class_prob
    return transition_probs


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_step
        )

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how many times ``body`` references it."""
    return F.transform(F.array(value), body)[0]
