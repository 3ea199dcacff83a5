"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier on hashed
character n-grams (Dietterich and Bakiri 1995). Loss-weighted decoding selects the codeword with the
lowest loss, weighting each bit by its classifier's accuracy for that language
(Escalera et al. 2008).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelkin.llm.arrays import characters_up_to, flatten_code_points, make_text_udf
from reelkin.llm.corpus import sanitized_text, with_struct_fields
from reelkin.llm.training import (
    SampleLimits,
    draw_sample,
    minibatches,
    map_text_chunks,
    sigmoid,
)

UNDETERMINED = "und"
MIN_LEAD = 0.1

_LONGEST_GRAM = 4
_BUCKET_BITS = 16
_MULTIPLIER = 0x9E3779B1
_EXHAUSTIVE_CODE_LANGUAGES = 6
_SNIPPET_CHARS = 20
_EPOCHS, _MIN_STEPS, _LEARNING_RATE = 3, 3000, 6.0

# Sparse feature vector for one text: n-gram bucket indices and their L2-normalized values.
_Grams = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier.

    ``codewords`` and ``trust`` (the decoding weights) have one row per language, and ``weights``
    has one row per n-gram bucket.
    """

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of per-bit margins to language probabilities."""
        loss = sum(
            np.logaddexp(0, -bit * margins) @ (self.trust * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        # Codewords differ in about half their bits, so twice the loss gap is one bit's log-odds.
        return np.exp(-2 * loss - np.logaddexp.reduce(-2 * loss, axis=1, keepdims=True))


def fit_language_model(
    docs: DataFrame, limits: SampleLimits = SampleLimits(4000)
) -> LanguageModel:
    """Train a language classifier on a sample of the documents with a non-null ``lang``."""
    sample = draw_sample(docs, "lang", limits)
    languages, label_ids = np.unique(sample.labels, return_inverse=True)
    codewords = make_codewords(len(languages))
    # Long texts are easy to classify, so augment with an excerpt of each to cover short inputs.
    excerpts = [
        text[len(text) // 2 :][:_SNIPPET_CHARS] for text in sample.texts.to_pylist()
    ]
    features = map_text_chunks(
        pa.concat_arrays([sample.texts, pa.array(excerpts, pa.string())]),
        _extract_ngram_features,
    )
    label_ids = np.tile(label_ids, 2)

    weights = _fit_bit_classifiers(features, codewords[label_ids] > 0)
    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts,
        label_ids,
        _compute_margins(weights, features) * codewords[label_ids] > 0,
    )
    decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages.tolist(), codewords, decoding_weights, weights)


def identify_language(
    docs: DataFrame, model: LanguageModel, min_lead: float = MIN_LEAD
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, ``ambiguous`` and ``rejected`` to every row.

    Predictions use the full text and no other columns. A prediction is ambiguous if the top two
    probabilities differ by less than ``min_lead``; ties are broken by language name. A text that
    is null or has no letters is labeled ``und`` with score 0. Both cases are rejected. A model
    with no languages always predicts ``und``, but rejects only texts with no letters.

    Rows are scored independently, including duplicates, and empty input produces an empty result.
    Existing columns with the same names are replaced, and all others pass through.
    """
    return with_struct_fields(
        docs, _make_predict_udf(model, min_lead)(sanitized_text())
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_lead: float = MIN_LEAD
) -> DataFrame:
    """Drop the rows that :func:`identify_language` rejects, leaving the rest unchanged."""
    return docs.filter(
        ~_make_predict_udf(model, min_lead)(sanitized_text())["rejected"]
    )


def make_codewords(num_languages: int) -> np.ndarray:
    """Return codewords of -1 and 1, any two of which differ in at least half their bits.

    Codewords are rows of a Hadamard matrix. With few languages the code is exhaustive, with one
    bit for every possible binary split.
    """
    rows = np.arange(num_languages)
    if num_languages <= _EXHAUSTIVE_CODE_LANGUAGES:
        rows = (1 << rows) >> 1
    columns = np.arange(1, 1 << int(rows.max(initial=0)).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & columns) % 2, 1, -1)


def _make_predict_udf(model: LanguageModel, min_lead: float):
    labels = np.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> tuple:
        features = _extract_ngram_features(texts)
        has_letter = np.array([len(buckets) > 0 for buckets, _ in features])
        probs = np.pad(
            model.decode(_compute_margins(model.weights, features)), ((0, 0), (0, 2))
        )
        second_prob, top_prob = np.sort(probs)[:, -2:].T * has_letter
        ambiguous = (top_prob > 0) & (top_prob - second_prob < min_lead)
        language = labels[np.where(has_letter, probs.argmax(axis=1), -1)]
        return language, top_prob.round(9), ambiguous, ambiguous | ~has_letter

    schema = "lang_pred string, score double, ambiguous boolean, rejected boolean"
    return make_text_udf(predict, schema)


def _extract_ngram_features(texts: pa.Array) -> list[_Grams]:
    """Extract hashed character n-grams, weighted by the square root of their relative frequency.

    All non-letters map to the same symbol, and n-grams with no letters are skipped.
    """
    padded = pc.binary_join_element_wise(
        " " * _LONGEST_GRAM, texts.cast(pa.string()), " ", ""
    )
    code_points, text_ids = flatten_code_points(pc.utf8_lower(padded))
    letters = code_points * np.strings.isalpha(characters_up_to(code_points)).take(
        code_points
    )

    keys = []
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for shift in range(_LONGEST_GRAM):
        hashes = (hashes[:-1] + letters[shift:]) * _MULTIPLIER
        buckets = (hashes + shift) * _MULTIPLIER >> 32 - _BUCKET_BITS
        in_same_text = text_ids[shift:] == text_ids[: len(text_ids) - shift]
        keys.append(
            (text_ids[shift:] << _BUCKET_BITS | buckets)[in_same_text & (hashes != 0)]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)

    offsets = np.searchsorted(keys >> _BUCKET_BITS, np.arange(len(texts) + 1))
    buckets, counts = keys.astype(np.uint16), counts.astype(np.float32)
    return [
        (buckets[a:b], np.sqrt(counts[a:b] / counts[a:b].sum()))
        for a, b in pairwise(offsets)
    ]


def _compute_margins(weights: np.ndarray, features: list[_Grams]) -> np.ndarray:
    margins = [values @ weights.take(buckets, axis=0) for buckets, values in features]
    return np.array(margins, float).reshape(len(features), weights.shape[1])


def _fit_bit_classifiers(features: list[_Grams], targets: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per column of ``targets`` using stochastic gradient descent."""
    weights = np.zeros((1 << _BUCKET_BITS, targets.shape[1]), np.float32)
    num_steps = max(_EPOCHS * len(features), _MIN_STEPS)
    for step, (row,) in enumerate(
        minibatches(len(features), 1, num_steps, np.random.default_rng(0))
    ):
        buckets, values = features[row]
        active_weights = weights.take(buckets, axis=0)
        error = sigmoid(values @ active_weights) - targets[row]
        weights[buckets] = active_weights - np.outer(
            values, _LEARNING_RATE * (1 - step / num_steps) * error
        )
    return weights
