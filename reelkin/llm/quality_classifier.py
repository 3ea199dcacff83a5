"""Document quality classifier based on random-indexing word vectors (Sahlgren 2005).

Each word maps to two symbols: a spelling hash and a word shape, which generalizes to rare words.
Each symbol has a sparse random index vector, and its word vector is the sum of the index vectors in
its context windows across the corpus. A document's mean-pooled vectors feed a two-layer network,
whose logit is calibrated by temperature scaling on a holdout set (Guo et al. 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import chunk_batches, segment_ids, make_text_udf
from reelkin.llm.corpus import sanitized_text, with_struct_fields
from reelkin.llm.training import (
    Adam,
    SampleLimits,
    draw_sample,
    minibatches,
    map_text_chunks,
    sigmoid,
)
from reelkin.llm.words import mix_hash, split_words

DIMENSIONS = 64
HIDDEN_UNITS = 32

# A word shape encodes the classes of the first and last byte, a length bucket and a repeat flag.
_BYTE_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "'\"()-")
_KIND_COUNT = len(_BYTE_KINDS) + 2
_LENGTH_STEPS = (2, 5, 16)
_SPELLINGS = 1 << 13
_SHAPES = _KIND_COUNT**2 * (len(_LENGTH_STEPS) + 1) * 2
_SYMBOLS = _SPELLINGS + _SHAPES
_CONTEXT, _NONZEROS = (-1, 0, 1), 2
_STEPS = 1500
_BATCH = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1
_HOLDOUT_MODULUS = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class QualityModel:
    """A unit vector per symbol, and the weights and biases of the network's two ``layers``."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the uncalibrated logit of each row."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(features @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit word vectors by summing contexts over the corpus. Each task's output size is bounded."""
    partial_sums = docs.select(sanitized_text()).mapInArrow(
        _sum_contexts, "symbol long, sums array<long>"
    )
    vector_sum = F.array(*(F.sum(F.col("sums")[i]) for i in range(DIMENSIONS)))
    totals = partial_sums.groupBy("symbol").agg(vector_sum.alias("sums")).toArrow()
    vectors = np.zeros((_SYMBOLS, DIMENSIONS))
    flat_sums = totals["sums"].combine_chunks().flatten().to_numpy()
    vectors[totals["symbol"].to_numpy()] = flat_sums.reshape(-1, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the network on a sample of labeled documents.

    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1. Null labels and IDs are ignored, and a
    text with both labels counts toward both classes. If there are no labels, every score is 0.5.
    """
    vectors = fit_word_vectors(docs)
    sample = draw_sample(docs, "quality", limits, labels)
    features = map_text_chunks(
        sample.texts, lambda texts: _mean_pool_features(vectors, texts)
    )
    features = np.reshape(features, (len(sample.texts), 2 * DIMENSIONS + 1))
    targets = (sample.labels > 0).astype(float)
    is_holdout = np.arange(len(targets)) % _HOLDOUT_MODULUS == _HOLDOUT_MODULUS - 1

    rng = np.random.default_rng(0)
    hidden_weights = rng.normal(0, 0.5, (features.shape[1], HIDDEN_UNITS))
    model = QualityModel(
        vectors, [hidden_weights, *map(np.zeros, (HIDDEN_UNITS, HIDDEN_UNITS, 1))]
    )
    _train(
        model,
        *(values[~is_holdout] for values in (features, targets, sample.weights)),
        rng
    )
    logits = model.forward(features[is_holdout])[1]
    temperature = fit_temperature(
        logits, targets[is_holdout], sample.weights[is_holdout]
    )
    return replace(model, temperature=temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column: the probability that quality is 1, based only on the row's full text.

    Null, empty and whitespace-only texts are scored as an all-zero feature vector. Rows are scored
    independently, including duplicates, and empty input produces empty output. An existing
    ``score`` column is overwritten, and all other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        logits = model.forward(np.array(_mean_pool_features(model.vectors, texts)))[1]
        return [sigmoid(logits / model.temperature).round(9)]

    return with_struct_fields(
        docs, make_text_udf(score_batch, "score double")(sanitized_text())
    )


def fit_temperature(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature that minimizes log loss, or 1 if the input is empty."""
    if not len(logits):
        return 1.0
    # Label smoothing stops a small, perfectly classified holdout from pushing scores to 0 or 1.
    targets = (targets * len(targets) + 1) / (len(targets) + 2)
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[((np.logaddexp(0, scaled) - targets * scaled) @ weights).argmin()]
    )


def _extract_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (2, n_words) array of spelling and shape IDs, and each word's document index."""
    words = split_words(texts)
    hashes = words.hashes()
    doc_idx = segment_ids(words.counts())
    byte_class = np.array(
        [0 if byte > 127 or chr(byte).islower() else 1 for byte in range(256)]
    )
    for class_id, class_chars in enumerate(_BYTE_KINDS, 2):
        byte_class[list(class_chars.encode())] = class_id

    # A word is a repeat if the bigram it ends occurred earlier in the same document.
    prev_hashes = np.roll(hashes, 1) * (np.diff(doc_idx, prepend=-1) == 0)
    bigrams = pa.array(mix_hash(prev_hashes + doc_idx.view(np.uint64)) + hashes)
    bigrams = bigrams.dictionary_encode().indices.to_numpy()
    is_repeat = np.diff(np.maximum.accumulate(bigrams), prepend=-1) == 0

    boundary_classes = (
        byte_class[words.data[words.starts]] * _KIND_COUNT
        + byte_class[words.data[words.ends - 1]]
    )
    length_bucket = np.digitize(words.ends - words.starts, _LENGTH_STEPS)
    shapes = (
        boundary_classes * (len(_LENGTH_STEPS) + 1) + length_bucket
    ) * 2 + is_repeat
    return (
        np.stack([(hashes % _SPELLINGS).view(np.int64), _SPELLINGS + shapes]),
        doc_idx,
    )


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Each symbol has a separate index vector for each position in the context window.
    shape = len(_CONTEXT), _NONZEROS, _SYMBOLS
    hashes = (
        mix_hash(np.arange(1, np.prod(shape) + 1, dtype=np.uint64))
        .view(np.int64)
        .reshape(shape)
    )
    dims, signs = hashes % DIMENSIONS, np.sign(hashes)

    sums = np.zeros(_SYMBOLS * DIMENSIONS, np.int64)
    for chunk in chunk_batches(batches):
        symbols, doc_idx = _extract_symbols(chunk["text"])
        padded = np.pad(doc_idx, 1, constant_values=-1)
        for context_idx, offset in enumerate(_CONTEXT):
            word_idx = np.flatnonzero(padded[1 + offset :][: len(doc_idx)] == doc_idx)
            row_starts = symbols[:, word_idx] * DIMENSIONS
            neighbors = symbols[:, word_idx + offset]
            for symbol_dims, symbol_signs in zip(dims[context_idx], signs[context_idx]):
                for neighbor in neighbors:
                    column = symbol_dims.take(neighbor)
                    value = symbol_signs.take(neighbor)
                    for row_start in row_starts:
                        np.add.at(sums, row_start + column, value)
    sums = sums.reshape(_SYMBOLS, DIMENSIONS)
    seen = np.flatnonzero(sums.any(axis=1))
    sum_lists = pa.ListArray.from_arrays(
        np.arange(len(seen) + 1) * DIMENSIONS, sums[seen].ravel()
    )
    yield pa.record_batch({"symbol": seen, "sums": sum_lists})


def _mean_pool_features(vectors: np.ndarray, texts: pa.Array) -> list[np.ndarray]:
    """Return features per text: mean spelling vector, mean shape vector and log word count."""
    symbols, doc_idx = _extract_symbols(texts)
    doc_lengths = np.bincount(doc_idx, minlength=len(texts))
    means = []
    for symbol_ids in symbols:
        keys, counts = np.unique(doc_idx * _SYMBOLS + symbol_ids, return_counts=True)
        key_docs, key_symbols = np.divmod(keys, _SYMBOLS)
        freqs = counts / doc_lengths[key_docs]
        bounds = pairwise(np.searchsorted(key_docs, np.arange(len(texts) + 1)))
        means.append(
            [freqs[a:b] @ vectors.take(key_symbols[a:b], axis=0) for a, b in bounds]
        )
    return list(np.column_stack([*means, np.log1p(doc_lengths) / 10]))


def _train(
    model: QualityModel,
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    rng: np.random.Generator,
) -> None:
    optimizer = Adam(model.layers, _LEARNING_RATE, _WEIGHT_DECAY)
    for rows in minibatches(len(targets), _BATCH, _STEPS, rng):
        hidden, logits = model.forward(features[rows])
        d_logits = (
            (sigmoid(logits) - targets[rows]) * weights[rows] / weights[rows].sum()
        )
        d_hidden = np.outer(d_logits, model.layers[2]) * (hidden > 0)
        optimizer.step(
            [
                features[rows].T @ d_hidden,
                d_hidden.sum(axis=0),
                d_logits @ hidden,
                d_logits.sum(),
            ]
        )
