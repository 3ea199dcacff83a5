"""Latent Dirichlet allocation by variational Bayes (Hoffman, Blei and Bach 2010).

Each iteration is one pass over all documents. Tasks infer topic distributions in batches and emit
expected counts per feature, which Spark aggregates. Only the topic matrix, whose size is bounded by
the feature count, is collected to the driver. Priors, step sizes and tolerance match MLlib's
online LDA.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.sparse import SparseRows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its expected counts is at most this.
TOLERANCE = 1e-3

_INIT_GAMMA_SHAPE = 100.0
# Inference runs on batches of about this many terms, which use a few megabytes each.
_STACK_TERMS = 1 << 16


def fit_topics(
    documents: DataFrame, features: int, topics: int, iterations: int, seed: int = 1
) -> np.ndarray:
    """Fit LDA on the ``vector`` column and return the expected counts by feature and topic."""
    rng = np.random.default_rng(seed)
    counts = rng.gamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, (features, topics))
    for iteration in range(1, iterations + 1):
        step = (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
        counts = (1 - step) * counts + step * (
            1 / topics + _expected_counts(documents, counts)
        )
    return counts


def with_topic_distributions(documents: DataFrame, counts: np.ndarray) -> DataFrame:
    """Replace ``vector`` with its topic distribution, ``mix``. Zero vectors get all zeros."""
    word_probs_bc = documents.sparkSession.sparkContext.broadcast(
        _exp_dirichlet_expectation(counts)
    )

    @F.arrow_udf("array<double>")
    def infer_distributions(vectors: pa.Array) -> pa.Array:
        rows = SparseRows(vectors)
        topics = word_probs_bc.value.shape[1]
        distributions = np.zeros((rows.count, topics))
        for row_indices, terms, weights in _padded_batches(rows):
            topic_counts = _infer_topic_counts(word_probs_bc.value[terms], weights)
            distributions[row_indices] = topic_counts / topic_counts.sum(
                axis=1, keepdims=True
            )
        return pa.ListArray.from_arrays(
            np.arange(rows.count + 1) * topics, distributions.ravel()
        )

    return documents.withColumn("mix", infer_distributions("vector")).drop("vector")


def _expected_counts(documents: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Run the E-step: allocate each word's weight across topics and sum over all documents."""
    word_probs_bc = documents.sparkSession.sparkContext.broadcast(
        _exp_dirichlet_expectation(counts)
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_probs = word_probs_bc.value
        features, topics = word_probs.shape
        totals = np.zeros((topics, features))
        for batch in batches:
            for _, terms, weights in _padded_batches(SparseRows(batch["vector"])):
                batch_probs = word_probs[terms]
                topic_weights = _exp_digamma(
                    _infer_topic_counts(batch_probs, weights)
                ).clip(1e-15)
                normalized = _normalize_word_weights(
                    batch_probs, weights, topic_weights
                )
                for total, doc_weights in zip(totals, topic_weights.T):
                    np.add.at(
                        total,
                        terms.ravel(),
                        (normalized * doc_weights[:, None]).ravel(),
                    )
        packed = [row.tobytes() for row in totals * word_probs.T]
        yield pa.record_batch({"topic": np.arange(topics), "counts": packed})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for topic, packed in zip(batch["topic"].to_pylist(), batch["counts"]):
                totals[topic] = totals.get(topic, 0) + np.frombuffer(packed.as_py())
        for topic, total in totals.items():
            yield pa.record_batch({"topic": [topic], "counts": [total.tobytes()]})

    schema = "topic long, counts binary"
    partials = documents.select("vector").mapInArrow(compute_partial_counts, schema)
    expected = np.zeros_like(counts)
    for topic, packed in (
        partials.repartition("topic").mapInArrow(merge_counts, schema).collect()
    ):
        expected[:, topic] = np.frombuffer(packed)
    word_probs_bc.destroy()
    return expected


def _padded_batches(
    rows: SparseRows,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch non-zero rows by similar length, yielding row indices, terms and padded weights."""
    sizes = np.diff(rows.offsets)
    order = np.argsort(sizes, kind="stable")
    order = order[rows.squared_norms[order] > 0]
    batch_ids = np.cumsum(sizes[order]) // _STACK_TERMS + np.log2(
        sizes[order].clip(32)
    ).astype(int)
    for first, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(order)]
    ):
        row_indices = order[first:end]
        positions = np.arange(sizes[row_indices[-1]])
        is_valid = positions < sizes[row_indices, None]
        entries = rows.offsets[row_indices, None] + positions * is_valid
        yield row_indices, rows.terms[entries], rows.weights[entries] * is_valid


def _infer_topic_counts(word_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Infer each document's expected topic counts from (document, term, topic) ``word_probs``."""
    doc_count, _, topics = word_probs.shape
    # Only a word's ratios across topics matter. Scaling the maximum to 1 makes them fit in float32.
    word_probs = (
        (word_probs / word_probs.max(axis=2, keepdims=True))
        .clip(1e-15)
        .astype(np.float32)
    )
    weights = weights.astype(np.float32)
    rounding_error = weights.sum(axis=1) * np.finfo(np.float32).eps * 16
    tolerances = np.maximum(TOLERANCE * topics, rounding_error)
    topic_counts = np.empty((doc_count, topics))
    doc_indices = np.arange(doc_count)
    current, active = np.ones((doc_count, topics), np.float32), np.ones(doc_count, bool)
    while len(doc_indices):
        topic_weights = _exp_digamma(current).clip(1e-15)
        assigned = (
            topic_weights
            * (
                _normalize_word_weights(word_probs, weights, topic_weights)[:, None]
                @ word_probs
            )[:, 0]
        )
        previous, current = current, assigned + 1 / topics
        converged = active & ~(np.abs(current - previous).sum(axis=1) > tolerances)
        topic_counts[doc_indices[converged]] = current[converged]
        active &= ~converged
        if active.sum() < 0.7 * len(active):
            state = doc_indices, word_probs, weights, tolerances, current, active
            doc_indices, word_probs, weights, tolerances, current, active = [
                array[active] for array in state
            ]
    return topic_counts


def _normalize_word_weights(
    word_probs: np.ndarray, weights: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Divide each word's weight by its unnormalized likelihood under its document's topics."""
    return weights / (word_probs @ topic_weights[:, :, None])[:, :, 0]


def _exp_dirichlet_expectation(counts: np.ndarray) -> np.ndarray:
    return (_exp_digamma(counts) / _exp_digamma(counts.sum(axis=0))).clip(1e-100)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to five digits using a series at ``x + 3`` and recurrence."""
    y = x + 2.5
    z = 1 / (y * y)
    series = y * (1 + z * (1 / 24 - z * (37 / 5760 - z * (10313 / 2903040))))
    return series * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))
