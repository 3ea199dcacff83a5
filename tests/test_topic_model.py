"""Tests that batched topic inference matches per-document inference."""

import math

import numpy as np
import pytest

from reelkin.operators import topic_model
from tests.brute_force import Matrix
from tests.support import rows

digamma = np.vectorize(
    lambda x: (math.lgamma(x * 1.0001) - math.lgamma(x * 0.9999)) / (x * 0.0002)
)


def reference_topic_assignments(
    term_counts: np.ndarray, term_topic_counts: np.ndarray
) -> np.ndarray:
    """Return one document's expected term-topic counts using standard LDA variational inference."""
    num_topics = term_topic_counts.shape[1]
    expected_log_beta = digamma(term_topic_counts) - digamma(
        term_topic_counts.sum(axis=0)
    )
    gamma = np.ones(num_topics)
    while True:
        weights = np.exp(expected_log_beta + digamma(gamma))
        assignments = (
            term_counts[:, None] * weights / weights.sum(axis=1, keepdims=True)
        )
        previous_gamma = gamma
        gamma = 1 / num_topics + assignments.sum(axis=0)
        if np.abs(gamma - previous_gamma).mean() <= 1e-3:
            return assignments


def test_training_pass_counts_every_term_in_every_document(spark):
    matrix = Matrix.random(90, terms=80)
    documents_df = matrix.vectors(spark).repartition(3)
    initial, fitted = (
        topic_model.fit_topics(documents_df, 80, 4, passes) for passes in (0, 1)
    )
    expected = sum(
        reference_topic_assignments(term_counts, initial)
        for term_counts in matrix.counts
    )
    step_size = 2**-0.51
    assert fitted == pytest.approx(
        (1 - step_size) * initial + step_size * (1 / 4 + expected), rel=2e-3
    )


def test_topic_distributions_are_independent_of_other_documents_in_batch(
    spark, monkeypatch
):
    monkeypatch.setattr(topic_model, "_STACK_TERMS", 100)
    rng = np.random.default_rng(0)
    matrix = Matrix(rng.poisson(np.linspace(0, 1.5, 60)[:, None], (60, 80)))
    term_topic_counts = rng.gamma(0.3, 20, (80, 4)) + 1 / 4
    distributions = dict(
        rows(
            topic_model.with_topic_distributions(
                matrix.vectors(spark), term_topic_counts
            )
        )
    )
    for key, term_counts in zip(matrix.ids, matrix.counts):
        gamma = 1 / 4 + reference_topic_assignments(term_counts, term_topic_counts).sum(
            axis=0
        )
        assert distributions[key] == pytest.approx(
            term_counts.any() * gamma / gamma.sum(), abs=1e-3
        )
