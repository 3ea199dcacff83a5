"""Tests for the quality and toxicity classifiers on synthetic labels. The insults are made up."""

import numpy as np
import pytest

from reelkin.llm import quality_classifier, toxicity
from reelkin.llm.corpus import SCHEMAS
from reelkin.llm.training import SampleLimits, draw_sample, sigmoid
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    BLANK_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import make_df, rows

INSULTS = ["grobnak", "Zilchwit", "snarv"]
CLASSIFIERS = {
    "quality": (quality_classifier.fit_quality_model, quality_classifier.score_quality),
    "toxic": (toxicity.fit_toxicity_model, toxicity.score_toxicity),
}


def example(number: int) -> tuple[str, dict[str, int]]:
    text = generate_text(number, 60 + number % 90)
    is_low_quality = number % 5 == 0
    is_toxic = number % 4 == 0
    if is_low_quality:
        text = [text.upper(), text.replace(" ", "&& "), f"{text[:30]} " * 20][
            number % 3
        ]
    if is_toxic:
        text = text.replace(" ", f" {INSULTS[number % 3]}! ", 1)
    return text, {"quality": int(not is_low_quality), "toxic": int(is_toxic)}


@pytest.fixture(scope="module", params=CLASSIFIERS)
def trained(request, spark):
    """Train a classifier and return its label name and a function that scores texts."""
    fit, score = CLASSIFIERS[request.param]
    docs = [(n, example(n)[0]) for n in range(500)] + [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (None, "no id"),
    ]
    labels = [{"doc_id": n, **example(n)[1]} for n in range(500)]
    labels += [(500, None, None), (None, 1, 1), (-1, 0, 0)]
    labels = make_df(spark, 2 * labels, SCHEMAS["labels"])
    model = fit(
        add_conflicting_columns(make_documents_df(spark, docs + docs[:9])),
        add_conflicting_columns(labels),
    )

    def score_texts(texts: list) -> np.ndarray:
        scored = score(
            add_conflicting_columns(make_documents_df(spark, enumerate(texts))), model
        )
        return np.array([value for _, value in rows(scored, "doc_id", "score")])

    return request.param, score_texts


def test_classifies_unseen_texts(trained):
    label, score_texts = trained
    texts, labels = zip(*map(example, range(1000, 1300)))
    assert (
        np.mean(
            (score_texts(texts) >= 0.5) == [doc_labels[label] for doc_labels in labels]
        )
        > 0.97
    )


def test_scores_are_bounded_and_independent_of_row_position(trained):
    first, second = trained[1](2 * EDGE_CASE_TEXTS).reshape(2, -1)
    assert (first == second).all() and ((0 <= first) & (first <= 1)).all()
    assert len(set(first[: len(BLANK_TEXTS)])) == 1


def test_end_of_long_text_affects_prediction(trained):
    label, score_texts = trained
    prefix_length, suffix = (
        (3000, generate_text(1, 150_000).upper())
        if label == "quality"
        else (150_000, INSULTS[0])
    )
    without_suffix, with_suffix = (
        score_texts(
            [
                generate_text(0, prefix_length),
                f"{generate_text(0, prefix_length)} {suffix}",
            ]
        )
        >= 0.5
    )
    assert (without_suffix, with_suffix) == (label == "quality", label == "toxic")


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
@pytest.mark.parametrize("label", CLASSIFIERS)
def test_flags_nothing_with_zero_or_one_training_label(spark, label, labels):
    (fit, score), docs = CLASSIFIERS[label], make_documents_df(
        spark, [(1, "some words")]
    )
    ((actual,),) = rows(
        score(docs, fit(docs, make_df(spark, labels, SCHEMAS["labels"]))), "score"
    )
    assert (actual >= 0.5) == (label == "quality")


def test_wide_filters_learn_word_order(spark):
    def make_text(n: int) -> str:
        return f"{generate_text(n, 6)} {['bad not', 'not bad'][n % 2]} {generate_text(-n, 6)}"

    docs = make_documents_df(spark, [(n, make_text(n)) for n in range(700)])
    labels = make_df(spark, [(n, None, n % 2) for n in range(600)], SCHEMAS["labels"])
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    assert scored.filter("doc_id >= 600 AND round(score) = doc_id % 2").count() >= 95


def test_word_vectors_do_not_depend_on_partitioning(spark):
    docs = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 40) for n in range(50))])
    )
    single_partition, multi_partition = (
        quality_classifier.fit_word_vectors(docs.repartition(n)) for n in (1, 5)
    )
    assert single_partition.any() and np.array_equal(single_partition, multi_partition)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    targets = rng.random(5000) < sigmoid(logits)
    temperature = quality_classifier.fit_temperature(3 * logits, targets, np.ones(5000))
    assert temperature == pytest.approx(3, rel=0.1)


def test_calibrates_thresholds_per_language(spark):
    class_scores = {
        "low": (0.1, 0.305),
        "high": (0.705, 0.9),
        "plain": (0.1, 0.9),
        None: (0.1, 0.3),
    }
    scored = [
        (lang, pair[n % 2]) for lang, pair in class_scores.items() for n in range(20)
    ]
    scored = [
        (n, *row) for n, row in enumerate([*scored, ("rare", 0.1), ("rare", 0.3)])
    ]
    labels = make_df(
        spark, [(n, None, n % 2) for n in range(len(scored))], SCHEMAS["labels"]
    )
    scored = make_df(
        spark, scored, "doc_id long, lang string, score double, threshold string"
    )
    thresholds = toxicity.calibrate_thresholds(scored, labels)
    assert dict(rows(thresholds)) == {"low": 0.3, "high": 0.71, "plain": 0.5}
    misclassified = toxicity.flag_toxic(scored, thresholds).filter(
        "flagged != (doc_id % 2 = 1)"
    )
    assert set(rows(misclassified, "lang", "threshold")) == {(None, 0.5), ("rare", 0.5)}


def test_sample_respects_limits_and_preserves_minority_class(spark):
    docs = [(n, f"text {n:05}", "rare" if n < 10 else "common") for n in range(2000)]
    docs = make_documents_df(spark, docs + 1000 * docs[-1:])
    sample = draw_sample(docs, "lang", SampleLimits(rows=100))
    assert 80 < len(set(sample.texts)) == len(sample.texts) <= 100
    assert (
        sample.labels == "rare"
    ).sum() == 10 and sample.weights.sum() == pytest.approx(2000)
    byte_limited = draw_sample(docs.repartition(5), "lang", SampleLimits(bytes=205))
    assert byte_limited.texts == sample.texts[:20]
