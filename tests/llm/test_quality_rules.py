"""Test text metrics against brute-force counts, and filtering of synthetic low-quality texts."""

import numpy as np
import pytest

from reelkin.llm.quality_rules import (
    apply_quality_rules,
    fit_language_profiles,
    jensen_shannon,
)
from tests.llm import brute_force
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CORPUS = [
    (n, generate_text(n, 200, lang), lang) for n in range(40) for lang in ("xa", "xb")
]
LOW_QUALITY_TEXTS = [
    generate_text(-1, 200).upper(),
    generate_text(-2, 200).replace(" ", " | "),
    generate_text(-3, 200).replace(" ", "### "),
    " ".join(word for word in generate_text(-4, 400).split() if len(word) > 5),
    " ".join(map(str, range(200))),
    generate_text(-5, 200, "xb"),
]


@pytest.fixture(scope="module")
def references(spark):
    """Fit language profiles on a corpus dominated by duplicates of one low-quality text."""
    edge_case_docs = [(None, text, "xa") for text in EDGE_CASE_TEXTS] + [
        (0, generate_text(0, 99), None)
    ]
    docs = (
        CORPUS
        + edge_case_docs
        + 200 * [(0, LOW_QUALITY_TEXTS[2], "xa")]
        + [(0, generate_text(0, 99, "xc"), "xc")]
    )
    return fit_language_profiles(
        add_conflicting_columns(make_documents_df(spark, docs))
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distributions = np.array([[1, 0], [0.5, 0.5], [0, 1]])
    half_overlap_distance = (1.5 - 0.75 * np.log2(3)) ** 0.5
    assert jensen_shannon(distributions, distributions[0]) == pytest.approx(
        [0, half_overlap_distance, 1]
    )


def test_metrics_match_brute_force_including_boundary_cases(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS, "a " * 60, generate_text(0, 200_000)]
    texts += [" ".join(unique_words), " ".join(unique_words[1:])]
    texts += [
        " ".join(unique_words[:45] + unique_words[:15]),
        " ".join(unique_words[:44] + unique_words[:15]),
    ]
    result_df = apply_quality_rules(
        add_conflicting_columns(make_documents_df(spark, enumerate(texts))), {}
    )
    expected = [
        (n, *brute_force.compute_text_metrics(text)) for n, text in enumerate(texts)
    ]
    assert rows(result_df, "doc_id", *METRIC_COLUMNS) == expected
    assert result_df.filter("kept = base_failed OR char_distance IS NOT NULL").isEmpty()


def test_rejects_low_quality_texts_and_keeps_prose_of_varying_length(spark, references):
    assert list(references) == ["xa", "xb"]
    docs = [(0, text, "xa") for text in LOW_QUALITY_TEXTS]
    docs += [(1, generate_text(-n, n), "xa") for n in (*range(50, 90), 500, 5000)]
    result_df = apply_quality_rules(make_documents_df(spark, 2 * docs), references)
    actual = set(rows(result_df, "doc_id", "base_failed", "kept"))
    assert actual == {(0, False, False), (1, False, True)}


def test_unknown_language_falls_back_to_nearest_profile(spark, references):
    docs = [
        (n, text, lang)
        for n, text in enumerate(LOW_QUALITY_TEXTS[-2:])
        for lang in (None, "unheard")
    ]
    result_df = apply_quality_rules(make_documents_df(spark, docs), references)
    assert rows(result_df, "doc_id", "kept") == [
        (0, False),
        (0, False),
        (1, True),
        (1, True),
    ]
