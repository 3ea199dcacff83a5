"""Test error-correcting output codes and language identification on unseen texts."""

import numpy as np
import pytest

from reelkin.llm import language_id
from tests.llm.inputs import (
    SYLLABLES,
    BLANK_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import rows


@pytest.fixture(scope="module")
def model(spark):
    labeled_docs = [
        (n, generate_text(n, 60, lang), lang) for n in range(20) for lang in SYLLABLES
    ]
    edge_case_docs = [
        (None, None, "xa"),
        (1, "", "xb"),
        (2, generate_text(0, 60, "xc"), None),
    ]
    return language_id.fit_language_model(
        add_conflicting_columns(
            make_documents_df(spark, 2 * labeled_docs + edge_case_docs)
        )
    )


@pytest.mark.parametrize("count", [2, 3, 6, 7, 40])
def test_codewords_differ_in_at_least_half_their_bits(count):
    codewords = language_id.make_codewords(count)
    assert (np.triu(codewords @ codewords.T, 1) <= 0).all() and (
        np.ptp(codewords, axis=0) == 2
    ).all()


def test_decode_corrects_bit_errors_and_ignores_zero_weight_bits():
    codewords = language_id.make_codewords(5)
    bit_weights = np.full(codewords.shape, 1 / 15)
    margins = codewords * np.where(np.arange(15) < 3, -2.0, 2.0)
    decoded = language_id.LanguageModel([], codewords, bit_weights, np.zeros(0)).decode(
        margins
    )
    assert decoded.argmax(axis=1).tolist() == [0, 1, 2, 3, 4]
    margins[:, :3] *= 100
    bit_weights[:, :3] = 0
    decoded = language_id.LanguageModel([], codewords, bit_weights, np.zeros(0)).decode(
        margins
    )
    assert decoded.argmax(axis=1).tolist() == [0, 1, 2, 3, 4]


def test_predicts_language_of_unseen_texts_regardless_of_lang_column(spark, model):
    docs = [
        (None, generate_text(-n, n, lang), "xa", lang)
        for n in (4, 30, 900)
        for lang in SYLLABLES
    ]
    docs.append(
        (1, generate_text(0, 3000, "xa") + generate_text(0, 200_000, "xb"), None, "xb")
    )
    result_df = language_id.identify_language(
        add_conflicting_columns(make_documents_df(spark, 2 * docs)), model
    )
    correct_df = result_df.filter(
        "lang_pred = source AND score BETWEEN 0.6 AND 1 AND NOT rejected"
    )
    assert correct_df.filter("`a.b` = 'extra'").count() == 2 * len(docs)


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = make_documents_df(spark, enumerate([*BLANK_TEXTS, "12 + 3 = _½ 🌙"]))
    result_df = language_id.identify_language(docs_df, model)
    predictions = set(rows(result_df, "lang_pred", "score", "ambiguous", "rejected"))
    assert predictions == {("und", 0, False, True)}


def test_text_in_unknown_language_is_ambiguous_and_filtered_out(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "今天天气很好"), (2, generate_text(-1, 20)), (3, None)]
    )
    actual = rows(language_id.identify_language(docs_df, model), "doc_id", "ambiguous")
    assert actual == [(1, True), (2, False), (3, False)]
    assert rows(language_id.filter_identified(docs_df, model), "doc_id") == [(2,)]


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0, False)), ("xa", ("xa", 1, False))]
)
def test_model_with_at_most_one_language_accepts_text_with_words(spark, lang, expected):
    docs_df = make_documents_df(spark, [(1, "some words", lang)])
    result_df = language_id.identify_language(
        docs_df, language_id.fit_language_model(docs_df)
    )
    assert rows(result_df, "lang_pred", "score", "rejected") == [expected]
