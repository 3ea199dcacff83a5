"""Test passage deduplication against a brute-force comparison of all sliding windows."""

import random

import pytest

from reelkin.llm import corpus, suffix_dedup
from reelkin.llm.suffix_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import get_physical_plan, rows, sample_dir


@pytest.mark.parametrize(
    ("width", "sorted_per_seed"), [(2, 1000), (9, 1000), (10, 6), (9, 0)]
)
def test_finds_all_duplicate_passages_among_near_matches(
    spark, configure, monkeypatch, width, sorted_per_seed
):
    monkeypatch.setattr(suffix_dedup, "MAX_SORTED_PER_SEED", sorted_per_seed)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", sorted_per_seed)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(width)
    texts = [" ".join(rng.choices("aaébc", k=rng.randrange(60))) for _ in range(150)]
    docs = list(enumerate([*texts, *texts[:20], *EDGE_CASE_TEXTS, "loop " * 40], -30))
    result_df = remove_repeated_passages(make_documents_df(spark, docs), width)
    assert rows(result_df) == brute_force.without_repeats(docs, width)


def test_keeps_only_first_occurrence_of_frequent_passage(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_SORTED_PER_SEED", 20)
    common_passage = generate_text(-1, 50)
    short_passage = generate_text(-2, 49)
    passages = [common_passage, short_passage, ""]
    docs = [
        (n, f"{generate_text(n, 30)} in{n}\n{passages[n % 3]} out{n} é")
        for n in range(90)
    ]
    docs.append((2**40, f"{generate_text(-3, 150_000)} {common_passage}"))
    actual = rows(
        remove_repeated_passages(
            add_conflicting_columns(make_documents_df(spark, docs))
        )
    )
    assert actual == brute_force.without_repeats(docs, 50)
    assert [doc_id for doc_id, text, *_ in actual if common_passage in text] == [0]


def test_treats_duplicate_rows_as_one_document_and_drops_null_ids(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    docs = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (2, f"{text_b} more"),
        (3, text_a),
        (3, text_a),
    ]
    actual = rows(
        remove_repeated_passages(make_documents_df(spark, docs)),
        "doc_id",
        "removed_words",
    )
    assert actual == [(1, 0), (1, 0), (2, 0), (2, 60), (3, 60), (3, 60)]


def test_text_column_is_shuffled_once(spark, nothing_is_small):
    docs_df = corpus.read_corpus_table(spark, sample_dir("sf0.001"), "documents")
    result_df = remove_repeated_passages(docs_df)
    result_df.collect()
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("text:string")
        == 1
    )


def test_rejects_passage_length_of_one_word(spark):
    with pytest.raises(ValueError, match="two words"):
        remove_repeated_passages(make_documents_df(spark, []), 1)
