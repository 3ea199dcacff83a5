"""Test benchmark decontamination against a brute-force edit distance implementation."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelkin.llm import corpus, decontamination
from reelkin.llm.corpus import SCHEMAS
from reelkin.llm.decontamination import best_match, drop_leaks, find_leaks
from reelkin.operators import joins
from tests.llm.brute_force import min_substring_edit_distance
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    BLANK_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import make_df, get_physical_plan, rows

SYMBOLS = st.integers(0, 2)


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS, max_size=100))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    distance, end = best_match(pattern, text)
    assert (
        distance
        == min_substring_edit_distance(pattern, text)
        == min_substring_edit_distance(pattern, text[:end])
    )


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(0, 10_000), (20, 200), (40, 10_000)]
)
def test_finds_all_matches_within_edit_distance_threshold(
    spark, monkeypatch, percent, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(percent)
    items, texts = (
        [
            " ".join(rng.choices("aéb", k=rng.randint(1, max_words)))
            for _ in range(count)
        ]
        for count, max_words in ((20, 18), (60, 50))
    )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (distance := min_substring_edit_distance(item, text.split()))
        <= percent * len(item) // 100
    ]
    benchmark_df = make_df(spark, enumerate(items), SCHEMAS["benchmark"])
    actual = rows(
        find_leaks(make_documents_df(spark, enumerate(texts)), benchmark_df, percent)
    )
    assert [row[:3] for row in actual] == expected
    for doc_id, item_id, distance, start, end in actual:
        assert (
            min_substring_edit_distance(
                items[item_id].split(), texts[doc_id][start:end].split()
            )
            == distance
        )


def test_detects_reformatted_and_edited_items_and_keeps_clean_rows(spark):
    item = generate_text(-1, 40, "xb")
    long_text = generate_text(0, 200_000)
    contaminated_docs = [
        (None, item),
        (1, f"🌙 {item.upper().replace(' ', '!!\n')}"),
        (1, item),
    ]
    contaminated_docs += 2 * [(2, f"{long_text} {apply_random_edits(item, 0, 8)}")]
    clean_docs = [
        (1, "same id, other text"),
        (3, item[: len(item) // 2]),
        *enumerate(EDGE_CASE_TEXTS, 4),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, contaminated_docs + clean_docs)
    )
    benchmark_df = make_df(
        spark,
        [(None, item), (None, item), *enumerate(BLANK_TEXTS)],
        SCHEMAS["benchmark"],
    )
    actual = rows(
        find_leaks(docs_df, add_conflicting_columns(benchmark_df)), "doc_id", "item_id"
    )
    assert actual == [(doc_id, None) for doc_id, _ in contaminated_docs]
    clean_df = drop_leaks(docs_df, benchmark_df)
    assert (
        clean_df.columns == docs_df.columns
        and rows(clean_df, "doc_id", "text") == clean_docs
    )


def test_phrase_shared_by_all_items_causes_no_false_positives(spark):
    phrase = "Which of the following statements is true?"
    items = [(n, f"{phrase} {generate_text(n, 33)}") for n in range(3000)]
    docs = [
        (n, f"{generate_text(-n, 20)} {phrase} {generate_text(-n, 40, 'xb')}")
        for n in range(1, 200)
    ]
    docs.append((0, f"{phrase} {apply_random_edits(items[7][1], 0, 3)}"))
    leaks_df = find_leaks(
        make_documents_df(spark, docs), make_df(spark, items, SCHEMAS["benchmark"])
    )
    assert rows(leaks_df, "doc_id", "item_id") == [(0, 7)]


@pytest.mark.parametrize("broadcast_rows", [corpus.MAX_BROADCAST_ROWS, 0])
def test_drops_leaks_from_all_blocks_with_and_without_broadcast(
    spark, monkeypatch, nothing_is_small, broadcast_rows
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 700)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "HOT_ROWS", 4)
    items = [(n, generate_text(n, 30)) for n in range(10)]
    clean_docs = [(None, None), *30 * [(1, "a clean row, repeated")]]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*clean_docs, *30 * items])
    )
    docs_df = docs_df.withColumn("metadata", F.create_map(F.lit("key"), F.lit("value")))
    clean_df = drop_leaks(docs_df, make_df(spark, items, SCHEMAS["benchmark"]))
    assert "Join" in get_physical_plan(clean_df)
    assert (
        clean_df.columns == docs_df.columns
        and rows(clean_df, "doc_id", "text") == clean_docs
    )


def test_empty_benchmark_returns_no_matches(spark):
    empty_benchmark_df = make_df(spark, [], SCHEMAS["benchmark"])
    assert find_leaks(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), empty_benchmark_df
    ).isEmpty()


def test_drops_single_block_leaks_without_join_or_shuffle(spark):
    item = generate_text(-1, 20)
    texts = [
        generate_text(0, 50),
        f"{generate_text(1, 50)} {apply_random_edits(item, 0, 2)}",
        None,
        item,
    ]
    docs_df = make_df(spark, enumerate(texts), "doc_id long, text string")
    clean_df = drop_leaks(docs_df, make_df(spark, [(1, item)], SCHEMAS["benchmark"]))
    assert not any(node in get_physical_plan(clean_df) for node in ("Join", "Exchange"))
    assert rows(clean_df, "doc_id") == [(0,), (2,)]
