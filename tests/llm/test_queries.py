"""Test the corpus queries and pipeline on sample tables, edge-case rows and empty input."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from reelkin.llm import queries
from reelkin.llm.corpus import SCHEMAS, read_corpus_table
from reelkin.llm.tokens import read_tokenizer
from reelkin.session import materialize_as_table
from tests.llm import brute_force
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)
from tests.support import make_arrow_table, rows, sample_dir, scalable_plans_only
from tests.test_lost_executors import simulate_executor_loss

PER_DOCUMENT_QUERIES = [
    queries.repeated_passages,
    queries.document_languages,
    queries.quality_verdicts,
    queries.secret_spans,
    queries.stored_tokens,
    queries.quality_scores,
    queries.near_duplicates,
    queries.toxicity_scores,
]
ALL_QUERIES = [
    corpus_pipeline.run,
    *PER_DOCUMENT_QUERIES,
    queries.packed_pieces,
    queries.benchmark_leaks,
]


def write_corpus(data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_all_queries(spark, data_dir: str) -> dict:
    """Collect all query results concurrently, since a single small query leaves cores idle."""
    with scalable_plans_only(spark), ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                ALL_QUERIES,
                pool.map(lambda query: rows(query(spark, data_dir)), ALL_QUERIES),
            )
        )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def results(spark):
    return run_all_queries(spark, sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def docs():
    return sorted(read_sample_rows("documents", "doc_id", "text"))


def test_repeated_passages_and_near_duplicates_match_brute_force(results, docs):
    assert results[queries.repeated_passages] == brute_force.without_repeats(docs, 50)
    components = [row[:-1] for row in brute_force.jaccard_components(docs)]
    assert results[queries.near_duplicates] == components


def test_quality_metrics_match_brute_force_and_verdicts_agree_with_labels(
    results, docs
):
    actual = results[queries.quality_verdicts]
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    assert [row[:7] for row in actual] == [
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text in docs
    ]
    eval_rows = [row for row in actual if row[0] in labels and not row[6]]
    assert np.mean([row[7] == labels[row[0]] for row in eval_rows]) > 0.98


def test_known_secret_counts_and_digests_match_brute_force(results, docs):
    for (doc_id, text), (*actual, spans) in zip(
        docs, results[queries.secret_spans], strict=True
    ):
        expected_spans = brute_force.known_secrets(text)
        counts = Counter(span.split(":")[0] for span in expected_spans)
        digest = hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert actual == [
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
        ]
        assert set(expected_spans) <= set(spans.split(","))


def test_stored_and_packed_tokens_match_reference_tokenizer(results, docs):
    doc_ids, texts = zip(*docs)
    encoded = brute_force.encode_texts(read_tokenizer(), texts, 2)
    token_counts = list(map(len, encoded))
    expected_stored = zip(
        doc_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(checksum, encoded),
    )
    assert results[queries.stored_tokens] == list(expected_stored)
    packed = results[queries.packed_pieces]
    assert [row[:5] for row in packed] == [
        (
            doc_id,
            piece_index,
            start,
            end - start,
            checksum([*token_ids[:-1], 0][start:end]),
        )
        for doc_id, token_ids in zip(doc_ids, encoded)
        for piece_index, (start, end) in enumerate(
            brute_force.chunk_ranges(len(token_ids), 2048)
        )
    ]
    assert len({row[5] for row in packed}) <= sum(token_counts) / 2048 + 2


def test_finds_verbatim_benchmark_items(results, docs):
    items = read_sample_rows("benchmark", "item_id", "text")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    actual = {row[:2] for row in results[queries.benchmark_leaks]}
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.2 * len(exact_matches)
    )


@pytest.mark.parametrize(
    ("query", "truth", "fold", "column", "least"),
    [
        (queries.document_languages, ("documents", "doc_id", "lang"), (1, 3), 2, 0.98),
        (queries.quality_scores, ("labels", "doc_id", "quality"), (2, 4), 3, 0.95),
        (queries.toxicity_scores, ("labels", "doc_id", "toxic"), (0, 5), 3, 0.94),
    ],
)
def test_classifiers_meet_minimum_held_out_accuracy(
    results, query, truth, fold, column, least
):
    predictions, truth = results[query], dict(read_sample_rows(*truth))
    assert all(
        row[1] == (zlib.crc32(b"%d" % row[0]) % fold[1] == fold[0])
        for row in predictions
    )
    held_out = [row for row in predictions if row[1] and row[0] in truth]
    assert np.mean([row[column] == truth[row[0]] for row in held_out]) >= least


def test_pipeline_tolerates_executor_loss_after_each_stage(spark, monkeypatch, results):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    assert (
        rows(corpus_pipeline.run(spark, sample_dir("sf0.01")))
        == results[corpus_pipeline.run]
    )


def test_per_document_queries_preserve_row_count_on_edge_cases(spark, tmp_path):
    docs = [(n, text, [None, "xa"][n % 2]) for n, text in enumerate(EDGE_CASE_TEXTS)]
    labels = [(n, [None, 0, 1][n % 3], [0, 1, None][n % 3]) for n in range(20)]
    query_results = run_all_queries(
        spark, write_corpus(tmp_path, documents=2 * docs, labels=labels)
    )
    assert {len(query_results[query]) for query in PER_DOCUMENT_QUERIES} == {
        2 * len(docs)
    }


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    assert not any(run_all_queries(spark, write_corpus(tmp_path)).values())


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean_docs = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(20 * ["xa", "xb"])
    ]
    item = generate_text(-1, 30)
    dirty_docs = [
        (50, None),
        (51, "1 2 3"),
        (52, apply_random_edits(clean_docs[0][1], 0, 1)),
        clean_docs[1],
    ]
    # The password is a fake test value.
    dirty_docs += [
        (53, f"{generate_text(53, 80)} {item}"),
        (54, f"{generate_text(54, 80)} password=hunter2hunter2"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=clean_docs + dirty_docs, benchmark=[(1, item)]
    )

    docs_df, doc_ids_by_stage = (
        add_conflicting_columns(read_corpus_table(spark, data_dir, "documents")),
        [],
    )
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_table(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs_df, "doc_id")])
    clean_ids = list(range(40))
    assert doc_ids_by_stage == [
        sorted([*clean_ids, 1, 52, 53, 54]),
        [*clean_ids, 53, 54],
        [*clean_ids, 54],
        [*clean_ids, 54],
    ]

    texts = [
        *(text for _, text, _ in clean_docs),
        f"{generate_text(54, 80)} [REDACTED]",
    ]
    assert rows(docs_df, "doc_id", "text", "n_chars") == list(
        zip(doc_ids_by_stage[-1], texts, map(len, texts))
    )
    expected = zip(
        doc_ids_by_stage[-1],
        map(checksum, brute_force.encode_texts(read_tokenizer(), texts, 0)),
    )
    assert rows(
        corpus_pipeline.pack(spark, docs_df, data_dir), "doc_id", "ids_crc32"
    ) == list(expected)
