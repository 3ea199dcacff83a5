"""Test the shingle-based Jaccard join against exact all-pairs similarity."""

import random

import numpy as np
import pytest

from reelkin.llm import jaccard_join as join_module
from reelkin.llm import queries, queries_sql
from reelkin.llm.jaccard_join import drop_near_duplicates, jaccard_join
from reelkin.llm.overlap_filters import OrderedSets
from tests.llm import brute_force
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows,
    sample_dir,
    open_duckdb,
)


@pytest.fixture
def tiles(monkeypatch):
    """Capture the tiles DataFrame of each join that the test runs."""
    captured_tiles = []
    original_tiles_fn = join_module._tiles

    def capture_tiles(*args):
        captured_tiles.append(original_tiles_fn(*args))
        return captured_tiles[-1]

    monkeypatch.setattr(join_module, "_tiles", capture_tiles)
    return captured_tiles


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_overlap_filters_have_no_false_negatives(percent):
    rng = np.random.default_rng(percent)
    membership = (rng.random((12, 90)) < 0.4).repeat(10, axis=0) ^ (
        rng.random((120, 90)) < 0.03
    )
    membership[1] = membership[0]
    sizes = membership.sum(axis=1)
    overlaps = membership.astype(int) @ membership.T
    sets = OrderedSets(
        sizes, sizes + percent * sizes // -100 + 1, sizes, membership.nonzero()[1]
    )
    is_similar = 100 * overlaps >= percent * (sizes + sizes[:, None] - overlaps)
    actual = sets.links(*np.triu_indices(120, 1), percent)
    assert np.array_equal(actual, np.triu(is_similar, 1).nonzero())


@pytest.mark.parametrize(
    ("percent", "width", "block_nodes"), [(75, 5, 256), (75, 5, 4), (50, 2, 9)]
)
@pytest.mark.parametrize("count_links", [False, True])
def test_jaccard_join_matches_brute_force(
    spark, monkeypatch, percent, width, block_nodes, count_links
):
    monkeypatch.setattr(join_module, "BLOCK_NODES", block_nodes)
    chain_words = generate_text(0, 300).split(" ")
    long_text = generate_text(9, 60_000)
    texts = [
        apply_random_edits(generate_text(n % 4, 40 * (1 + n % 4)), n, n % 7)
        for n in range(160)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 240, 6)]
    texts += [
        f"{generate_text(5, 20)} {generate_text(n, n % 9)}" for n in range(100, 140)
    ]
    texts += [
        *2 * EDGE_CASE_TEXTS,
        *100 * [generate_text(6, 30)],
        generate_text(6, 30).upper(),
        long_text,
        apply_random_edits(long_text, 0, 9),
    ]
    random.Random(0).shuffle(texts)
    docs = [(n * 2**31, text) for n, text in enumerate(texts, -9)]
    result_df = jaccard_join(
        add_conflicting_columns(make_documents_df(spark, docs)),
        percent,
        width,
        count_links,
    )
    expected = brute_force.jaccard_components(docs, percent, width)
    assert rows(result_df) == [row if count_links else row[:-1] for row in expected]


def test_near_duplicates_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    with open_duckdb(data_dir) as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.NEAR_DUPLICATES).to_arrow_table()
    assert_same_rows(queries.near_duplicates(spark, data_dir).toArrow(), expected)


def test_threshold_is_inclusive_and_duplicate_rows_are_linked(spark):
    docs = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "a b c d e f"),
        (None, "a b c d e f"),
    ]
    result_df = jaccard_join(
        make_documents_df(spark, [*docs, (4, "x"), (4, "x"), (4, "y")]),
        count_links=True,
    )
    duplicate_id_rows = [(4, 1, 4, 0), (4, 1, 4, 1), (4, 1, 4, 1)]
    assert rows(result_df) == [
        (1, 3, 1, 1),
        (2, 4, 1, 1),
        (3, 2, 3, 0),
        *duplicate_id_rows,
    ]


def test_templated_texts_skip_pairwise_comparison(spark, tiles):
    docs_df = make_documents_df(
        spark, [(n, f"{generate_text(0, 80)} visitor{n}") for n in range(3000)]
    )
    assert rows(jaccard_join(docs_df, count_links=True).drop("doc_id").distinct()) == [
        (77, 0, 2999)
    ]
    assert tiles[0].isEmpty()


def test_large_near_duplicate_cluster_is_connected_via_hub_node(
    spark, monkeypatch, tiles
):
    monkeypatch.setattr(join_module, "BLOCK_NODES", 20)
    docs_df = make_documents_df(
        spark,
        [
            (-n, apply_random_edits(generate_text(0, 260), n, min(n, 4)))
            for n in range(2000)
        ],
    )
    assert rows(jaccard_join(docs_df).select("component_id").distinct()) == [(-1999,)]
    num_blocks = 2000 // 20
    assert tiles[0].count() < 5 * num_blocks


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(0, 200)
    docs = [(5, text), (3, apply_random_edits(text, 0, 1)), (7, "b"), (7, "b")]
    docs += [(8, None), (9, None), (None, "b")]
    docs_df = add_conflicting_columns(make_documents_df(spark, docs))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "size") == [
        (doc_id, "extra") for doc_id in (None, 3, 7, 8, 9)
    ]


@pytest.mark.parametrize(("nameless", "scans"), [(1, 1), (2, 2)])
def test_dedup_scans_input_once_unless_retained_rows_have_duplicates(
    spark, tmp_path, nameless, scans
):
    path = str(tmp_path / "documents")
    make_documents_df(
        spark, [(1, "a"), (2, "a"), (2, "a"), *nameless * [(None, "a")]]
    ).write.parquet(path)
    deduped_df = drop_near_duplicates(spark.read.parquet(path))
    assert get_physical_plan(deduped_df).count("FileScan") == scans
    assert rows(deduped_df, "doc_id") == [(None,), (1,)]
