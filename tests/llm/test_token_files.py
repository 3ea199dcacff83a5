"""Test that token IDs round-trip losslessly through ORC and that reads use the ORC indexes."""

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from reelkin.llm import token_files
from reelkin.llm.token_files import read_token_files, write_token_files
from reelkin.llm.tokens import read_tokenizer
from tests.llm import brute_force
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import max_partition_fraction, rows


@pytest.fixture(scope="module")
def one_file(spark, tmp_path_factory):
    """Write a single multi-stripe shard with even document IDs and return the dataset path."""
    path = tmp_path_factory.mktemp("tokens") / "dataset"
    docs_df = make_documents_df(
        spark, [(2 * n, generate_text(n, 30)) for n in range(12_000)]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_files, "MAX_SHARDS", 1)
        write_token_files(docs_df, str(path), read_tokenizer(), 2, stripe_bytes=1 << 16)
    return path


def test_token_ids_round_trip_in_doc_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        *(generate_text(n, n) for n in range(60)),
    ]
    docs = [(None, "no id"), (-7, "twice"), (-7, "twice"), *enumerate(texts, 2**40)]
    path = str(tmp_path / "dataset")
    tokenizer = read_tokenizer()
    write_token_files(
        add_conflicting_columns(make_documents_df(spark, docs[::-1])),
        path,
        tokenizer,
        2,
    )
    expected, offset = [], 0
    for (doc_id, _), token_ids in zip(
        docs, brute_force.encode_texts(tokenizer, [text for _, text in docs], 2)
    ):
        expected.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents_df(spark, []), path, tokenizer, 2)
    assert rows(read_token_files(spark, path)) == expected


def test_multi_stripe_file_is_split_across_tasks(spark, configure, one_file):
    (orc_path,) = (one_file / "documents").glob("*.orc")
    assert orc.ORCFile(orc_path).nstripes > 3
    configure("spark.sql.files.maxPartitionBytes", str(orc_path.stat().st_size // 4))
    assert max_partition_fraction(read_token_files(spark, str(one_file))) < 0.5


@pytest.mark.parametrize(
    ("doc_id", "found", "most_read"), [(9000, 1, 1000), (9001, 0, 0)]
)
def test_point_lookup_reads_one_row_group_or_none_for_missing_id(
    spark, configure, one_file, doc_id, found, most_read
):
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = read_token_files(spark, str(one_file)).filter(f"doc_id = {doc_id}")
    assert len(lookup_df.collect()) == found
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert found <= scan.metrics().apply("numOutputRows").value() <= most_read
