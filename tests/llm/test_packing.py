"""Test that chunking and sequence packing preserve all tokens and leave little unused capacity."""

from collections import Counter

import numpy as np
import pytest

from reelkin.llm import packing
from reelkin.llm.tokens import read_tokenizer
from tests.llm import brute_force
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import sort_rows, rows

CAPACITY = 64
DOCS = [(n, " a" * size) for n, size in enumerate([62, 63, 64, 127, 128, 31, 31, 31])]
DOCS += [
    *enumerate(EDGE_CASE_TEXTS, 10),
    *((n, generate_text(n, n % 40)) for n in range(30, 400)),
]
DOCS += [(None, "no id"), (500, "twice"), (500, "twice")]


@pytest.fixture(scope="module")
def pieces(spark):
    return packing.tokenize_into_pieces(
        add_conflicting_columns(make_documents_df(spark, DOCS)),
        read_tokenizer(),
        0,
        CAPACITY,
    )


def test_each_placement_minimizes_sum_of_squared_gap_counts():
    def sum_squared_counts(gaps: dict) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    lengths = np.random.default_rng(0).integers(1, 21, 400)
    gaps = {}
    for length, chosen_bin, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 20)
    ):
        candidate_bins = {
            bin_id: gap - length for bin_id, gap in gaps.items() if gap >= length
        }
        costs = {
            bin_id: sum_squared_counts(gaps | {bin_id: remaining})
            for bin_id, remaining in candidate_bins.items()
        }
        assert (
            costs[chosen_bin] == min(costs.values())
            if costs
            else chosen_bin not in gaps
        )
        assert offset == 20 - gaps.get(chosen_bin, 20)
        gaps[chosen_bin] = 20 - offset - length


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 20"):
        packing.pack_sum_of_squares(np.array([21]), 20)


def test_only_long_documents_are_split_and_only_first_pieces_are_partial(pieces):
    encoded = brute_force.encode_texts(read_tokenizer(), [text for _, text in DOCS], 0)
    expected = [
        (
            doc_id,
            piece_index,
            start,
            end - start,
            np.array(token_ids[start:end], "<u4").tobytes(),
        )
        for (doc_id, _), token_ids in zip(DOCS, encoded)
        for piece_index, (start, end) in enumerate(
            brute_force.chunk_ranges(len(token_ids), CAPACITY)
        )
    ]
    assert rows(pieces) == sort_rows(expected)


def test_sequences_are_contiguous_nearly_full_and_independent_of_partitioning(
    pieces, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_PIECES", 300)
    packed_df = packing.pack_pieces(pieces, CAPACITY)
    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    placements = rows(packed_df, "sequence_id", "offset", "ids")
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for sequence_id, offset, ids in placements
    )
    sizes = [len(ids) // 4 for ids in sequences.values()]
    assert sum(sizes) == sum(length for (length,) in rows(pieces, "length"))
    assert max(sizes) == CAPACITY and sum(sizes) > 0.97 * CAPACITY * len(sizes)
    assert rows(packing.pack_pieces(packed_df.repartition(7), CAPACITY)) == rows(
        packed_df
    )
