"""Test vectorized word splitting, hashing and encoding against reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import arrays, tokens, words
from tests.llm import brute_force
from tests.llm.inputs import EDGE_CASE_TEXTS, generate_text

TEXTS = st.lists(st.text("ab \n\t.é🌙\x00\u00a0", max_size=30), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_and_hashes_by_content(texts):
    actual = words.split_words(pa.array(["skipped", *texts])[1:])
    matches = [
        match for text in texts for match in brute_force.WORD_PATTERN.finditer(text)
    ]
    expected_words = [match[0] for match in matches]
    indices = np.arange(len(matches))
    assert actual.strings(indices).to_pylist() == expected_words
    assert list(zip(*actual.spans(indices, indices))) == [
        match.span() for match in matches
    ]
    assert (
        len(set(zip(expected_words, actual.hashes())))
        == len(set(expected_words))
        == len(set(actual.hashes()))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_rolling_hashes_match_iff_ngrams_are_equal(texts, width):
    tokenized = words.split_words(pa.array(texts))
    hashes = words.rolling_hashes(
        tokenized.hashes(), words.windows(tokenized, width)[0], width
    )
    ngrams = [
        ngram
        for text in texts
        for ngram in brute_force.ngrams(brute_force.words(text), width)
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_fold_words_lowercases_and_strips_punctuation_in_any_script():
    normalized = words.fold_words(pa.array(["“Été”—ДА,\u00a0no_2"]))
    assert normalized.strings(np.arange(4)).to_pylist() == ["été", "да", "no", "2"]


def test_chunks_cover_every_text_once():
    texts = pa.array(["x" * size for size in (0, 5000, 10, 10, 900, 0, 3000)])
    chunks = arrays.chunks(texts, 1000)
    assert (
        len(chunks) > 2
        and pa.concat_arrays([texts[chunk] for chunk in chunks]) == texts
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encode_batches_matches_full_text_tokenization(name):
    fragments = [
        *" \n\t\r.,!'sa1é🌙",
        "  ",
        "'ll",
        " the",
        *"\x85\xa0\u1680\u2003\u2028\u3000\x1c—",
    ]
    fragments += ["\n\n", "<|endoftext|>"]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(fragments, size)) for size in rng.integers(0, 14, 5000)]
    texts += [generate_text(0, 5000), *EDGE_CASE_TEXTS[1:]]
    batch = pa.record_batch({"text": texts})
    tokenizer = tokens.read_tokenizer(name)
    actual = [
        doc_token_ids.tolist()
        for _, token_ids, token_counts in tokens.encode_batches([batch], tokenizer, 7)
        for doc_token_ids in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ]
    assert actual == brute_force.encode_texts(tokenizer, texts, 7)


@pytest.mark.parametrize("last", ["", "word"])
def test_encodes_chunks_containing_only_empty_texts(last):
    batch = pa.record_batch({"text": [""] * 9000 + [last]})
    tokenizer = tokens.read_tokenizer()
    actual = np.concatenate(
        [token_ids for _, token_ids, _ in tokens.encode_batches([batch], tokenizer, 7)]
    )
    assert (
        actual.tolist()
        == [7] * 9000 + brute_force.encode_texts(tokenizer, [last], 7)[0]
    )
