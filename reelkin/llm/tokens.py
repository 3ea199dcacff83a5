"""Encode texts to token ids with the ``tokenizers`` library."""

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from reelkin.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    chunk_batches,
    chunks,
    concat_ranges,
    flatten_utf8,
)

# Each distinct word is encoded only once per batch of this many text bytes.
SHARED_BYTES = 48 << 20

_WORDS_PER_CALL = 64
_IS_BLANK = np.isin(np.arange(256), list(b" \n"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# False for bytes that can start whitespace or a special token (the tokenizer extracts those first).
_IS_SAFE_WORD_START = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]
)
_SPECIAL_TOKEN = re.compile(r"<[A-Za-z0-9_|/]+>")


def read_tokenizer(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Read a tokenizer's JSON definition from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Tokenize ``text``, yielding each chunk with its flat token ids and per-row token counts.

    ``eos_id`` is appended to each text, and no other special tokens are added. A special token that
    appears literally in a text is encoded to its id, as in the library.
    """
    encoder = None
    for batch in chunk_batches(batches, SHARED_BYTES):
        encoder = encoder or _Encoder(tokenizer_json)
        row_chunks = list(chunk_batches([batch]))
        for chunk, (ids, offsets) in zip(
            row_chunks, encoder.encode([chunk["text"] for chunk in row_chunks])
        ):
            yield chunk, np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1


class _Encoder:
    """Produces the same ids as the library, several times faster if words encode independently."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        pre_tokenizer = tokenizer.pre_tokenizer
        self._words_stand_alone = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                map(
                    _is_plain_special_token,
                    tokenizer.get_added_tokens_decoder().values(),
                )
            )
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(
        self, text_chunks: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flat token ids and per-text offsets for each chunk of texts."""
        if not self._words_stand_alone:
            yield from map(self._encode_whole, text_chunks)
            return
        distinct_words, encoded_chunks = _dictionary_encode_words(text_chunks)
        # Free what Arrow's pool retains after dictionary encoding; the tokenizer cannot reuse it.
        pa.default_memory_pool().release_unused()
        ids, offsets = self._encode_words(distinct_words)
        for word_idx, text_offsets in encoded_chunks:
            starts = offsets[word_idx]
            sizes = offsets[word_idx + 1] - starts
            yield ids[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)[
                text_offsets
            ]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, sizes = [np.zeros(0, np.int32)], []
        for rows in chunks(texts, 1 << 17):
            chunk_texts = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk_texts, add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(chain.from_iterable(enc.ids for enc in encodings), np.int32)
            )
            sizes += map(len, encodings)
        return np.concatenate(id_chunks), sizes_to_offsets(sizes)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words to reduce call overhead, then split the ids by byte length."""
        data, offsets = flatten_utf8(words)
        continues_run = _word_start_mask(data, offsets)[offsets[:-1]]
        continues_run[::_WORDS_PER_CALL] = False
        runs = to_binary_array(data, np.append(offsets[:-1][~continues_run], len(data)))
        ids, _ = self._encode_whole(runs.cast(pa.string()))
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)


def _is_plain_special_token(token: AddedToken) -> bool:
    is_context_sensitive = token.lstrip or token.rstrip or token.single_word
    return bool(_SPECIAL_TOKEN.fullmatch(token.content)) and not is_context_sensitive


def _dictionary_encode_words(
    text_chunks: list[pa.Array],
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the distinct words, plus the dictionary indices and per-text offsets of each chunk."""
    words, text_offsets = zip(*map(_pretokenize, text_chunks))
    encoded = pa.chunked_array(words).dictionary_encode().chunks
    indices = pa.chunked_array([chunk.indices for chunk in encoded], pa.int32())
    chunk_indices = (
        indices[start:end].to_numpy()
        for start, end in pairwise(sizes_to_offsets(list(map(len, words))))
    )
    return encoded[-1].dictionary if encoded else words[0], list(
        zip(chunk_indices, text_offsets)
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts only where the byte-level regex is guaranteed to split, regardless of context."""
    data, offsets = flatten_utf8(texts)
    splits = _word_start_mask(data, offsets)
    splits[1:-1] |= _IS_LETTER.take(data[:-1]) & _IS_PUNCTUATION.take(data[1:])
    splits[offsets] = True
    splits = np.flatnonzero(splits)
    return to_binary_array(data, splits), np.searchsorted(splits, offsets)


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark spaces and newlines followed by a safe (non-whitespace) word start in the same text."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = _IS_BLANK.take(data[:-1]) & _IS_SAFE_WORD_START.take(data[1:])
    is_word_start[offsets - 1] = False
    return is_word_start
