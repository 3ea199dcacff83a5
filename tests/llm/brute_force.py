"""Brute-force reference implementations of the exact operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^ \t-\r]+")

Documents = list[tuple[int, str | None]]


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def ngrams(items: list, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def without_repeats(docs: Documents, ngram_size: int) -> list[tuple]:
    """Return each document's id, deduplicated text, repeated and removed word counts, and spans."""
    counts = Counter(
        hash(ngram) for _, text in docs for ngram in ngrams(words(text), ngram_size)
    )
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        text, repeated, removed = text or "", set(), set()
        for i, ngram_hash in enumerate(map(hash, ngrams(words(text), ngram_size))):
            if counts[ngram_hash] > 1:
                repeated.update(range(i, i + ngram_size))
            if ngram_hash in seen:
                removed.update(range(i, i + ngram_size))
            seen.add(ngram_hash)
        matches = list(WORD_PATTERN.finditer(text))
        starts = [matches[i].start() for i in sorted(removed) if i - 1 not in removed]
        ends = [matches[i].end() for i in sorted(removed) if i + 1 not in removed]
        remaining_text = "".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
        )
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        results.append((doc_id, remaining_text, len(repeated), len(removed), spans))
    return results


def jaccard_components(
    docs: Documents, threshold_pct: int = 75, shingle_size: int = 5
) -> list[tuple]:
    """Return each document's id, shingle count, connected component and degree."""
    shingles, inverted_index = [], defaultdict(list)
    for row, (_, text) in enumerate(docs):
        tokens = words((text or "").encode().lower().decode())
        shingles.append(
            set(ngrams(tokens, min(shingle_size, len(tokens)))) if tokens else set()
        )
        for shingle in shingles[-1]:
            inverted_index[shingle].append(row)
    posting_lists = set(map(tuple, inverted_index.values()))
    edges = [
        (a, b)
        for a, b in {
            pair for postings in posting_lists for pair in combinations(postings, 2)
        }
        if (100 + threshold_pct) * len(shingles[a] & shingles[b])
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]))
    ]
    component = [doc_id for doc_id, _ in docs]
    while any(component[a] != component[b] for a, b in edges):
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    degree = Counter(row for edge in edges for row in edge)
    return sorted(
        (docs[r][0], len(shingles[r]), component[r], degree[r])
        for r in range(len(docs))
    )


def min_substring_edit_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def compute_text_metrics(text: str | None) -> tuple:
    """Return text quality counts and whether the text fails the base rules.

    The counts are words, word characters, symbols, duplicate lines and words in repeated trigrams.
    """
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams(tokens, 3))
        if counts[ngram] > 1
        for i in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def known_secrets(text: str | None) -> list[str]:
    """Return ``kind:start:end`` for each secret that matches a known pattern."""
    keys = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keys})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16)]
    rules += [("hex", "[0-9a-f]+", 0, 32)]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def encode_texts(
    tokenizer_json: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    """Tokenize the full texts in a single ``tokenizers`` call, appending ``eos_id`` to each."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def chunk_ranges(count: int, chunk_size: int) -> list[tuple[int, int]]:
    """Split ``count`` token ids into right-aligned ranges; only the first chunk can be partial."""
    return [
        (max(end - chunk_size, 0), end)
        for end in reversed(range(count, 0, -chunk_size))
    ]
