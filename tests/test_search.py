"""Tests for title search, pagination and movie cards."""

import random
import re

import pytest

from reelkin.operators import browse, search
from tests.inputs import START, make_catalog_rows, make_movie, make_object_rows, table
from tests.support import make_df, sort_rows, rows

NAMES = [
    None,
    "",
    "Été",
    "ete",
    "ΟΔΟΣ",
    "οδος x",
    "Straße",
    "a.b",
    "(A)",
    "AB\n",
    "🌙 9",
    "K",
]
VALID_PATTERNS = [
    "",
    ".",
    "é",
    "οδοσ",
    "STRAßE",
    r"\(",
    r"a\.b",
    "b$",
    "🌙",
    r" \d$",
    "k",
    "^$",
]
VALID_PATTERNS += [
    "(?:ab)?ba",
    "(aaaa|b)b",
    "aaaa|bbbb|",
    "x{0}ab",
    "[ab]{4}",
    "a(?!b)",
    r"(a)\1",
]
VALID_PATTERNS += [
    r"\bé",
    r"^\w+$",
    r"\W",
    r"[\W\d]",
    r"[^\w\s]",
    r"\S\s",
    "[]$]",
    r"\$",
]
INVALID_PATTERNS = ["(", "[a", "*a", "a)", "\\"]


def make_catalog_df(spark, names):
    return table(
        spark,
        "movie_catalog",
        make_catalog_rows(make_movie(n, name) for n, name in enumerate(names)),
    )


def random_regex(rng: random.Random) -> str:
    atoms = [
        "a",
        "b",
        "É",
        "ab",
        "bab",
        "abba",
        " ",
        ".",
        "[ab]",
        "(ab)",
        "(a|bb)",
        r"\w",
    ]
    quantifiers = ["", "", "", "", "*", "+", "?", "{2}", "{0,1}", "+?"]

    def make_branch() -> str:
        return "".join(
            atom + rng.choice(quantifiers) for atom in rng.choices(atoms, k=3)
        )

    return "|".join(make_branch() for _ in range(rng.choice([1, 1, 2])))


@pytest.mark.parametrize("broadcast_bytes", [search.MAX_BROADCAST_BYTES, 0])
def test_batch_regex_search_matches_python_re(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(9)
    names = NAMES + [
        "".join(rng.choices("aAbBé ", k=rng.randrange(12))) for _ in range(150)
    ]
    valid_patterns = {*VALID_PATTERNS, *(random_regex(rng) for _ in range(400))}
    searches_df = make_df(
        spark,
        [(pattern,) for pattern in [*valid_patterns, *INVALID_PATTERNS]],
        "search_text string",
    )
    catalog_df = make_df(spark, enumerate(names), "row_no long, name string")
    expected = [
        (pattern, row_no, name)
        for pattern in valid_patterns
        for row_no, name in enumerate(names)
        if not pattern or (name is not None and re.search(pattern, name, re.IGNORECASE))
    ]
    assert rows(search.match_searches(catalog_df, searches_df)) == sort_rows(expected)


def test_regex_search_does_not_overflow_or_hang_on_long_titles(spark):
    catalog_df = make_catalog_df(spark, ["é word " * 7200, "é word " * 7200 + "!"])
    patterns = [r"^(\w|\s)+$", r"^(\w+\s?)+$", r"^(?=é)(\w|\s)+$"]
    searches_df = make_df(
        spark, [(pattern,) for pattern in patterns], "search_text string"
    )
    actual = rows(search.match_searches(catalog_df, searches_df), "search_text", "id")
    assert actual == [(pattern, "0") for pattern in sorted(patterns)]
    assert rows(search.search_titles(catalog_df, patterns[0]), "id") == [("0",)]


def test_invalid_patterns_are_filtered_before_join(spark, monkeypatch):
    join_calls = []
    original_join = search._join_on_gram
    monkeypatch.setattr(
        search,
        "_join_on_gram",
        lambda *args: join_calls.append(args) or original_join(*args),
    )
    searches_df = make_df(
        spark, [(pattern,) for pattern in INVALID_PATTERNS], "search_text string"
    )
    search.match_searches(make_catalog_df(spark, NAMES), searches_df)
    assert join_calls[0][1].isEmpty()


def test_literal_search_does_not_interpret_regex_metacharacters(spark):
    texts = ["", ".", "(", "É", "e", "a.b", "STRAßE", "🌙 9", "nowhere"]
    expected = []
    for text in texts:
        hits = [
            row
            for row in enumerate(NAMES)
            if not text or text.lower() in (row[1] or "").lower()
        ]
        expected.append((text, len(hits), *(hits[0] if hits else (None, None))))
    catalog_df = make_df(spark, enumerate(NAMES), "row_no long, name string")
    searches_df = make_df(spark, [(text,) for text in texts], "search_text string")
    assert rows(search.count_literal_hits(catalog_df, searches_df)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("query", "regex", "expected"),
    [("", True, NAMES), ("éT", True, ["Été"]), ("(", True, []), ("(", False, ["(A)"])],
)
def test_single_query_returns_matching_titles(spark, query, regex, expected):
    result_df = search.search_titles(make_catalog_df(spark, NAMES), query, regex)
    assert rows(result_df, "name") == sort_rows((name,) for name in expected)


@pytest.mark.parametrize("shallow_rows", [browse.SHALLOW_ROWS, 0])
def test_pagination_returns_each_row_once_and_resets_out_of_range_pages(
    spark, monkeypatch, shallow_rows
):
    monkeypatch.setattr(browse, "SHALLOW_ROWS", shallow_rows)
    catalog_df = make_catalog_df(spark, ["Movie"] * 41)
    pages = [
        rows(browse.paginate(catalog_df, n), "position", "row_no", "page")
        for n in range(5)
    ]
    assert pages[1] + pages[2] + pages[3] == [
        (n, 3 * n, (n + 19) // 20) for n in range(1, 42)
    ]
    assert pages[0] == pages[4] == pages[1]


def test_request_summary_reports_page_and_row_range(spark):
    searches = [("m", 3), ("m", 4), (None, 2), ("x", 1), ("(", None)]
    requests = [
        (request_id, None, START, *request)
        for request_id, request in enumerate(searches)
    ]
    summary_df = browse.summarize_requests(
        table(spark, "search_requests", 2 * requests),
        make_catalog_df(spark, ["Movie"] * 41 + [None]),
    )
    columns = (
        "valid",
        "total_hits",
        "total_pages",
        "page",
        "first_shown",
        "last_shown",
    )
    assert rows(summary_df, "request_id", *columns) == [
        (0, True, 41, 3, 3, 41, 41),
        (1, True, 41, 3, 1, 1, 20),
        (2, True, 42, 3, 2, 21, 40),
        (3, True, 0, 1, 1, None, None),
        (4, False, 0, 1, 1, None, None),
    ]


def test_browse_returns_cards_with_posters_and_details(spark):
    movies = [
        make_movie(1, "One", rating="3.25", minute="90.7", poster_filename="1.jpg")
    ]
    movies += [make_movie(2, "None", poster_filename="2.JPG"), make_movie(3, "Three")]
    object_rows = make_object_rows(
        dict.fromkeys(["posters/1.jpg", "posters/old/1.jpg", "posters/2.JPG"], b"")
    )
    cards_df = browse.browse(
        table(spark, "movie_catalog", make_catalog_rows(movies)),
        table(spark, "bucket_objects", object_rows),
        "one",
    )
    assert rows(cards_df, "position", "poster_url", "rating_text", "minute_text") == [
        (1, "/movies/posters/1.jpg", "3.2/5", "90"),
        (2, "placeholder", "N/A", "N/A"),
    ]


def test_pages_span_multiple_row_ranges(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(browse, "STRETCH_ROWS", 3)
    names = [random.Random(n).choice("aab") for n in range(200)]
    searches = [("a", 1), ("a", 4), ("b", 7), ("", 40), ("", 3)]
    requests = [
        (request_id, None, START, *request)
        for request_id, request in enumerate(searches)
    ]
    requests = table(spark, "search_requests", requests)
    empty_objects_df = table(spark, "bucket_objects", [])
    cards_df = browse.browse_requests(
        requests, make_catalog_df(spark, names), empty_objects_df, size=5
    )
    expected = []
    for request_id, (text, page) in enumerate(searches):
        hits = list(
            enumerate((3 * n for n, name in enumerate(names, 1) if text in name), 1)
        )
        expected += [(request_id, *hit) for hit in hits[5 * page - 5 : 5 * page]]
    assert rows(cards_df, "request_id", "position", "row_no") == expected
