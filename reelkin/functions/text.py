"""Tokenization and tag extraction for movie text fields."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one token in a lowercased description. All other characters are delimiters.
_WORD = "[a-z0-9_]+"


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def null_as_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def english_stop_words() -> list[str]:
    """Return the English stop words that ship with Spark."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenize(text: Column) -> Column:
    """Split lowercased text into tokens of ASCII word characters; null returns an empty array."""
    return F.regexp_extract_all(F.lower(null_as_empty(text)), F.lit(_WORD), 0)


def remove_stop_words(
    tokens: Column, stop_words: Sequence[str] | None = None
) -> Column:
    """Remove stop words (English by default), preserving token order and duplicates."""
    stop_list = english_stop_words() if stop_words is None else list(stop_words)
    return F.filter(tokens, lambda token: ~token.isin(stop_list))


def content_words(text: Column, stop_words: Sequence[str] | None = None) -> Column:
    """Tokenize text and remove stop words."""
    return remove_stop_words(tokenize(text), stop_words)


def verbatim_tags(field: Column) -> Column:
    """Split a field on each space, preserving case and punctuation; null returns ``['']``."""
    return F.split(null_as_empty(field), " ")


def build_tags(tokens: Column, *fields: Column) -> Column:
    """Append the verbatim tags of ``fields`` to ``tokens``."""
    return F.concat(tokens, *map(verbatim_tags, fields))


def genre_labels(genre: Column) -> Column:
    """Return the distinct, trimmed and lowercased labels in a comma-separated genre list."""
    labels = F.transform(
        F.split(null_as_empty(genre), ","), lambda label: F.lower(F.trim(label))
    )
    return F.array_distinct(F.array_remove(labels, ""))


def main_genre(genre: Column) -> Column:
    """Return the first genre label, trimmed and lowercased, or null if it is empty."""
    return empty_as_null(F.lower(F.trim(F.substring_index(genre, ",", 1))))
