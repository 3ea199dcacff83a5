"""Title search. An empty query matches every row; null names and invalid regexes match nothing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.matching import matches_anywhere
from reelkin.functions.patterns import (
    fold_case,
    distinct_ngrams,
    is_ascii_literal,
    is_valid_regex,
    literal_index_ngram,
    required_ngrams,
)
from reelkin.functions.text import null_as_empty
from reelkin.operators.joins import skew_join
from reelkin.session import materialize

MAX_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 128


def search_titles(catalog: DataFrame, query: str, regex: bool = True) -> DataFrame:
    """Return the rows whose name contains a case-insensitive match for a single query."""
    text = F.lit(query)
    if not (regex and query):
        return catalog.filter(_contains(text))
    is_valid = catalog.sparkSession.range(1).select(is_valid_regex(text)).first()[0]
    return catalog.filter(
        _matches(text, is_ascii_literal(text)) if is_valid else F.lit(False)
    )


def distinct_search_texts(requests: DataFrame) -> DataFrame:
    """Return each distinct ``search_text`` with a ``valid`` regex flag, treating null as empty."""
    texts = requests.select(
        null_as_empty(F.col("search_text")).alias("search_text")
    ).distinct()
    return texts.withColumn("valid", is_valid_regex(F.col("search_text")))


def most_searched(requests: DataFrame) -> str:
    """Return the most requested non-empty search text, or "" if none. Break ties by text."""
    non_empty = requests.filter(F.col("search_text") != "")
    counts = non_empty.groupBy("search_text").agg(
        F.count_distinct("request_id").alias("requests")
    )
    top = counts.orderBy(F.desc("requests"), "search_text").first()
    return top.search_text if top else ""


def match_searches(
    catalog: DataFrame, texts: DataFrame, regex: bool = True
) -> DataFrame:
    """Join a batch of distinct ``search_text`` values to the catalog rows they match.

    Search texts and names are joined on n-grams, and only those candidate pairs are tested.
    """
    text = F.col("search_text")
    name = null_as_empty(F.col("name"))
    if regex:
        texts = texts.filter(is_valid_regex(text))
        is_hit = _matches(text, F.col("_plain"))
        query_ngrams = required_ngrams(text)
        folded_name = fold_case(name)
    else:
        is_hit = _contains(text)
        query_ngrams = F.array(literal_index_ngram(F.lower(text)))
        folded_name = F.lower(name)
    searches = texts.select(
        text, is_ascii_literal(text).alias("_plain"), query_ngrams.alias("_wanted")
    )
    searches = materialize(searches.withColumn("_gram", F.explode("_wanted")))
    titles = catalog.withColumn("_folded", folded_name)
    titles = titles.withColumn("_gram", F.explode(distinct_ngrams(F.col("_folded"))))
    # A name may contain several of a query's n-grams. Deduplicate by keeping the first match.
    first_match = F.get(
        F.filter("_wanted", lambda ngram: F.col("_folded").contains(ngram)), 0
    )
    is_first = (F.size("_wanted") == 1) | (first_match == F.col("_gram"))
    candidates = (
        _join_on_gram(titles, searches)
        .filter(is_first)
        .select(text, "_plain", *catalog.columns)
    )
    return candidates.filter(is_hit).drop("_plain")


def count_literal_hits(catalog: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the number of literal ``hits`` and the first matching row for each search text."""
    hits = match_searches(catalog.select("row_no", "name"), texts, regex=False)
    totals = hits.groupBy("search_text").agg(
        F.count("*").alias("hits"),
        F.min("row_no").alias("first_row_no"),
        F.min_by("name", "row_no").alias("first_name"),
    )
    return (
        texts.select("search_text")
        .join(totals, "search_text", "left")
        .fillna({"hits": 0})
    )


def _contains(text: Column) -> Column:
    return (text == "") | F.lower("name").contains(F.lower(text))


def _matches(text: Column, plain: Column) -> Column:
    """Match a regex, staying in the JVM for the common case of a literal query and ASCII name."""
    name = F.col("name")
    use_fast_path = (text == "") | (plain & (F.octet_length(name) == F.length(name)))
    regex_args = (
        F.when(~use_fast_path, F.make_valid_utf8(column)) for column in (name, text)
    )
    return F.when(use_fast_path, _contains(text)).otherwise(
        matches_anywhere(*regex_args)
    )


def _join_on_gram(titles: DataFrame, searches: DataFrame) -> DataFrame:
    """Broadcast the searches if small enough; otherwise use a skew join for frequent n-grams."""
    row_bytes = 3 * F.octet_length("search_text") + _ROW_OVERHEAD_BYTES
    if (searches.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return titles.join(F.broadcast(searches), "_gram")
    return skew_join(titles, searches, "_gram")
