"""Queries for the search page and the title picker."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import titles
from reelkin.operators.browse import (
    FULL_CARD,
    SHORT_CARD,
    browse,
    browse_requests,
    format_details,
    with_page_numbers,
    summarize_requests,
)
from reelkin.operators.ordering import with_row_number
from reelkin.operators.records import cast_numeric, last_per_id
from reelkin.operators.search import (
    count_literal_hits,
    match_searches,
    most_searched,
    distinct_search_texts,
)
from reelkin.session import materialize
from reelkin.sources.tables import read_table


def browse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of movie cards for each search request."""
    cards = browse_requests(
        read_table(spark, data_dir, "search_requests"),
        read_table(spark, data_dir, "movie_catalog"),
        read_table(spark, data_dir, "bucket_objects"),
    )
    pagination_columns = ("request_id", "position", "page", "total_hits", "row_no")
    return cards.select(*pagination_columns, "name", "poster_url", *SHORT_CARD[1:])


def browse_top_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the most popular search, without sorting the remaining hits."""
    cards = browse(
        read_table(spark, data_dir, "movie_catalog"),
        read_table(spark, data_dir, "bucket_objects"),
        most_searched(read_table(spark, data_dir, "search_requests")),
    )
    display_columns = ("row_no", "name", "poster_url", "description_text")
    return cards.select("position", "total_pages", "total_hits", *display_columns)


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that match each search regex, numbered in catalog order."""
    texts = distinct_search_texts(read_table(spark, data_dir, "search_requests"))
    hits = materialize(match_searches(_read_catalog_titles(spark, data_dir), texts))
    numbered = with_row_number(hits, ["row_no"], ["search_text"])
    return numbered.select("search_text", "row_no", "position", "id", "name")


def search_titles_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles that contain each search text as a literal substring."""
    texts = distinct_search_texts(read_table(spark, data_dir, "search_requests"))
    return count_literal_hits(read_table(spark, data_dir, "movie_catalog"), texts)


def search_page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count, page count and displayed row range for each search request."""
    requests = read_table(spark, data_dir, "search_requests")
    return summarize_requests(
        requests, read_table(spark, data_dir, "movie_catalog")
    ).select(
        "request_id",
        "valid",
        "total_hits",
        "total_pages",
        "page",
        "first_shown",
        "last_shown",
    )


def paginate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the full catalog in file order."""
    pages = with_page_numbers(_read_catalog_titles(spark, data_dir))
    return pages.select(
        "row_no", "position", "page", "slot", "total_pages", "id", "name"
    )


def movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the detail card for each catalog row."""
    return format_details(read_table(spark, data_dir, "movie_catalog")).select(
        "row_no", *FULL_CARD
    )


def list_model_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of titles available for recommendation requests."""
    return titles.list_titles(_read_landed_titles(spark, data_dir)).select(
        "position", "name", "id"
    )


def shadowed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that title lookup cannot reach because it resolves to a duplicate title."""
    requests = read_table(spark, data_dir, "title_requests")
    return titles.shadowed_titles(_read_landed_titles(spark, data_dir), requests)


def _read_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_numeric(
        read_table(spark, data_dir, "movie_catalog").select("row_no", "id", "name")
    )


def _read_landed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_per_id(read_table(spark, data_dir, "landed_rows"), ["name"])
