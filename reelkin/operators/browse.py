"""Pagination of movie cards. Out-of-range page numbers fall back to the first page."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.display import (
    NO_DESCRIPTION,
    PAGE_SIZE,
    minute_text,
    page_for_position,
    rating_text,
    resolve_page,
    text_or_default,
)
from reelkin.functions.text import null_as_empty
from reelkin.operators.joins import lookup, materialize_for_lookup
from reelkin.operators.ordering import Order, with_row_number
from reelkin.operators.posters import distinct_assets, flag_posters
from reelkin.operators.records import cast_numeric, empty_text_to_null
from reelkin.operators.search import (
    match_searches,
    search_titles,
    distinct_search_texts,
)
from reelkin.session import materialize, materialize_as_table

FILE_ORDER = ("row_no",)
# Pages that end within this many rows use a top-N query instead of a full sort.
SHALLOW_ROWS = 1000
# Catalog rows per bucket (the "stretch" column). Hits are counted per bucket, and numbered only
# in buckets that overlap a requested page.
STRETCH_ROWS = 50_000

SHORT_CARD = ("name", "rating_text", "minute_text", "genre_text", "date_text")
FULL_CARD = (
    "name",
    "tagline",
    *SHORT_CARD[1:],
    "actors",
    "studio",
    "country",
    "description_text",
)
_POSTER_COLUMNS = ("poster_url", "poster_bytes")


def format_details(movies: DataFrame) -> DataFrame:
    """Add the display columns of a detail card, and convert empty optional fields to null."""
    display_columns = {
        "rating_text": rating_text(F.col("rating")),
        "minute_text": minute_text(F.col("minute")),
        "genre_text": text_or_default(F.col("genre")),
        "date_text": text_or_default(F.col("date")),
        "description_text": text_or_default(F.col("description"), NO_DESCRIPTION),
    }
    optional = ("name", "tagline", "actors", "studio", "country")
    return empty_text_to_null(cast_numeric(movies), optional).withColumns(
        display_columns
    )


def with_page_numbers(
    rows: DataFrame, size: int = PAGE_SIZE, order: Order = FILE_ORDER
) -> DataFrame:
    """Add ``position``, ``page``, ``slot`` (position within the page) and ``total_pages``."""
    numbered = with_row_number(rows, order)
    position = F.col("position")
    return numbered.withColumns(
        {
            "page": page_for_position(position, size),
            "slot": ((position - 1) % size + 1).cast("int"),
            "total_pages": page_for_position(F.lit(rows.count()), size),
        }
    )


def paginate(
    rows: DataFrame, page: int, size: int = PAGE_SIZE, order: Order = FILE_ORDER
) -> DataFrame:
    """Return one page of rows, with ``position``, ``page``, ``total_pages`` and ``total_hits``."""
    total_hits = rows.count()
    total_pages = max(math.ceil(total_hits / size), 1)
    page = page if 1 <= page <= total_pages else 1
    if page * size <= SHALLOW_ROWS:
        position = F.row_number().over(Window.orderBy(*order)).cast("long")
        numbered = (
            rows.orderBy(*order).limit(page * size).withColumn("position", position)
        )
    else:
        numbered = with_row_number(rows, order)
    totals = {"page": page, "total_pages": total_pages, "total_hits": total_hits}
    page_rows = numbered.filter(page_for_position(F.col("position"), size) == page)
    return page_rows.withColumns(
        {name: F.lit(value).cast("long") for name, value in totals.items()}
    )


def page_summary(hit_counts: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Add the page count, resolved page and row range, based on ``total_hits`` and ``page_no``."""
    hits = F.col("total_hits")
    total_pages = page_for_position(hits, size)
    page = resolve_page(F.col("page_no"), total_pages)
    return hit_counts.withColumns(
        {
            "total_pages": total_pages,
            "page": page,
            "first_shown": F.when(hits > 0, (page - 1) * size + 1),
            "last_shown": F.when(hits > 0, F.least(page * size, hits)),
        }
    )


def summarize_requests(
    requests: DataFrame, catalog: DataFrame, size: int = PAGE_SIZE
) -> DataFrame:
    """Deduplicate search requests and add ``total_hits`` and the :func:`page_summary` columns."""
    hits = match_searches(
        catalog.select("row_no", "name"), distinct_search_texts(requests)
    )
    return _summarize(requests, hits.withColumn("hits", F.lit(1)), size)


def browse_requests(
    requests: DataFrame,
    catalog: DataFrame,
    listing: DataFrame,
    size: int = PAGE_SIZE,
    fields: Sequence[str] = SHORT_CARD,
) -> DataFrame:
    """Return the page of movie cards for each search request, with ``fields`` and poster columns.

    Each distinct text is searched once and each distinct page is built once, regardless of how many
    requests share it. Hits carry only row numbers; details are joined only for the returned rows.
    """
    titles = catalog.select("row_no", "name").orderBy("row_no")
    titles = titles.withColumn(
        "stretch", F.floor(F.monotonically_increasing_id() / STRETCH_ROWS)
    )
    hits = match_searches(materialize(titles), distinct_search_texts(requests))
    hits = materialize_as_table(hits.drop("name"))
    counts = hits.groupBy("search_text", "stretch").agg(F.count("*").alias("hits"))

    page_keys = ["search_text", "page"]
    page_requests = _summarize(requests, counts, size).select(
        "request_id", *page_keys, "total_hits"
    )
    page_requests = materialize_as_table(page_requests)
    page_hits = filter_hits_to_pages(
        hits, counts, page_requests.select(page_keys).distinct(), size
    )

    details = format_details(catalog.withColumn("title", F.col("name")))
    details = details.withColumn("name", F.col("title"))
    details = details.select("row_no", "poster_filename", *fields)
    assets = distinct_assets(listing).withColumnRenamed("total_bytes", "poster_bytes")
    cards = flag_posters(
        materialize_for_lookup(page_hits.join(details, "row_no"), assets),
        assets,
        "poster_bytes",
    )
    return lookup(page_requests, cards, page_keys, "inner").select(
        "request_id",
        "position",
        "page",
        "total_hits",
        "row_no",
        *fields,
        *_POSTER_COLUMNS,
    )


def filter_hits_to_pages(
    hits: DataFrame, counts: DataFrame, pages: DataFrame, size: int
) -> DataFrame:
    """Filter hits to the given pages of each ``search_text`` and add their ``position``.

    The hit ``counts`` per bucket (``stretch``) locate each page, so other buckets are not sorted.
    """
    text_col = "search_text"
    bucket_keys = ["search_text", "stretch"]
    block_size = size * STRETCH_ROWS
    last = F.sum("hits").over(Window.partitionBy(text_col).orderBy("stretch"))
    ranges = counts.select(
        *bucket_keys, (last - F.col("hits") + 1).alias("first"), last.alias("last")
    )
    first = F.col("first")
    last = F.col("last")
    page = F.col("page")
    # Bin the range join by position block to avoid pairing every bucket with every page.
    blocks = F.sequence(
        page_for_position(first, block_size), page_for_position(last, block_size)
    )
    ranges = ranges.withColumn("block", F.explode(blocks))
    overlaps = ranges.join(
        pages.withColumn("block", page_for_position(page * size, block_size)),
        [text_col, "block"],
    )
    overlaps = overlaps.filter(
        page.between(page_for_position(first, size), page_for_position(last, size))
    )

    position = (
        first
        + F.row_number().over(Window.partitionBy(bucket_keys).orderBy("row_no"))
        - 1
    )
    numbered = hits.join(overlaps.select(*bucket_keys, first).distinct(), bucket_keys)
    numbered = numbered.select(text_col, "row_no", position.alias("position"))
    numbered = numbered.withColumn("page", page_for_position(F.col("position"), size))
    return numbered.join(pages, [text_col, "page"], "semi")


def browse(
    catalog: DataFrame,
    listing: DataFrame,
    query: str = "",
    page: int = 1,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of search results, with each movie's poster URL and detail card."""
    page_rows = materialize(paginate(search_titles(catalog, query), page, size))
    return flag_posters(format_details(page_rows), distinct_assets(listing)).orderBy(
        "position"
    )


def _summarize(requests: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    counts = counts.groupBy("search_text").agg(F.sum("hits").alias("total_hits"))
    totals = (
        distinct_search_texts(requests)
        .join(counts, "search_text", "left")
        .fillna({"total_hits": 0})
    )
    search_text = null_as_empty(F.col("search_text")).alias("search_text")
    distinct_requests = requests.select("request_id", search_text, "page_no").distinct()
    return page_summary(lookup(distinct_requests, totals, "search_text"), size)
