"""Display formatting and pagination for movie cards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.text import empty_as_null

# Cards per page, and placeholders for missing values.
PAGE_SIZE = 20
NOT_AVAILABLE = "N/A"
NO_DESCRIPTION = "No description."


def text_or_default(text: Column, fallback: str = NOT_AVAILABLE) -> Column:
    """Return ``text``, or ``fallback`` if it is null or empty."""
    return F.coalesce(empty_as_null(text), F.lit(fallback))


def rating_text(rating: Column) -> Column:
    """Format a rating as ``3.2/5``, using half-even rounding on the double's exact value."""
    return text_or_default(F.concat(_format_number(rating, "0.0"), F.lit("/5")))


def minute_text(minute: Column) -> Column:
    """Format a runtime, truncated to whole minutes."""
    return text_or_default(
        F.coalesce(minute.try_cast("long").cast("string"), _format_number(minute, "0"))
    )


def display_name(catalog_name: Column, model_name: Column) -> Column:
    """Return a movie's catalog name, falling back to the name stored in the model."""
    return F.coalesce(catalog_name, model_name)


def page_for_position(position: Column, page_size: int = PAGE_SIZE) -> Column:
    """Return the 1-based page number for a 1-based position. Position 0 maps to page 1."""
    return F.greatest(F.ceil(position / page_size), F.lit(1))


def resolve_page(requested_page: Column, total_pages: Column) -> Column:
    """Return the requested page number if it is in range, otherwise 1."""
    return (
        F.when(requested_page.between(1, total_pages), requested_page)
        .otherwise(1)
        .cast("long")
    )


def _format_number(number: Column, pattern: str) -> Column:
    return F.call_function("format_number", number, F.lit(pattern))
