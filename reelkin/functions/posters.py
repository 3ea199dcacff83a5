"""Poster object names and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Poster object naming, plus the base and placeholder URLs used on movie cards.
POSTER_PREFIX = "posters/"
POSTER_SUFFIX = ".jpg"
BUCKET_URL = "/movies"
PLACEHOLDER_URL = "placeholder"


def asset_basename(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def poster_object(file_name: Column) -> Column:
    """Return the object name under which a poster is stored."""
    return F.concat(F.lit(POSTER_PREFIX), file_name)


def poster_url(
    file_name: Column,
    has_poster: Column,
    base_url: str = BUCKET_URL,
    placeholder: str = PLACEHOLDER_URL,
) -> Column:
    """Return the poster's URL if it is available, otherwise the placeholder."""
    url = F.concat(F.lit(f"{base_url}/"), poster_object(file_name))
    return F.when(has_poster, url).otherwise(placeholder)
