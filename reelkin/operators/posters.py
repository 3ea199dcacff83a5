"""Poster inventory in the object store, and poster availability per movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.posters import (
    POSTER_PREFIX,
    POSTER_SUFFIX,
    asset_basename,
    poster_object,
    poster_url,
)
from reelkin.functions.text import null_as_empty
from reelkin.operators.joins import lookup


def filter_assets(
    listing: DataFrame, prefix: str = POSTER_PREFIX, suffix: str = POSTER_SUFFIX
) -> DataFrame:
    """Keep objects whose name matches both the prefix and the suffix (case-sensitive)."""
    name = F.col("object_name")
    return listing.filter(name.startswith(prefix) & name.endswith(suffix))


def distinct_assets(listing: DataFrame) -> DataFrame:
    """Return one row per ``poster_name``, aggregating objects with that basename at any depth."""
    basename = asset_basename(F.col("object_name"))
    return (
        filter_assets(listing)
        .groupBy(basename.alias("poster_name"))
        .agg(
            F.count("*").alias("objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.bool_or(F.col("object_name") == poster_object(basename)).alias(
                "top_level"
            ),
        )
    )


def flag_posters(
    movies: DataFrame, assets: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add ``has_poster``, ``poster_url`` and ``poster_status`` without dropping or duplicating rows.

    ``assets`` comes from :func:`distinct_assets`, and its ``extra_columns`` are also added. URLs
    point to the top level, so a ``nested_only`` poster has a broken URL. The other statuses are
    ``ok``, ``unnamed`` and ``missing``.
    """
    filename = F.col("poster_filename")
    is_top_level = F.col("top_level")
    available = assets.select(
        F.col("poster_name").alias("poster_filename"), "top_level", *extra_columns
    )
    status = (
        F.when(is_top_level, "ok")
        .when(~is_top_level, "nested_only")
        .when(null_as_empty(filename) == "", "unnamed")
        .otherwise("missing")
    )
    return lookup(movies, available, "poster_filename").select(
        *movies.columns,
        is_top_level.isNotNull().alias("has_poster"),
        poster_url(filename, is_top_level.isNotNull()).alias("poster_url"),
        status.alias("poster_status"),
        *extra_columns,
    )


def poster_usage(assets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``catalog_rows``, the number of catalog rows referencing each asset (0 if orphaned)."""
    reference_counts = (
        catalog.groupBy("poster_filename").count().toDF("poster_name", "catalog_rows")
    )
    return assets.join(reference_counts, "poster_name", "left").fillna(
        {"catalog_rows": 0}
    )


def poster_uploads(files: DataFrame) -> DataFrame:
    """Convert a source folder's top-level posters to objects with name, size, etag and body."""
    path = F.col("file_path")
    return files.filter(~path.contains("/") & path.endswith(POSTER_SUFFIX)).select(
        poster_object(path).alias("object_name"),
        F.length("body").cast("long").alias("size_bytes"),
        F.md5("body").alias("etag"),
        "body",
    )


def upsert_listing(listing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert the uploads into the listing and record the ``action`` for each object."""
    existing, incoming = (
        df.select("object_name", F.struct("size_bytes", "etag").alias(name))
        for df, name in ((listing, "old"), (uploads, "new"))
    )
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "added")
        .when(F.col("old.etag") == F.col("new.etag"), "same")
        .otherwise("replaced")
    )
    merged = existing.join(incoming, "object_name", "full").withColumn(
        "now", F.coalesce("new", "old")
    )
    return merged.select("object_name", "now.*", action.alias("action"))
