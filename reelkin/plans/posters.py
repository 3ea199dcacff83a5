"""Queries on posters."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.posters import ingest_assets
from reelkin.operators.posters import distinct_assets, flag_posters, poster_usage
from reelkin.plans.common import create_store
from reelkin.sources.tables import read_table


def ingest_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload posters from the source folder and list every object with the action taken."""
    files_df = read_table(spark, data_dir, "poster_files")
    listing_df = read_table(spark, data_dir, "bucket_objects")
    return ingest_assets(files_df, create_store(spark, "posters"), listing_df).table(
        "listing"
    )


def available_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available poster names with their storage usage and catalog reference counts."""
    assets_df = distinct_assets(read_table(spark, data_dir, "bucket_objects"))
    return poster_usage(assets_df, read_table(spark, data_dir, "movie_catalog"))


def catalog_poster_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each catalog row to its poster URL or the placeholder, and flag broken links."""
    assets_df = distinct_assets(read_table(spark, data_dir, "bucket_objects"))
    catalog_df = read_table(spark, data_dir, "movie_catalog").select(
        "row_no", "poster_filename"
    )
    return flag_posters(catalog_df, assets_df).withColumnRenamed(
        "poster_status", "status"
    )
