"""Bootstrap a deployment: ingest the catalog and posters, then train or run search requests."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.text import english_stop_words
from reelkin.functions.vectors import term_count
from reelkin.jobs.catalog import land_catalog
from reelkin.jobs.posters import ingest_assets, stored_posters
from reelkin.jobs.training import landed_records, train_and_publish
from reelkin.operators.browse import FULL_CARD, browse_requests
from reelkin.operators.csv_records import file_order
from reelkin.operators.records import union_batches
from reelkin.session import run_concurrently
from reelkin.sources.assets import read_assets
from reelkin.sources.csv_files import read_csv_folder, read_export_folder
from reelkin.sources.store import Store
from reelkin.sources.tables import (
    read_batch_table,
    read_export_table,
    read_stop_words,
    read_table,
)


@dataclass(frozen=True)
class Inputs:
    """Input file DataFrames and stop words used to bootstrap a deployment."""

    catalog_files: DataFrame
    poster_files: DataFrame
    batch_files: DataFrame
    stop_words: Sequence[str]

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        catalog_path: str,
        posters_path: str,
        batches_path: str,
    ) -> Self:
        """Read the inputs from folders of CSV files and images."""
        return cls(
            read_csv_folder(spark, catalog_path, required=True),
            read_assets(spark, posters_path),
            read_csv_folder(spark, batches_path),
            english_stop_words(),
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the inputs from Parquet tables that contain the same files."""
        return cls(
            read_export_table(spark, data_dir),
            read_table(spark, data_dir, "poster_files"),
            read_batch_table(spark, data_dir),
            read_stop_words(spark, data_dir),
        )


class Deployment:
    """A service's versioned stores under a common root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.catalog_store = Store(spark, f"{root}/catalog")
        self.poster_store = Store(spark, f"{root}/posters")
        self.batch_store = Store(spark, f"{root}/batches")
        self.panel_store = Store(spark, f"{root}/panel")
        self.arrival_store = Store(spark, f"{root}/arrivals")
        self.model_store = Store(spark, f"{root}/models")

    def upload(self, catalog_files: DataFrame, poster_files: DataFrame) -> None:
        """Overwrite the catalog and upsert the posters concurrently."""
        run_concurrently(
            self.spark,
            lambda: land_catalog(catalog_files, self.catalog_store),
            lambda: ingest_assets(poster_files, self.poster_store),
        )

    def catalog(self) -> DataFrame:
        """Return the stored catalog with a ``row_no`` sort key that preserves export order."""
        return self.catalog_store.table("catalog").withColumn("row_no", file_order())

    def listing(self) -> DataFrame:
        """Return the listing of the stored posters."""
        return self.poster_store.table("listing")

    def inventory(self) -> DataFrame:
        """Return the ``row_count`` per stored ``artifact``; model counts are 0 without a model."""
        empty_df = self.spark.range(0)
        one = F.lit(1)
        model_version = self.model_store.latest()
        count_specs = {
            "catalog": (self.catalog_store.table("catalog"), one),
            "posters": (stored_posters(self.poster_store.version()), one),
        }
        for artifact, table_name, count_expr in (
            ("items", "features", one),
            ("vocabulary", "vocabulary", one),
            ("counts", "features", term_count(F.col("vector"))),
            ("neighbors", "neighbors", one),
        ):
            count_specs[artifact] = (
                (model_version.table(table_name), count_expr)
                if model_version
                else (empty_df, one)
            )
        count_dfs = (
            df.select(
                F.lit(name).alias("artifact"),
                F.zeroifnull(F.sum(count_expr)).alias("row_count"),
            )
            for name, (df, count_expr) in count_specs.items()
        )
        return union_batches(*count_dfs)


def setup_and_train(
    inputs: Inputs, deployment: Deployment, dedupe: bool = True, exact: bool = True
) -> None:
    """Ingest the catalog and posters, then train and publish a model.

    Any error aborts the run, but completed steps are not rolled back.
    """
    deployment.upload(inputs.catalog_files, inputs.poster_files)
    records_df = landed_records(inputs.batch_files)
    train_and_publish(
        records_df, inputs.stop_words, deployment.model_store, dedupe, exact
    )


def setup_and_browse(
    catalog_path: str,
    posters_path: str,
    requests_df: DataFrame,
    root: str,
    output_path: str,
) -> None:
    """Ingest a catalog export and posters into the stores under ``root``, then search them.

    Each request's page of full movie cards is written as Parquet to the new folder ``output_path``.
    """
    spark = requests_df.sparkSession
    deployment = Deployment(spark, root)
    deployment.upload(
        read_export_folder(spark, catalog_path), read_assets(spark, posters_path)
    )
    cards_df = browse_requests(
        requests_df, deployment.catalog(), deployment.listing(), fields=FULL_CARD
    )
    metadata_columns = ("request_id", "position", "total_hits", "row_no.*")
    cards_df.select(
        *metadata_columns, *FULL_CARD, "poster_url", "poster_bytes"
    ).write.parquet(output_path)
