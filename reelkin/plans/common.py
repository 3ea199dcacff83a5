"""Setup helpers shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelkin.model import Model
from reelkin.operators.features import fit_movies
from reelkin.session import work_folder
from reelkin.sources.model_store import save_model
from reelkin.sources.store import Store
from reelkin.sources.tables import read_stop_words, read_table


def create_store(spark: SparkSession, name: str) -> Store:
    """Create an empty store in the shared working directory."""
    return Store(spark, work_folder(spark, name))


def fit_landed_model(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> Model:
    """Fit a model on the latest landed row for each movie."""
    landed_df = read_table(spark, data_dir, "landed_rows")
    return fit_movies(landed_df, read_stop_words(spark, data_dir), carry)


def build_landed_store(spark: SparkSession, data_dir: str) -> Store:
    """Fit a model on the landed rows and publish it to a new store, writing features only once."""
    landed_df = read_table(spark, data_dir, "landed_rows")
    return publish_to_new_store(
        fit_movies(landed_df, read_stop_words(spark, data_dir), pin=False)
    )


def publish_to_new_store(model: Model) -> Store:
    """Publish the model to a new store and return the store."""
    store = create_store(model.features.sparkSession, "models")
    save_model(model, store)
    return store
