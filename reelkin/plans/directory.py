"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelkin.plans import (
    browsing,
    catalog,
    evaluation,
    features,
    landed,
    learning,
    posters,
    recommending,
    similarity,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    catalog,
    posters,
    landed,
    browsing,
    features,
    training,
    similarity,
    recommending,
    evaluation,
    learning,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
