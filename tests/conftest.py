"""Shared test fixtures, including the Spark session."""

import logging

import pytest

from reelkin.operators.features import fit_movies
from reelkin.session import local_session
from reelkin.sources.store import Store
from tests.inputs import SEVEN_MOVIES, STOP_WORDS, make_landed_df


@pytest.fixture(scope="session")
def spark():
    session = (
        local_session(8, "tests")
        .config("spark.driver.memory", "6g")
        # Test inputs are too small to justify the optimizing JIT compiler's overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC",
        )
        .config("spark.driver.defaultJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a non-UTC session time zone to verify that results are always in UTC.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Return a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(configure):
    """Disable auto-broadcast so small inputs use the same joins and sorts as large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def scored_pairs(caplog):
    """Return a function that counts the pairs scored since it was last called."""
    caplog.set_level(logging.INFO, "reelkin")

    def count_scored_pairs() -> float:
        total = sum(
            record.args[0]
            for record in caplog.records
            if record.msg.startswith("Scoring")
        )
        caplog.clear()
        return total

    return count_scored_pairs


@pytest.fixture
def many_partitions(configure, nothing_is_small):
    """Keep small inputs spread across several shuffle partitions, as large ones would be."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "4")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def seven_movies(spark):
    """A model that is small enough to check by hand."""
    return fit_movies(make_landed_df(spark, SEVEN_MOVIES), STOP_WORDS)
