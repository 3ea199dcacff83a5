"""Helpers for building inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.schema import TABLE_SCHEMAS


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def make_arrow_table(records: Iterable[tuple | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, records: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples or dicts using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> dict:
    """Apply a column function to each value and return a mapping of input to result."""
    values = list(values)
    input_df = make_df(spark, enumerate(values), f"at int, value {data_type}")
    results = (
        input_df.select("at", column_fn(F.col("value")).alias("result"))
        .toArrow()
        .sort_by("at")
    )
    return dict(zip(values, results["result"].to_pylist()))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in the same order as :func:`rows`: nulls first, with floats compared last."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, type(value).__name__, value) for value in values]

    return sorted(records, key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order.

    Floats are compared with a relative tolerance of 1e-9.
    """
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with open_duckdb(data_dir) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, it includes the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def scalable_plans_only(spark: SparkSession) -> Iterator[None]:
    """Fail any action, checkpoint or write whose plan contains a non-scalable operator.

    Rejects Cartesian products, nested loop joins and row-at-a-time Python UDFs.
    """

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
                assert node not in plan, plan
            return action(df, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(df_class, name, with_plan_check(getattr(df_class, name)))
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        yield


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(a, b) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9) if both_floats else a == b
