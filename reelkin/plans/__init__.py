"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables declared in :mod:`reelkin.schema`. Queries that write data
use a new directory under ``spark.checkpoint.dir``. Deterministic queries have a DuckDB reference
implementation in a sibling ``_sql`` module, which the tests compare their results against.
"""
