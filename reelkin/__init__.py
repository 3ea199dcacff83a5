"""Movie catalog ingestion, search and content-based recommendation on Apache Spark.

The package is organized in layers, each built on the previous ones:

- ``functions``: column expressions.
- ``operators``: DataFrame transformations.
- ``sources``: readers, topics and versioned storage.
- ``jobs`` and ``streaming``: batch and streaming jobs that keep stored tables up to date.
- ``plans``: predefined queries over a folder of Parquet tables.
- ``cli``: the command-line interface.

The optional ``llm`` subpackage prepares text corpora for training language models.
"""

__version__ = "0.2.0"
