"""Operators that turn a corpus of documents into training data for language models.

Input DataFrames need a ``text`` column, plus ``doc_id`` for cross-document operations. All
operators follow these conventions:

- Null text is treated as empty, and texts are never truncated.
- An empty input produces an empty result with the usual schema.
- Operators that add columns overwrite any with the same name and pass the others through. They
  process each row independently, including duplicates. Other operators ignore extra columns.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
