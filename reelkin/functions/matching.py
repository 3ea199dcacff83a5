"""Match many regular expressions against names of any length.

Java's matcher recurses for every repetition of a group, so one long name can overflow a task's
stack. Spark also recompiles a pattern whenever it differs from the previous row's. This module
groups each batch by pattern and uses RE2, which runs in linear time, wherever possible. Unsupported
patterns fall back to the ``regex`` package, which keeps its state on the heap.
"""

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# RE2's shorthand character classes are ASCII-only. These are their Unicode equivalents.
_UNICODE_CLASS_RANGES = {
    r"\w": r"\pL\pM\p{Nd}\p{Pc}",
    r"\d": r"\p{Nd}",
    r"\s": r"\t-\r\x85\pZ",
}
_REGEX_TOKEN_PATTERN = r"(?s)\\Q.*?(?:\\E|\Z)|\\.|\[\^?\]?(?:\\.|[^]])*\]|\$"


def matches_anywhere(name: Column, pattern: Column) -> Column:
    """Return whether ``pattern`` matches anywhere in ``name``, ignoring case. Nulls never match."""
    return F.arrow_udf(_match_batch, "boolean")(name, pattern)


def _match_batch(names: pa.Array, patterns: pa.Array) -> pa.Array:
    match_mask = np.zeros(len(names), bool)
    table = pa.table(
        {"expression": patterns, "name": names, "row": np.arange(len(names))}
    )
    groups = (
        table.drop_null()
        .group_by("expression", use_threads=False)
        .aggregate([("row", "list")])
    )
    for pattern, row_indices in zip(
        groups["expression"].to_pylist(), groups["row_list"]
    ):
        match_mask[row_indices.values.to_numpy()] = _match(
            names.take(row_indices.values), pattern
        )
    return pa.array(match_mask)


def _match(names: pa.Array, pattern: str) -> np.ndarray | bool:
    try:
        return np.asarray(
            pc.match_substring_regex(
                names, _translate_to_re2(pattern), ignore_case=True
            )
        )
    except ValueError:
        pass
    try:
        search = regex.compile(pattern, regex.IGNORECASE).search
    except (regex.error, RecursionError):
        return False
    return np.array([search(name) is not None for name in names.to_pylist()])


def _translate_to_re2(pattern: str) -> str:
    """Rewrite syntax that RE2 interprets differently; raise ValueError if it has no equivalent."""

    def translate_class_escape(escape: re.Match) -> str:
        if escape[0] in (r"\W", r"\D", r"\S"):
            raise ValueError("A class cannot hold a negated class.")
        return _UNICODE_CLASS_RANGES.get(escape[0], escape[0])

    def translate_token(match: re.Match) -> str:
        token = match[0]
        if token in (r"\b", r"\B"):
            raise ValueError("Word boundaries would follow ASCII rules.")
        if token.startswith("["):
            return re.sub(r"(?s)\\.", translate_class_escape, token)
        if token.lower() in _UNICODE_CLASS_RANGES:
            return f"[{'^' * token.isupper()}{_UNICODE_CLASS_RANGES[token.lower()]}]"
        return r"(?:\n?$)" if token == "$" else token

    return re.sub(_REGEX_TOKEN_PATTERN, translate_token, pattern)
