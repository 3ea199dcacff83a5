"""Parse and format numeric strings.

A valid value has an optional sign, digits and an optional fractional part, ignoring surrounding
spaces. Spark's built-in casts also accept exponents, ``NaN`` and tabs, and raise on anything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Limit the integer part to 308 digits so that it fits in a double.
_DECIMAL = r"\A *([+-]?0*[0-9]{1,308})(?:\.[0-9]+)? *\z"
_WITHOUT_EXPONENT = "0.0" + "#" * 339


def read_id(text: Column) -> Column:
    """Parse a 64-bit id, truncating any fraction: ``12``, `` 0012 `` and ``12.7`` all return 12."""
    return F.regexp_extract(text, _DECIMAL, 1).try_cast("long")


def read_decimal(text: Column) -> Column:
    """Parse a double, returning null for invalid input."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def decimal_text(number: Column) -> Column:
    """Format a double so that it round-trips through :func:`read_decimal`."""
    text = number.cast("string")
    fixed_point_text = F.call_function(
        "format_number", number, F.lit(_WITHOUT_EXPONENT)
    )
    return F.when(text.contains("E"), fixed_point_text).otherwise(text)


def cell_kind(text: Column) -> Column:
    """Classify a cell as ``missing``, ``integer``, ``decimal`` or ``text``."""
    return (
        F.when(text.isNull() | (text == "NaN"), "missing")
        .when(~text.rlike(_DECIMAL), "text")
        .when(text.contains(".") | read_id(text).isNull(), "decimal")
        .otherwise("integer")
    )
