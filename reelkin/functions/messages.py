"""Encode and decode movie records as JSON messages.

Producers write missing values as an unquoted ``NaN``, even in text fields, and may send numbers as
strings. ``from_json`` alone cannot distinguish these cases, loses precision on large ids and
ignores trailing data after the object. Scalars are therefore rewritten as type-tagged strings
before parsing: the string ``abc`` becomes ``:abc`` and the number ``1.5`` becomes ``1.5:``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.numbers import read_decimal, read_id
from reelkin.schema import DECIMAL_COLUMNS, MOVIE_COLUMNS

_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER = r"(NaN|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
_TAGGED_NAN = "NaN:"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def encode_json(columns: Sequence[str] = MOVIE_COLUMNS) -> Column:
    """Encode columns as one line of UTF-8 JSON with explicit nulls for missing values."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def decode_json(payload: Column, columns: Sequence[str] = MOVIE_COLUMNS) -> Column:
    """Decode a payload's ``columns`` as a typed struct, or null if it is not a UTF-8 JSON object.

    Other keys are ignored. Missing keys, nulls, ``NaN`` and invalid numbers produce null fields.
    """
    fields_ddl = ", ".join(f"`:{name}` string" for name in columns)

    def to_typed_struct(message: Column) -> Column:
        return F.struct(
            *(_read(name, message[f":{name}"]).alias(name) for name in columns)
        )

    return _parse_object(payload, f"struct<{fields_ddl}>", to_typed_struct)


def field_kinds(payload: Column) -> Column:
    """Return a payload's top-level ``(field, kind)`` pairs, or null if it is not a JSON object.

    ``kind`` is one of ``string``, ``number``, ``nan``, ``null`` or ``other``.
    """

    def classify_field(key: Column, value: Column) -> Column:
        kind = (
            F.when(value.isNull(), "null")
            .when(value.startswith(":"), "string")
            .when(value == _TAGGED_NAN, "nan")
            .when(value.endswith(":"), "number")
            .otherwise("other")
        )
        return F.struct(_untag_string(key).alias("field"), kind.alias("kind"))

    def classify_fields(message: Column) -> Column:
        return F.zip_with(F.map_keys(message), F.map_values(message), classify_field)

    return _parse_object(payload, "map<string, string>", classify_fields)


def _parse_object(payload: Column, schema: str, convert) -> Column:
    """Tag and parse a payload once, then apply ``convert`` to the parsed object.

    The payload is wrapped in an array, followed by a sentinel. The sentinel's untagged key cannot
    come from the payload, so finding it in the second element rules out trailing data.
    """
    text = F.try_validate_utf8(payload.cast("string"))
    tagged = F.regexp_replace(text, f"{_STRING}|{_NUMBER}", '"$2:$1"')
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(',{"end":""}]}'))
    item_schema = schema.replace("struct<", "struct<end string, ")
    parsed = F.from_json(
        wrapped, f"items array<{item_schema}>, corrupt string", _STRICT_JSON
    )

    def unwrap(envelope: Column) -> Column:
        message = F.get(envelope["items"], 0)
        sentinel = F.get(envelope["items"], 1)
        is_valid = (
            envelope["corrupt"].isNull()
            & message.isNotNull()
            & sentinel["end"].isNotNull()
        )
        return F.when(is_valid, convert(message))

    return F.transform(F.array(parsed), unwrap)[0]


def _untag_string(tagged: Column) -> Column:
    return F.substr(tagged, F.lit(2))


def _read(field_name: str, tagged: Column) -> Column:
    from_string = _untag_string(tagged)
    from_number = F.substring_index(tagged, ":", 1)
    if field_name == "id":
        from_scientific = from_number.try_cast("decimal(38, 19)").try_cast("long")
        from_string = read_id(from_string)
        from_number = F.nvl(read_id(from_number), from_scientific)
    elif field_name in DECIMAL_COLUMNS:
        number = from_number.try_cast("double")
        finite_number = F.when(F.abs(number) < float("inf"), number)
        from_string = read_decimal(from_string)
        from_number = finite_number
    is_number = tagged.endswith(":") & (tagged != _TAGGED_NAN)
    return F.when(tagged.startswith(":"), from_string).when(is_number, from_number)
