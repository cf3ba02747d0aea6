"""Strict JSON parsing into Spark variants, and rules for casting JSON values to declared types.

Null is valid for every type. Integer types accept in-range numbers without quotes, a fraction or
an exponent. Timestamps accept ISO 8601 instants. Strings accept any value: non-string values are
read as their JSON text.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType

from nestflow.functions.columns import is_true, evaluate_once, quoted
from nestflow.functions.times import parse_instant

# Spark's JSON parsers ignore trailing content after the first value. Parsing
# ``[text, END_SENTINEL]`` and finding the sentinel at index 1 verifies that the text is exactly one
# complete value. The sentinel is randomly generated per process, so input cannot spoof it.
END_SENTINEL = f"end_{uuid.uuid4().hex}"

# Writer options that preserve null fields and microseconds, and format TIMESTAMP_NTZ values as UTC.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``[text, END_SENTINEL]`` as a variant. Use :func:`in_frame` to extract values."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_SENTINEL}"]')))


def _has_end_sentinel(frame: Column) -> Column:
    return is_true(F.try_variant_get(frame, "$[1]", "string") == END_SENTINEL)


def in_frame(frame: Column, path: str = "$") -> Column:
    """Extract ``path`` from sentinel-wrapped JSON; null unless the input was exactly one value."""
    value = F.try_variant_get(frame, "$[0]" + path.removeprefix("$"), "variant")
    return F.when(_has_end_sentinel(frame), value)


def parse_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value."""
    return evaluate_once(parse_with_sentinel(text), in_frame)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value."""
    return _has_end_sentinel(parse_with_sentinel(text))


def starts_with_json_object(text: Column) -> Column:
    """Check whether the text starts with ``{``, ignoring leading JSON whitespace."""
    return text.rlike(r"\A[ \t\r\n]*\{")


def object_entries(value: Column) -> Column:
    """Cast a variant object to a map of variants, returning null for non-objects."""
    return value.try_cast("map<string, variant>")


def array_elements(value: Column) -> Column:
    """Cast a variant array to an array of variants, returning null for non-arrays."""
    return value.try_cast("array<variant>")


def is_absent(value: Column) -> Column:
    """Check whether a variant is SQL NULL or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def try_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant, or return null. Only integers and timestamps override Spark's cast rules."""
    if isinstance(data_type, IntegralType):
        return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return parse_instant(value.try_cast("string"))
    return value.try_cast(data_type)


def row_as_json(*columns: str) -> Column:
    """Serialize columns (default: all) to a JSON line with null fields and unescaped accents."""
    return F.to_json(
        F.struct(*map(quoted, columns)) if columns else F.struct("*"), WRITE_OPTIONS
    )
