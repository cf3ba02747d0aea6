"""Parse JSON text against a declared schema, distinguishing malformed JSON from type mismatches.

Keys are case-sensitive, missing keys are null and unknown keys are ignored. Type conversion
follows :mod:`nestflow.functions.json_values`. Valid input is parsed once; only failed input is
parsed a second time, to classify the error. All operators support streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from nestflow.functions.columns import all_of, is_true, evaluate_once, with_column_once
from nestflow.functions.json_values import (
    END_SENTINEL,
    in_frame,
    is_json,
    starts_with_json_object,
    parse_with_sentinel,
    try_cast_variant,
)
from nestflow.functions.times import parse_instant
from nestflow.schemas import TEXT, TIMESTAMP, build_struct

# Standard JSON only, with strings of any length. Spark's default limit is 20 million characters.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "fault",
}


def _parse_in_envelope(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` wrapped as ``{END_SENTINEL: {"value": text, END_SENTINEL: null}}``.

    ``from_json`` ignores trailing content and coerces an object to a single-element array. An
    envelope that must be parsed to its end prevents both. The inner object is read as a map to
    expose any extra keys injected by the input.
    """
    prefix = f'{{"{END_SENTINEL}":{{"value":'
    suffix = f',"{END_SENTINEL}":null}}}}'
    schema = build_struct(fault=TEXT, **{END_SENTINEL: MapType(TEXT, data_type)})
    return F.from_json(
        F.concat(F.lit(prefix), text, F.lit(suffix)), schema, STRICT_JSON_OPTIONS
    )


def _unwrap_value(envelope: Column) -> Column:
    return F.get(F.map_values(envelope[END_SENTINEL]), 0)


def _is_valid_single_value(envelope: Column) -> Column:
    """Check that the envelope contains exactly one value and that it matches the expected type."""
    has_expected_keys = F.map_keys(envelope[END_SENTINEL]) == F.lit(
        ["value", END_SENTINEL]
    )
    return is_true(envelope["fault"].isNull() & has_expected_keys)


def _parse(
    rows: DataFrame, text: Column, data_type: DataType
) -> tuple[DataFrame, Column, Column]:
    """Return ``rows`` with ``_parsed``, the parsed value, and whether it is valid and non-null."""
    value = _unwrap_value(F.col("_parsed"))
    rows = with_column_once(rows, "_parsed", _parse_in_envelope(text, data_type))
    return rows, value, _is_valid_single_value(F.col("_parsed")) & value.isNotNull()


def bind_objects(rows: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse ``text`` as a single JSON object, adding ``record`` and ``fits`` columns.

    ``record`` is null unless the text is a JSON object; a type mismatch nulls only the affected
    field. ``fits`` is true if the text is an object whose values all match the schema.
    """
    ts_fields = [field.name for field in schema if field.dataType == TIMESTAMP]
    raw_schema = StructType(
        [
            StructField(field.name, TEXT) if field.name in ts_fields else field
            for field in schema
        ]
    )
    rows, raw, is_valid = _parse(rows, text, raw_schema)
    fields = [
        (parse_instant(raw[name]) if name in ts_fields else raw[name]).alias(name)
        for name in schema.names
    ]
    is_object = is_valid | (starts_with_json_object(text) & is_json(text))
    rows = with_column_once(
        rows, "record", F.when(is_object, F.struct(*fields) if ts_fields else raw)
    )
    ts_valid = all_of(
        raw[name].isNull() | F.col("record")[name].isNotNull() for name in ts_fields
    )
    return rows.withColumn("fits", is_valid & ts_valid).drop("_parsed")


def bind_arrays(rows: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse ``text`` as a JSON array of objects, adding ``records`` and ``is_json`` columns.

    ``records`` is null unless every element is an object that matches the schema. ``is_json`` is
    true if the text is well-formed JSON.
    """
    rows, raw, is_valid = _parse(rows, text, ArrayType(schema))
    rows = with_column_once(
        rows, "records", F.when(is_valid & F.forall(raw, F.isnotnull), raw)
    )
    return rows.drop("_parsed").withColumn(
        "is_json", F.isnotnull("records") | is_json(text)
    )


def with_json_paths(
    rows: DataFrame, text: Column, paths: Mapping[str, tuple[str, DataType]]
) -> DataFrame:
    """Add a typed column for each ``name: (path, type)``, with paths such as ``$.tags[0]``.

    Malformed JSON nulls every added column; a missing path or type mismatch nulls only that one.
    """

    def extract_path(path: str, data_type: DataType) -> Column:
        value = in_frame(F.col("_frame"), path)
        # Variants sort keys and normalize 1.0 to 1, so extract JSON text from the original input.
        variant_type = F.schema_of_variant(value)
        raw_json = F.get_json_object(text, path)
        if isinstance(data_type, ArrayType):
            parsed = _parse_in_envelope(
                F.when(variant_type.startswith("ARRAY"), raw_json), data_type
            )
            return evaluate_once(
                parsed,
                lambda envelope: F.when(
                    _is_valid_single_value(envelope), _unwrap_value(envelope)
                ),
            )
        if data_type != TEXT:
            return try_cast_variant(value, data_type)
        is_str_or_null = variant_type.isin("STRING", "VOID")
        return F.when(is_str_or_null, try_cast_variant(value, TEXT)).when(
            ~is_str_or_null, raw_json
        )

    columns = {
        name: extract_path(*path_and_type) for name, path_and_type in paths.items()
    }
    return (
        with_column_once(rows, "_frame", parse_with_sentinel(text))
        .withColumns(columns)
        .drop("_frame")
    )
