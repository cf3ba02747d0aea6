"""JSON lines that come without a schema.

The JSON reader's own inference adds a column for broken lines, reads an array as several records,
drops keys that hold only empty objects and refuses keys that differ in case. Inferring from
variants has none of these surprises.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from nestflow.functions.json_values import (
    is_absent,
    object_entries,
    starts_with_json_object,
    parse_strict,
)
from nestflow.operators.ordering import with_global_row_number
from nestflow.schemas import TEXT

# The type under which each kind of variant is read. Mixed kinds and mere nulls become text.
_VARIANT_TYPE_MAPPING = {
    "OBJECT": "STRUCT",
    "DECIMAL": "DOUBLE",
    "VARIANT": "STRING",
    "VOID": "STRING",
}
_KEY_OR_TYPE_PATTERN = re.compile(
    r"(?:`(?:[^`]|``)*`|\w+): |(?P<kind>[A-Z]+)(?:\(\d+,\d+\))?"
)

# A schema must fit in one process. More keys than this are data and no columns, and are refused.
MAX_COLUMNS = 10_000

# Values whose type takes more characters than this to write down are kept as JSON text.
MAX_TYPE_CHARACTERS = 10_000


def _explode_json_entries(lines: DataFrame) -> DataFrame:
    """A ``key`` and a variant ``value`` for each top-level key of each JSON object."""
    record = F.when(
        starts_with_json_object(F.col("value")), parse_strict(F.col("value"))
    )
    return lines.select(F.explode(object_entries(record)))


def infer_schema(lines: DataFrame, as_text: Sequence[str] = ()) -> StructType:
    """The schema that fits every JSON object in ``value``, its keys in code-point order.

    Each key's type is found on its own, in parallel. The keys ``as_text`` are text in any case.
    """
    kind = F.schema_of_variant_agg("value")
    bounded = F.when(F.length(kind) <= MAX_TYPE_CHARACTERS, kind).otherwise("STRING")
    kinds = dict(
        _explode_json_entries(lines).groupBy("key").agg(bounded).take(MAX_COLUMNS + 1)
    )
    if len(kinds) > MAX_COLUMNS:
        raise ValueError(
            f"The records have over {MAX_COLUMNS} keys; declare a schema for them"
        )

    def read_as(kind: str) -> DataType:
        ddl = _KEY_OR_TYPE_PATTERN.sub(
            lambda found: _VARIANT_TYPE_MAPPING.get(found["kind"], found[0]), kind
        )
        return DataType.fromDDL(ddl)

    kinds |= dict.fromkeys(as_text, "STRING")
    types = {kind: read_as(kind) for kind in set(kinds.values())}
    return StructType([StructField(key, types[kinds[key]]) for key in sorted(kinds)])


def sanitize_column_names(schema: StructType) -> list[str]:
    """Names for the keys that a table accepts: not empty, and distinct whatever their case."""
    names, taken = {}, set()
    for key in sorted(schema.names, key=lambda key: key != key.lower()):
        name = key or "_"
        while name.lower() in taken:
            name += "_"
        names[key] = name
        taken.add(name.lower())
    return [names[key] for key in schema.names]


def _is_parquet_compatible(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_parquet_compatible(data_type.elementType)
    if isinstance(data_type, StructType):
        has_usable_names = (
            bool(data_type.names)
            and sanitize_column_names(data_type) == data_type.names
        )
        return has_usable_names and all(
            _is_parquet_compatible(f.dataType) for f in data_type
        )
    return True


def to_parquet_compatible_schema(schema: StructType) -> StructType:
    """The schema with JSON text in place of nested types that a table cannot hold."""
    return StructType(
        [
            f if _is_parquet_compatible(f.dataType) else StructField(f.name, TEXT)
            for f in schema
        ]
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """The inferred schema as a table, however many keys there are.

    Gives ``column_name``, ``column_no``, ``data_type`` and ``filled``: the values that are not null
    when read under that type, which by its choice fits them all.
    """
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    kinds = _explode_json_entries(lines).select(
        "key", F.when(~is_absent(F.col("value")), kind).alias("kind")
    )
    seen = F.sort_array(F.collect_set("kind"))
    common = F.when(seen == F.lit(["BIGINT", "DOUBLE"]), "DOUBLE").otherwise("STRING")
    columns = (
        kinds.replace(_VARIANT_TYPE_MAPPING, subset="kind")
        .groupBy(F.col("key").alias("column_name"))
        .agg(
            F.lower(F.when(F.size(seen) == 1, F.get(seen, 0)).otherwise(common)).alias(
                "data_type"
            ),
            F.count("kind").alias("filled"),
        )
    )
    numbered = with_global_row_number(columns, [F.asc("column_name")], "column_no")
    return numbered.select(
        "column_name", F.col("column_no").cast("int"), "data_type", "filled"
    )
