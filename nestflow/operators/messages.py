"""Decode the JSON payloads of topic messages, in batch or streaming mode, and audit a topic."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestflow.functions.columns import any_of, evaluate_once, with_column_once
from nestflow.functions.json_values import (
    is_absent,
    object_entries,
    parse_strict,
    try_cast_variant,
    decode_utf8,
)
from nestflow.operators.binding import bind_objects
from nestflow.operators.joins import Dimension, lookup
from nestflow.operators.ordering import max_row_per_key, with_row_number_per_key
from nestflow.schemas import (
    FIELD_TYPES,
    READING_PAYLOAD_SCHEMA,
    READING_REQUIRED_FIELDS,
    TYPE_NAMES,
)

VALID = "valid"

# Identify a message within its topic. A redelivered message has the same partition and offset.
POSITION_COLUMNS = ("msg_partition", "msg_offset")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Select partition, offset, ``schema_id`` and ``msg_value``, dropping redelivered messages."""
    return messages.select(*POSITION_COLUMNS, "schema_id", "msg_value").distinct()


def decode(
    messages: DataFrame, schema: StructType, required_fields: Sequence[str] = ()
) -> DataFrame:
    """Decode ``msg_value``, adding a ``verdict`` and, for valid messages, the fields of ``schema``.

    The verdict is the first matching status of 'no_value', 'bad_json' (not a UTF-8 JSON object),
    'bad_type', 'missing_field' and 'valid'.
    """
    record = F.col("record")
    verdict = (
        F.when(F.col("msg_value").isNull(), "no_value")
        .when(record.isNull(), "bad_json")
        .when(~F.col("fits"), "bad_type")
        .when(
            any_of(record[name].isNull() for name in required_fields), "missing_field"
        )
        .otherwise(VALID)
    )
    fields = {
        name: F.when(F.col("verdict") == VALID, record[name]) for name in schema.names
    }
    parsed_df = bind_objects(messages, decode_utf8(F.col("msg_value")), schema)
    return (
        parsed_df.withColumn("verdict", verdict)
        .withColumns(fields)
        .drop("record", "fits")
    )


def decode_live_readings(messages: DataFrame) -> DataFrame:
    """Decode valid messages into readings, using the message timestamp as ``received_at``."""
    valid_df = decode(messages, READING_PAYLOAD_SCHEMA, READING_REQUIRED_FIELDS).filter(
        F.col("verdict") == VALID
    )
    return valid_df.select(
        *READING_PAYLOAD_SCHEMA.names, F.col("msg_time").alias("received_at")
    )


def _finding(verdict: str, bad_field: Column | None = None) -> Column:
    bad_field = F.lit(None).cast("string") if bad_field is None else bad_field
    return F.struct(F.lit(verdict).alias("verdict"), bad_field.alias("bad_field"))


def _is_mistyped(spec: Column, value: Column) -> Column:
    return ~is_absent(value) & any_of(
        (spec["data_type"] == type_name) & try_cast_variant(value, data_type).isNull()
        for type_name, data_type in FIELD_TYPES.items()
    )


def _is_missing(spec: Column, value: Column) -> Column:
    return spec["required"] & is_absent(value)


def _validate_payload_fields(payload: Column) -> Column:
    """Validate a payload, given as a map of variants, against its ``field_specs``."""

    def first_invalid_field(is_invalid: Callable[[Column, Column], Column]) -> Column:
        invalid_specs = F.filter(
            "field_specs", lambda spec: is_invalid(spec, payload[spec["name"]])
        )
        return F.get(invalid_specs, 0)["name"]

    mistyped = first_invalid_field(_is_mistyped)
    missing = first_invalid_field(_is_missing)
    return (
        F.when(payload.isNull(), _finding("bad_json"))
        .when(mistyped.isNotNull(), _finding("bad_type", mistyped))
        .when(missing.isNotNull(), _finding("missing_field", missing))
        .otherwise(_finding(VALID))
    )


def _versions(registry: DataFrame, reader_schema: StructType) -> Dimension:
    """Build a lookup of each version's required fields and whether ``reader_schema`` covers its checks."""

    def is_covered(spec: Column) -> Column:
        always_valid = (spec["data_type"] == "STRING") & ~spec["required"]
        return always_valid | any_of(
            (spec["name"] == field.name)
            & (spec["data_type"] == TYPE_NAMES[field.dataType])
            for field in reader_schema
        )

    required = F.filter("field_specs", lambda spec: spec["required"])["name"].alias(
        "_required"
    )
    covered = F.forall("field_specs", is_covered).alias("_covered")
    return Dimension(
        registry.select("schema_id", "field_specs", required, covered), "schema_id"
    )


def decode_with_registry(
    messages: DataFrame, registry: DataFrame, reader_schema: StructType
) -> DataFrame:
    """Decode like :func:`decode`, validating each message against the schema for its ``schema_id``.

    Adds the verdict 'unknown_schema', checked after 'no_value'. ``bad_field`` is the first mistyped
    or missing field. A ``reader_schema`` field is null if the writer schema does not declare it.

    The registry is joined, so the query plan is the same for any number of versions. The slower
    per-field validation runs only when parsing with ``reader_schema`` cannot prove a message valid.
    """
    text = decode_utf8(F.col("msg_value"))
    record = F.col("record")
    missing_required = any_of(
        record[n].isNull() & F.array_contains("_required", n)
        for n in reader_schema.names
    )
    validation_result = (
        F.when(F.col("msg_value").isNull(), _finding("no_value"))
        .when(F.col("field_specs").isNull(), _finding("unknown_schema"))
        .when(F.col("_covered") & F.col("fits") & ~missing_required, _finding(VALID))
        .otherwise(
            evaluate_once(object_entries(parse_strict(text)), _validate_payload_fields)
        )
    )

    def get_field_if_declared(name: str) -> Column:
        is_available = (F.col("_finding.verdict") == VALID) & F.array_contains(
            "field_specs.name", name
        )
        return F.when(is_available, record[name]).alias(name)

    df = lookup(
        bind_objects(messages, text, reader_schema), _versions(registry, reader_schema)
    )
    df = with_column_once(df, "_finding", validation_result)
    return df.select(
        *messages.columns,
        "_finding.*",
        *map(get_field_if_declared, reader_schema.names)
    )


def check_latest_schema_compatibility(
    messages: DataFrame, registry: DataFrame
) -> DataFrame:
    """Validate each message against the latest schema version of its subject.

    Returns the count of ``messages`` per ``subject``, writer ``version_no``, ``verdict`` and
    ``bad_field``. Messages with an unknown schema have no subject and are excluded.
    """
    versions_df = registry.select("schema_id", "subject", "version_no")
    latest_df = max_row_per_key(versions_df, ["subject"], ["version_no", "schema_id"])
    upgrades_df = versions_df.join(
        latest_df.selectExpr("subject", "schema_id AS newest_id"), "subject"
    )
    matched_df = lookup(messages, Dimension(upgrades_df, "schema_id")).dropna(
        subset="newest_id"
    )
    upgraded_df = matched_df.withColumn("schema_id", F.col("newest_id"))
    return (
        decode_with_registry(upgraded_df, registry, READING_PAYLOAD_SCHEMA)
        .groupBy("subject", "version_no", "verdict", "bad_field")
        .agg(F.count("*").alias("messages"))
    )


def find_contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the contiguous offset ranges per partition, each with its count of ``redeliveries``.

    Gaps between the ranges of a partition indicate lost messages.
    """
    deliveries_df = messages.groupBy(*POSITION_COLUMNS).count()
    numbered_df = with_row_number_per_key(
        deliveries_df, ["msg_partition"], ["msg_offset"], "place"
    )
    ranges = numbered_df.groupBy(
        "msg_partition", (F.col("msg_offset") - F.col("place")).alias("run")
    )
    return ranges.agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(F.col("count") - 1).alias("redeliveries"),
    ).drop("run")
