"""Tests for JSON schema binding against a pure Python reference implementation."""

import json
import re
from datetime import UTC, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from nestflow.operators.binding import bind_arrays, bind_objects, with_json_paths
from nestflow.schemas import INT, LONG, TEXT, TIMESTAMP, build_struct
from tests.odd_rows import INVALID_TIMESTAMPS, INVALID_INTS, INVALID_JSON_OBJECTS
from tests.support import make_df

FLAT_SCHEMA = build_struct(n=INT, big=LONG, text=TEXT, time=TIMESTAMP)
NESTED_SCHEMA = build_struct(
    text=TEXT, parts=ArrayType(build_struct(n=INT, inner=build_struct(n=INT)))
)

TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)

# Deliberately malformed JSON that lenient parsers accept.
MALFORMED_JSON = [
    '{"n": 1,}',
    '{"x": NaN}',
    '{"x": -Infinity}',
    '{"x": "\t"}',
    '{"x": +1}',
    "{n: 1}",
]


class TypeMismatchError(Exception):
    pass


def load(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return TypeMismatchError


def convert_value(value, data_type):
    if value is None:
        return None
    if data_type == TEXT:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if data_type in (INT, LONG) and type(value) is int:
        limit = 2**31 if data_type == INT else 2**63
        if -limit <= value < limit:
            return value
    if (
        data_type == TIMESTAMP
        and isinstance(value, str)
        and TIMESTAMP_PATTERN.fullmatch(value)
    ):
        try:
            return datetime.fromisoformat(value).astimezone(UTC).replace(tzinfo=None)
        except ValueError:
            pass
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: convert_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [convert_value(element, data_type.elementType) for element in value]
    raise TypeMismatchError


def convert_or_null(value, data_type):
    try:
        return convert_value(value, data_type)
    except TypeMismatchError:
        return None


def json_objects(**fields):
    return st.fixed_dictionaries({}, optional=fields)


def with_edge_cases(strategy):
    return st.one_of(
        strategy, strategy.map(lambda value: value), st.none(), edge_case_values
    )


def damaged(values):
    """Yield valid and deliberately corrupted JSON encodings of each value."""
    for value in values:
        text = json.dumps(value, ensure_ascii=len(str(value)) % 2 == 0)
        yield from (
            text,
            f" {text}\r\n",
            text[:-1],
            text[1:],
            text + text,
            f"{text},{text}",
        )


edge_case_values = st.sampled_from(
    [value for value in INVALID_INTS if value != 1e20] + [{}, [], [None]]
)
integers = st.integers(-(2**31), 2**31 - 1)
timestamps = st.builds(
    lambda time, zone: time.isoformat() + zone,
    st.datetimes(datetime(1500, 1, 1), datetime(2500, 1, 1)),
    st.sampled_from(["Z", "+00:00", "-03:00", "+05:45", "+14:00"]),
)
flat_objects = json_objects(
    n=with_edge_cases(integers),
    N=integers,
    big=with_edge_cases(st.integers(-(2**64), 2**64)),
    text=with_edge_cases(st.text()),
    time=st.one_of(timestamps, st.sampled_from(INVALID_TIMESTAMPS)),
)
parts = json_objects(
    n=with_edge_cases(integers), inner=with_edge_cases(json_objects(n=integers))
)
nested_arrays = with_edge_cases(
    st.lists(
        json_objects(
            text=st.text(), parts=with_edge_cases(st.lists(with_edge_cases(parts)))
        )
    )
)

few_large_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def collect_bound_rows(spark, json_strings, bind_fn, schema):
    df = make_df(spark, [(text,) for text in json_strings], "json string")
    return [
        row.asDict(recursive=True)
        for row in bind_fn(df, F.col("json"), schema).collect()
    ]


@few_large_examples
@given(st.lists(flat_objects, min_size=80))
def test_bind_objects_converts_fields_independently(spark, values):
    for row in collect_bound_rows(
        spark,
        [*damaged(values), *INVALID_JSON_OBJECTS, *MALFORMED_JSON],
        bind_objects,
        FLAT_SCHEMA,
    ):
        value, record = load(row["json"]), None
        if isinstance(value, dict):
            record = {
                f.name: convert_or_null(value.get(f.name), f.dataType)
                for f in FLAT_SCHEMA
            }
        matches_schema = convert_or_null(value, FLAT_SCHEMA) is not None
        assert row == {"json": row["json"], "record": record, "fits": matches_schema}


@few_large_examples
@given(st.lists(nested_arrays, min_size=40))
def test_bind_arrays_returns_null_if_any_element_is_invalid(spark, values):
    for row in collect_bound_rows(
        spark,
        [*damaged(values), *INVALID_JSON_OBJECTS, "[{},]"],
        bind_arrays,
        NESTED_SCHEMA,
    ):
        value = load(row["json"])
        records = convert_or_null(value, ArrayType(NESTED_SCHEMA))
        if records and None in records:
            records = None
        assert row == {
            "json": row["json"],
            "records": records,
            "is_json": value is not TypeMismatchError,
        }


def test_type_mismatch_nulls_only_the_affected_json_path(spark):
    json_strings = [
        '{"a": {"n": 1}, "tags": ["x"]}',
        '{"a": {"n": "1"}, "tags": [2]}',
        '{"a": 1',
        None,
    ]
    df = make_df(spark, [(text,) for text in json_strings], "json string")
    paths = {"n": ("$.a.n", INT), "tag": ("$.tags[0]", TEXT)}
    actual = with_json_paths(df, F.col("json"), paths).drop("json").collect()
    assert actual == [(1, "x"), (None, "2"), (None, None), (None, None)]


def test_bind_objects_rejects_json_wrapper_injection(spark):
    # Synthetic inputs that try to close the binder's JSON wrapper early.
    injection_payloads = [
        '{"level":"a"},null],"closed":true} junk',
        '{"level":"b"},"__nestflow_end_of_text__"',
        '{"level":"c"},"value":{}',
        '{"level":"d"}},"other":{"value":{}',
        '{"level":"e"}}}',
    ]
    df = make_df(spark, [(text,) for text in injection_payloads], "json string")
    bound_df = bind_objects(df, F.col("json"), build_struct(level=TEXT))
    assert set(bound_df.select("record", "fits").collect()) == {(None, False)}


def test_bind_objects_handles_strings_over_20_million_characters(spark):
    json_col = F.concat(
        F.lit('{"text": "'), F.repeat(F.lit("x"), F.col("size")), F.lit('", "n": 1}')
    )
    df = spark.range(1).selectExpr("int(id + 20000001) AS size")
    bound_df = bind_objects(df, json_col, build_struct(text=TEXT, n=INT))
    assert bound_df.select(F.length("record.text"), "fits").collect() == [
        (20_000_001, True)
    ]
