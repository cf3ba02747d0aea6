"""Helpers for building small inputs and comparing results."""

import io
import math
import re
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nestflow.schemas import TABLE_SCHEMAS

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples in column order or dicts (missing columns become null)."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(directory: Path, **rows_by_table: list) -> str:
    """Write every table as Parquet and return the directory. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_files(directory: Path, **file_contents: str) -> str:
    """Write one file per keyword argument, preserving line endings, and return the directory."""
    directory.mkdir(exist_ok=True)
    for name, text in file_contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_plan_text(df), re.MULTILINE))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""
    left = Counter(map(_non_float_sort_key, actual))
    right = Counter(map(_non_float_sort_key, expected))
    assert (
        left == right
    ), f"surplus {list(left - right)[:5]}, missing {list(right - left)[:5]}"
    for left, right in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert all(map(_values_match, left, right)), f"{tuple(left)} != {right}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(name), str(name).lower())
            for name in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual_df.collect(), expected.fetchall())
