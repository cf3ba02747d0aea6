"""Helpers for managing Spark catalog databases and tables and for running SQL."""

from collections.abc import Mapping, Sequence
from itertools import takewhile
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from nestflow.functions.columns import quoted, sql_string
from nestflow.schemas import FIELD_TYPES, TYPE_NAMES
from nestflow.scratch import new_folder, unique_name
from nestflow.storage import locate

# Concurrent loads often try to create the same database.
_CREATE_DATABASE_LOCK = Lock()


class SchemaMismatchError(ValueError):
    """Raised when a table's columns do not match the expected schema."""


def location_clause(spark: SparkSession, path: str) -> str:
    """Build a fully qualified LOCATION clause, as relative paths resolve against the warehouse."""
    return f"LOCATION {sql_string(locate(spark, path).qualified())}"


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. The location defaults to the warehouse."""
    location_sql = location_clause(spark, location) if location else ""
    with _CREATE_DATABASE_LOCK:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} {location_sql}")


def create_unique_database(spark: SparkSession) -> str:
    """Create a uniquely named database in the shared directory and return its name."""
    name = unique_name("nestflow")
    ensure_database(spark, name, new_folder(spark, "tables"))
    return name


def qualify_with_new_database(spark: SparkSession, table_name: str) -> str:
    """Create a new database and return ``table_name`` qualified with it."""
    return f"{create_unique_database(spark)}.{table_name}"


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    max_lengths: Mapping[str, int] | None = None,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> None:
    """Create a Parquet table, or validate an existing table's schema without modifying its data.

    ``max_lengths`` sets VARCHAR limits, so longer values are rejected. If ``location`` is given,
    the table is external and reads the files there without copying them.
    """
    varchar_limits = max_lengths or {}
    nullable_schema = schema.toNullable()
    columns_ddl = ", ".join(
        (
            f"{quoted(field.name)} VARCHAR({varchar_limits[field.name]})"
            if field.name in varchar_limits
            else StructType([field]).toDDL()
        )
        for field in nullable_schema
    )
    clauses = [f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet"]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    if location:
        clauses.append(location_clause(spark, location))
    if not spark.catalog.tableExists(table):
        spark.sql(" ".join(clauses))
        return

    expected = {field.name: field.dataType.simpleString() for field in schema}
    expected |= {name: f"varchar({limit})" for name, limit in varchar_limits.items()}
    describe_rows = spark.sql(f"DESCRIBE TABLE {table}").collect()
    actual = {
        row.col_name: row.data_type
        for row in takewhile(lambda row: row.data_type, describe_rows)
    }
    if actual != expected:
        raise SchemaMismatchError(f"{table} has the columns {actual}, not {expected}")


def default_location(spark: SparkSession, table: str) -> str:
    """Return the catalog's default location for a new table."""
    database, _, table_name = table.rpartition(".")
    describe_df = spark.sql(
        f"DESCRIBE DATABASE {database or spark.catalog.currentDatabase()}"
    )
    return f"{dict(describe_df.collect())['Location']}/{table_name}"


def table_location(spark: SparkSession, table: str) -> str:
    """Return a table's storage location."""
    describe_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return [row.data_type for row in describe_rows if row.col_name == "Location"][-1]


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's properties."""
    return {
        row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    }


def set_table_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    """Set a table property."""
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ({sql_string(key)} = {sql_string(value)})"
    )


def build_field_spec(name: str, schema: StructType) -> dict[str, Any]:
    """Convert a flat schema to the field spec that a serving store uses to create a table."""
    return {
        "schemaName": name,
        "dimensionFieldSpecs": [
            {"name": field.name, "dataType": TYPE_NAMES[field.dataType]}
            for field in schema
        ],
    }


def ensure_table_from_spec(
    spark: SparkSession, database: str, spec: Mapping[str, Any]
) -> str:
    """Call :func:`ensure_table` for a field spec and return the qualified table name."""
    fields = spec["dimensionFieldSpecs"]
    schema = StructType(
        [StructField(f["name"], FIELD_TYPES[f["dataType"]]) for f in fields]
    )
    table = f"{database}.{quoted(spec['schemaName'])}"
    ensure_table(spark, table, schema)
    return table


def run_sql(
    spark: SparkSession,
    statement: str,
    database: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL with ``:name`` parameters, resolving unqualified table names in ``database``.

    The session's current database is restored afterwards.
    """
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database or previous_database)
    try:
        return spark.sql(statement, dict(parameters or {}))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
