"""Predefined jobs and reports over a data directory.

A plan is a function ``(spark, data_dir) -> DataFrame`` that wires the library's sources,
operators and sinks to the tables in :data:`nestflow.schemas.TABLE_SCHEMAS`. Any output is written
to a new database or directory under ``spark.checkpoint.dir``, so runs are isolated.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries for the tests.
"""
