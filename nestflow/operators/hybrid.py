"""Combine batch history and live data in a single view."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nestflow.functions.columns import quoted
from nestflow.functions.times import time_sql


def create_hybrid_view(
    spark: SparkSession,
    name: str,
    history_table: str,
    live_table: str,
    time_column: str,
    cutoff: datetime,
) -> DataFrame:
    """Create a view of ``history_table`` before ``cutoff`` and ``live_table`` from then on.

    Overlapping rows therefore appear once, and rows with a null ``time_column`` come from history
    only. The view has ``side`` ('history' or 'live') and the columns common to both tables. It
    reflects new rows as they arrive; recreate it to move the cutoff. The view is persisted in the
    catalog if ``name`` is qualified with a database, and is temporary otherwise.
    """
    live_columns = spark.table(live_table).columns
    common_columns = ", ".join(
        quoted(c) for c in spark.table(history_table).columns if c in live_columns
    )
    time_column = quoted(time_column)
    cutoff_sql = time_sql(cutoff)
    spark.sql(
        f"""CREATE OR REPLACE {"VIEW" if "." in name else "TEMPORARY VIEW"} {name} AS
        SELECT 'history' AS side, {common_columns} FROM {history_table} WHERE {time_column} < {cutoff_sql} OR {time_column} IS NULL
        UNION ALL
        SELECT 'live' AS side, {common_columns} FROM {live_table} WHERE {time_column} >= {cutoff_sql}"""
    )
    return spark.table(name)
