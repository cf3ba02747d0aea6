"""Write readings to a date-partitioned lake table and compact the small files left by batches."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.catalog import ensure_table, location_clause, table_location
from nestflow.functions.columns import quoted, sql_string
from nestflow.scratch import new_folder
from nestflow.sinks.files import write_lake
from nestflow.sinks.tables import new_version_folder
from nestflow.storage import locate, publish

# Each task writes about this many full files per partition, plus one for the remaining rows.
FILES_PER_TASK = 8

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_clause(column: str, value: str) -> str:
    return f"PARTITION ({quoted(column)} = {sql_string(value)})"


def write_daily_batches(readings: DataFrame, table: str) -> None:
    """Create a lake table partitioned by ``observed_day``, simulating daily batch loads.

    Each file holds a single ``received_at`` date. One job writes all batches to staging
    subdirectories, and the files are then moved into their partitions.
    """
    spark = readings.sparkSession
    staging_dir = new_folder(readings.sparkSession, "deliveries")
    dated_df = readings.withColumn("observed_day", F.to_date("observed_at"))
    ensure_table(spark, table, dated_df.schema, partition_by=["observed_day"])
    write_lake(
        dated_df.withColumn("day", F.to_date("received_at")),
        staging_dir,
        ["observed_day", "day"],
    )
    table_dir = table_location(spark, table)
    for day_dir in locate(spark, staging_dir).visible_names():
        locate(spark, f"{table_dir}/{day_dir}").make_folder()
    for uri in spark.read.schema(readings.schema).parquet(staging_dir).inputFiles():
        day_dir, batch_dir, name = uri.split("/")[-3:]
        publish(
            spark,
            unquote(uri),
            f"{table_dir}/{day_dir}/{batch_dir.partition('=')[2]}-{name}",
        )
    spark.catalog.recoverPartitions(table)


def compact_lake(
    spark: SparkSession, table: str, column: str, max_rows: int
) -> list[str]:
    """Compact the files of a Parquet table partitioned by ``column``.

    A partition that needs k files of ``max_rows`` rows is skipped if it has fewer than 2k files and
    none is empty or oversized. The rest are rewritten in one job, and each partition's location is
    swapped atomically, so an interruption never loses or duplicates rows.

    Returns the replaced directories, which are retained for in-flight queries.
    """
    spark.catalog.refreshTable(table)
    lake_df = spark.table(table)
    file_path = F.col("_metadata.file_path")
    value = F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION)).alias(
        "value"
    )
    file_stats_df = lake_df.groupBy(value, file_path.alias("path")).count()
    partition_stats_df = file_stats_df.groupBy("value").agg(
        F.sum("count"),
        F.max("count"),
        F.count("*"),
        F.regexp_extract(F.min("path"), "(.*)/", 1),
    )
    to_compact, replaced_dirs = [], []
    for (
        name,
        rows,
        largest_file_rows,
        nonempty_files,
        uri,
    ) in partition_stats_df.collect():
        target_files = math.ceil(rows / max_rows)
        partition_dir = unquote(uri)
        has_empty_file = locate(spark, partition_dir).footprint().files > nonempty_files
        if (
            largest_file_rows > max_rows
            or nonempty_files >= 2 * target_files
            or has_empty_file
        ):
            to_compact.append(
                (name, len(to_compact), math.ceil(target_files / FILES_PER_TASK))
            )
            replaced_dirs.append(partition_dir)
    if not to_compact:
        return []

    # Safe to broadcast: the plan has one row per partition and is already in driver memory.
    plan_df = F.broadcast(
        spark.createDataFrame(to_compact, "_value string, _number int, _lanes long")
    )
    rows = lake_df.filter(value.isin([name for name, _, _ in to_compact]))
    rows = rows.withColumn("_lot", F.xxhash64(file_path, "_metadata.row_index"))
    salted_df = rows.join(plan_df, value == F.col("_value"))
    salted_df = salted_df.repartition("_number", F.pmod("_lot", "_lanes"))
    target_dir = new_version_folder(spark, table)
    writer = salted_df.select(
        *map(quoted, lake_df.drop(column).columns), "_number"
    ).write
    writer.option("maxRecordsPerFile", max_rows).partitionBy("_number").parquet(
        target_dir
    )
    for name, partition_index, _ in to_compact:
        location_sql = location_clause(spark, f"{target_dir}/_number={partition_index}")
        spark.sql(
            f"ALTER TABLE {table} {_partition_clause(column, name)} SET {location_sql}"
        )
    return replaced_dirs
