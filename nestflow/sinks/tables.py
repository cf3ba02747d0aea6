"""Write to catalog tables.

Plain Parquet has no transactions, so an in-place overwrite loses data if the job fails midway.
Atomic writes therefore go to a new directory first and are committed by updating the location in
the catalog. No files are deleted here, so concurrent readers are unaffected; a retention job can
use :func:`list_superseded_folders` to find directories to clean up.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.catalog import (
    SchemaMismatchError,
    location_clause,
    table_location,
    table_properties,
)
from nestflow.functions.columns import quoted
from nestflow.scratch import unique_name
from nestflow.sinks.layout import repartition_for_write
from nestflow.storage import locate

BATCH_COLUMN = "batch_id"
SHARD_COLUMN = "shard"

ROWS_PER_SHARD = 50_000_000
MIN_SHARDS = 4
MAX_SHARDS = 4096

_SHARD_BY_PROPERTY = "nestflow.shardBy"
_VERSIONS_FOLDER = "_versions"


def append_by_name(df: DataFrame, table: str) -> None:
    """Append rows to a table without deduplicating. Columns are matched by name, not position."""
    columns = df.sparkSession.table(table).columns
    if sorted(columns) != sorted(df.columns):
        raise SchemaMismatchError(
            f"{table} has the columns {columns}, not {df.columns}"
        )
    df.select(*map(quoted, columns)).write.insertInto(table)


def _versions_folder(spark: SparkSession, table: str) -> str:
    """Return the versions directory under the table's original location.

    Scans ignore it because of its leading underscore.
    """
    table_root = table_location(spark, table).partition(f"/{_VERSIONS_FOLDER}/")[0]
    return f"{table_root}/{_VERSIONS_FOLDER}"


def new_version_folder(spark: SparkSession, table: str) -> str:
    """Return a unique directory path for a new version of the table's data."""
    return f"{_versions_folder(spark, table)}/{unique_name('v')}"


def list_superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List the version directories whose files the table no longer references.

    They are safe to delete once all in-flight queries and writes have finished.
    """
    versions_dir = _versions_folder(spark, table)
    version_names = locate(spark, versions_dir).visible_names()
    spark.catalog.refreshTable(table)
    paths = (
        file.partition(f"/{_VERSIONS_FOLDER}/")[2]
        for file in spark.table(table).inputFiles()
    )
    active_versions = {path.partition("/")[0] for path in paths}
    return [
        f"{versions_dir}/{name}"
        for name in version_names
        if name not in active_versions
    ]


def partition_numbers(spark: SparkSession, table: str) -> list[int]:
    """Return the sorted partition values of a table partitioned by a single integer column."""
    partitions = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return sorted(int(row.partition.partition("=")[2]) for row in partitions)


def overwrite_table(df: DataFrame, table: str, version_dir: str | None = None) -> None:
    """Atomically overwrite an unpartitioned table. ``df`` may read from the same table."""
    spark = df.sparkSession
    version_dir = version_dir or new_version_folder(spark, table)
    df.to(spark.table(table).schema).write.parquet(version_dir)
    spark.sql(f"ALTER TABLE {table} SET {location_clause(spark, version_dir)}")


def _write_batch_files(df: DataFrame, table: str) -> str:
    """Write a batch to a new version directory and return its ``LOCATION`` clause."""
    spark = df.sparkSession
    version_dir = new_version_folder(spark, table)
    df.to(spark.table(table).drop(BATCH_COLUMN).schema).write.parquet(version_dir)
    return location_clause(spark, version_dir)


def append_batch_if_absent(df: DataFrame, table: str, batch_id: int) -> bool:
    """Add ``df`` as a ``batch_id`` partition unless it already exists. Return True if added."""
    spark = df.sparkSession
    partition = f"PARTITION ({BATCH_COLUMN} = {batch_id:d})"
    if spark.sql(f"SHOW PARTITIONS {table} {partition}").collect():
        return False
    spark.sql(f"ALTER TABLE {table} ADD {partition} {_write_batch_files(df, table)}")
    return True


def overwrite_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Atomically overwrite an existing batch partition. ``df`` may read from the same table."""
    partition = f"PARTITION ({BATCH_COLUMN} = {batch_id:d})"
    df.sparkSession.sql(
        f"ALTER TABLE {table} {partition} SET {_write_batch_files(df, table)}"
    )


def choose_shard_count(row_count: int) -> int:
    """Return the number of shards to use for a table with ``row_count`` rows."""
    return max(MIN_SHARDS, min(MAX_SHARDS, row_count // ROWS_PER_SHARD))


def create_sharded_table(
    df: DataFrame, table: str, shard_key_expr: str, num_shards: int
) -> None:
    """Create a table whose shards can be rewritten independently.

    ``shard_key_expr`` is a SQL expression that maps a row's key to a non-null integer. That value
    modulo ``num_shards`` is the shard ID. The sharding expression is stored as a table property so
    that all subsequent writers shard consistently.
    """
    shard_by = f"CAST(pmod({shard_key_expr}, {num_shards:d}) AS INT)"
    sharded_df = repartition_for_write(
        df.withColumn(SHARD_COLUMN, F.expr(shard_by)), F.col(SHARD_COLUMN), num_shards
    )
    writer = sharded_df.writeTo(table).using("parquet").partitionedBy(SHARD_COLUMN)
    writer.tableProperty(_SHARD_BY_PROPERTY, shard_by).create()


def read_sharded_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a sharded table without its shard column."""
    return spark.table(table).drop(SHARD_COLUMN)


def rewrite_shards(
    table: str,
    changes: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    all_shards: bool = False,
) -> list[int]:
    """Apply ``transform`` to the shards containing the keys in ``changes`` and overwrite them.

    Other shards are neither read nor written unless ``all_shards`` is set. Each shard is swapped
    atomically and each key belongs to one shard, so a failure never leaves a key partially updated
    and an idempotent ``transform`` is safe to retry. Returns the IDs of the rewritten shards.
    """
    spark = changes.sparkSession
    shard_expr = F.expr(table_properties(spark, table)[_SHARD_BY_PROPERTY])
    existing_shards = set(partition_numbers(spark, table))
    affected_shards = {
        shard_id for (shard_id,) in changes.select(shard_expr).distinct().collect()
    }
    if all_shards:
        affected_shards |= existing_shards
    if not affected_shards:
        return []

    current_df = (
        spark.table(table)
        .filter(F.col(SHARD_COLUMN).isin(affected_shards))
        .drop(SHARD_COLUMN)
    )
    updated_df = (
        transform(current_df).to(current_df.schema).withColumn(SHARD_COLUMN, shard_expr)
    )
    version_dir = new_version_folder(spark, table)
    repartition_for_write(
        updated_df, F.col(SHARD_COLUMN), len(affected_shards)
    ).write.partitionBy(SHARD_COLUMN).parquet(version_dir)
    for shard_id in sorted(affected_shards):
        partition = f"PARTITION ({SHARD_COLUMN} = {shard_id})"
        location = location_clause(spark, f"{version_dir}/{SHARD_COLUMN}={shard_id}")
        alter_clause = (
            f"{partition} SET" if shard_id in existing_shards else f"ADD {partition}"
        )
        spark.sql(f"ALTER TABLE {table} {alter_clause} {location}")
    return sorted(affected_shards)


def _bucket_id(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.hash(*keys), F.lit(num_buckets))


def write_bucketed(
    df: DataFrame, table: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Create a table bucketed by ``keys`` and sorted by them within each file."""
    writer = repartition_for_write(
        df, _bucket_id(keys, num_buckets), num_buckets
    ).write.format("parquet")
    writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(table)


def read_without_bucketing(spark: SparkSession, table: str) -> DataFrame:
    """Read a bucketed table as plain Parquet, for aggregations on its bucket key.

    A bucketed scan assigns each bucket to one task. This avoids a shuffle in joins, but the most
    skewed key determines the runtime. Partial aggregation leaves little data to shuffle anyway.
    """
    return spark.read.schema(spark.table(table).schema).parquet(
        table_location(spark, table)
    )
