"""Read tables from a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from nestflow.schemas import TABLE_SCHEMAS
from nestflow.session import get_shuffle_partitions
from nestflow.storage import locate

# Minimum compressed input size that justifies a separate parsing task.
PARSE_BYTES_PER_TASK = 128 * 1024

# Default Parquet row group size. Larger files have several row groups and already split across tasks.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition a scan of ``path`` ahead of expensive per-row work, such as JSON or text parsing.

    Parquet files split only at row group boundaries, so a table that fits in one row group would
    leave most cores idle. Such tables are repartitioned evenly. Larger tables are never shuffled.
    """
    spark = df.sparkSession
    usage = locate(spark, path).footprint()
    num_partitions = min(
        get_shuffle_partitions(spark), usage.size // PARSE_BYTES_PER_TASK
    )
    should_repartition = (
        usage.size <= ROW_GROUP_BYTES and num_partitions > 2 * usage.files
    )
    return df.repartition(num_partitions) if should_repartition else df


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and apply :func:`repartition_for_parsing`."""
    return repartition_for_parsing(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )
