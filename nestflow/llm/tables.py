"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from nestflow.sources.dataset import repartition_for_parsing, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_side_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``conversations``, partitioned to use all cores."""
    path = table_path(data_dir, table_name)
    return repartition_for_parsing(spark.read.parquet(path), path)
