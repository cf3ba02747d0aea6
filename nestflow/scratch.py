"""Working space under ``spark.checkpoint.dir``, the folder that all executors share.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive a lost
executor, and their file sizes give Spark true statistics for its choice of join. Every caller
gets a fresh folder. Nothing is overwritten, and only :func:`temporary_stages` removes anything.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nestflow.session import runs_in_one_process
from nestflow.storage import locate

_TEMPORARY_FOLDER: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared scratch root. Only local mode may fall back to a temporary directory."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nestflow-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a unique name that is valid for directories, databases and tables."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared storage without creating it."""
    return f"{shared_root(spark)}/nestflow/{unique_name(label)}"


def _new_staging_path(spark: SparkSession) -> str:
    temp_path = _TEMPORARY_FOLDER.get()
    return (
        f"{temp_path}/{unique_name('stage')}"
        if temp_path
        else new_folder(spark, "stage")
    )


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[str]:
    """Stage data materialized within the block in a temporary directory that is deleted on exit.

    Yields a path outside that directory, where the block can materialize its final result.
    """
    result_path = _new_staging_path(spark)
    temp_path = new_folder(spark, "temporary")
    temp_dir = locate(spark, temp_path)
    temp_dir.make_folder()
    token = _TEMPORARY_FOLDER.set(temp_path)
    try:
        yield result_path
    finally:
        _TEMPORARY_FOLDER.reset(token)
        temp_dir.remove_folder()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it to Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = path or _new_staging_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, path: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate ``aggregates`` during the write, without an extra scan."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(df.observe(observation, *metric_columns), path)
    return materialized_df, observation.get


def materialize_and_count(
    df: DataFrame, path: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows during the write."""
    materialized_df, metrics = materialize_with_metrics(df, path, count=F.count("*"))
    return materialized_df, metrics["count"]
