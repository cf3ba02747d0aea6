"""Streaming sources for folders and stored tables. For Kafka topics, see :mod:`nestflow.topic`."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestflow.operators.binding import bind_objects
from nestflow.scratch import new_folder
from nestflow.session import get_shuffle_partitions
from nestflow.sources.dataset import read_table, table_path
from nestflow.sources.files import JSON_LINE_END, read_lines
from nestflow.sources.inference import (
    sanitize_column_names,
    infer_schema,
    to_parquet_compatible_schema,
)
from nestflow.storage import locate

REPLAY_BATCHES = 3
MIN_ROWS_PER_FILE = 10_000

# Approximate limit on the on-disk bytes a micro-batch reads per shuffle partition.
BATCH_BYTES_PER_PARTITION = 32 * 1024 * 1024

# Holds a record's raw text if any value does not match its column type; otherwise null.
CORRUPT_RECORD_COLUMN = "_misfit_line"


def read_json_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    as_text: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Stream JSON objects from a folder of NDJSON files, processing each file once.

    If ``schema`` is omitted, it is inferred from the existing files. A later value that does not
    match its column type becomes null, and the record's raw text is kept in ``_misfit_line``. Keys
    in ``as_text`` are inferred as strings regardless of the initial data, so they accept any value.
    """
    if schema is None:
        schema = to_parquet_compatible_schema(
            infer_schema(read_lines(spark, path), as_text)
        )
    lines = spark.readStream.options(**options).text(
        path, lineSep=JSON_LINE_END, recursiveFileLookup=True
    )
    return (
        bind_objects(lines, F.col("value"), schema)
        .filter(F.col("record").isNotNull())
        .select("record.*", F.when(~F.col("fits"), F.col("value")))
        .toDF(*sanitize_column_names(schema), CORRUPT_RECORD_COLUMN)
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches, more if it is large.

    A table with enough files is streamed in place. Otherwise it is first rewritten to a scratch
    folder, split into enough files to give each batch several tasks.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if locate(spark, path).footprint().files < 2 * n_batches:
        rows_per_batch = math.ceil(df.count() / n_batches)
        n_tasks = max(
            1, min(get_shuffle_partitions(spark), rows_per_batch // MIN_ROWS_PER_FILE)
        )
        path = new_folder(spark, name)
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / n_tasks)
        ).parquet(path)
    file_stats = locate(spark, path).footprint()
    min_batches = file_stats.size / (
        BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    )
    files_per_batch = max(1, round(file_stats.files / max(n_batches, min_batches)))
    reader = spark.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
