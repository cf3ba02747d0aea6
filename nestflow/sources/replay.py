"""Replay archived input as the live sources that jobs read: an API or a directory of files.

A data directory archives the platform's raw input as tables. Replaying them runs a job on
historical input exactly as it would run in production, which is how a store is rebuilt or
backfilled. Each archived line is an independent record, so lines are written from their existing
partitions without a shuffle, and a large file is restored as multiple part files.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.scratch import new_folder
from nestflow.sources.files import BYTE_ORDER_MARK
from nestflow.storage import locate, publish
from nestflow.transport import Request, Response

# Reader options for restored CSV files, which have no header and use only LF line endings.
RESTORED_CSV_OPTIONS = {"header": False, "line_end": "\n"}


def recorded_transport(request: Request) -> Response:
    """Return a response with the ``http_status`` and ``body`` recorded in the request's row."""
    status = request.context["http_status"]
    body = request.context["body"]
    if status is None:
        raise TimeoutError(
            f"No answer from {request.url} within {request.timeout} seconds"
        )
    return Response(status, None if body is None else body.encode())


def filter_ndjson_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines of the archived NDJSON files."""
    return lines_df.filter(F.col("file_name").endswith(".ndjson"))


def filter_csv_records(lines_df: DataFrame) -> DataFrame:
    """Return the lines of the archived CSV files, excluding headers."""
    return lines_df.filter(
        F.col("file_name").endswith(".csv") & (F.col("line_no") != 1)
    )


def _line_preserving_bom() -> Column:
    """Prepend a newline to lines starting with a BOM, which readers strip at the start of a file."""
    line = F.col("line_text")
    return F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\n"), line)
    ).otherwise(line)


def restore_files(lines_df: DataFrame) -> str:
    """Write lines as text files to a new directory and return its path."""
    output_dir = new_folder(lines_df.sparkSession, "restored")
    lines_df.select(_line_preserving_bom()).write.text(output_dir)
    return output_dir


def deliver_files(
    lines_df: DataFrame, landing_dir: str, num_batches: int = 2
) -> Iterator[int]:
    """Publish files to ``landing_dir`` in batches, yielding the batch index after each one.

    A source file never spans batches. The first batch is non-empty unless the input is empty.
    """
    spark = lines_df.sparkSession
    staging_dir = new_folder(spark, "outbox")
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(num_batches))
    min_bucket = lines_df.agg(F.min(bucket)).first()[0] or 0
    batched_df = lines_df.select(
        _line_preserving_bom().alias("line"), (bucket - min_bucket).alias("delivery")
    )
    batched_df.write.partitionBy("delivery").text(staging_dir)
    locate(spark, landing_dir).make_folder()
    for batch_index in range(num_batches):
        batch_dir = f"{staging_dir}/delivery={batch_index}"
        if locate(spark, batch_dir).exists():
            publish(spark, batch_dir, f"{landing_dir}/delivery-{batch_index}")
        yield batch_index
