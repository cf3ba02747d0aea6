"""Append incoming files to an existing table, validating them against its schema."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.columns import quoted
from nestflow.sinks.tables import append_by_name
from nestflow.sources.files import (
    REJECTED_LINE_COLUMN,
    read_validated_csv,
    read_validated_ndjson,
)

logger = logging.getLogger(__name__)


class IngestReport(NamedTuple):
    """Counts of accepted and rejected input lines."""

    accepted: int
    rejected: int


def _ingest(records_df: DataFrame, table: str, rejects: str) -> IngestReport:
    """Append valid records and quarantine invalid lines, rescanning only if any were rejected."""
    is_rejected = F.col(REJECTED_LINE_COLUMN).isNotNull()
    columns = [
        quoted(name) for name in records_df.columns if name != REJECTED_LINE_COLUMN
    ]
    observation = Observation()
    observed_df = records_df.observe(
        observation,
        F.count_if(~is_rejected).alias("accepted"),
        F.count_if(is_rejected).alias("rejected"),
    )
    append_by_name(observed_df.filter(~is_rejected).select(*columns), table)
    report = IngestReport(**observation.get)
    if report.rejected:
        rejected_df = records_df.filter(is_rejected).select(
            F.input_file_name().alias("file"),
            F.col(REJECTED_LINE_COLUMN).alias("line_text"),
            F.to_json(F.struct(*columns)).alias("readable_fields"),
        )
        rejected_df.write.mode("append").parquet(rejects)
    logger.info(
        "Appended %d records to %s and set %d lines aside", report[0], table, report[1]
    )
    return report


def ingest_ndjson(
    spark: SparkSession, source: str, table: str, rejects: str
) -> IngestReport:
    """Append NDJSON files by column name, writing invalid lines in full to ``rejects``."""
    return _ingest(
        read_validated_ndjson(spark, source, spark.table(table).schema), table, rejects
    )


def ingest_csv(
    spark: SparkSession, source: str, table: str, rejects: str, **options: str | bool
) -> IngestReport:
    """Append CSV files by column position, writing invalid lines in full to ``rejects``."""
    records_df = read_validated_csv(spark, source, spark.table(table).schema, **options)
    return _ingest(records_df, table, rejects)
