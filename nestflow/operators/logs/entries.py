"""Parse raw log lines (``line_id, log_path, line_text``) into typed entries.

A redelivered line keeps its ``line_id``. Parsing preserves these duplicates, so that each consumer
can deduplicate after filtering rows and pruning columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.columns import is_true
from nestflow.operators.binding import bind_objects
from nestflow.schemas import LOG_ENTRY_SCHEMA

ERROR_LEVELS = ("error", "critical")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into log fields and a ``parsed`` flag, with ``timestamp`` as ``logged_at``.

    Lines that are not JSON objects get null fields and keep their raw text in ``unparsed_text``.
    """
    is_parsed = F.col("record").isNotNull()
    return (
        bind_objects(lines, F.col("line_text"), LOG_ENTRY_SCHEMA)
        .select(
            "line_id",
            "log_path",
            is_parsed.alias("parsed"),
            "record.*",
            F.when(~is_parsed, F.col("line_text")).alias("unparsed_text"),
        )
        .withColumnRenamed("timestamp", "logged_at")
    )


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Parse lines into log entries, dropping those that are not JSON objects."""
    return parse_lines(lines).filter("parsed").drop("parsed", "unparsed_text")


def deduplicate_lines(entries: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``line_id`` and the given columns, dropping duplicates caused by redelivery."""
    return entries.select("line_id", *columns).distinct()


def is_error() -> Column:
    """Check whether an entry's level is in ``ERROR_LEVELS``, ignoring case."""
    return is_true(F.lower("level").isin(*ERROR_LEVELS))
