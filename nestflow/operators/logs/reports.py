"""Operational reports on log entries."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.functions.text import has_phrase
from nestflow.functions.times import MICROS_PER_SECOND, floor_time, hour_start
from nestflow.operators.logs.entries import (
    is_error,
    parse_log_entries,
    deduplicate_lines,
)

# Matches the scheduler's log path for a single task attempt.
ATTEMPT_PATH_PATTERN = (
    r"\Ajob=([^/]+)/run=([^/]+)/task=([^/]+)/attempt=(\d{1,9})\.log\z"
)


def compute_level_histogram(entries: DataFrame) -> DataFrame:
    """Count lines and distinct log files per hour, logger and lowercased level."""
    hour = hour_start(F.col("logged_at")).alias("hour_start")
    lines = deduplicate_lines(
        entries, hour, "logger", F.lower("level").alias("level"), "log_path"
    )
    return lines.groupBy("hour_start", "logger", "level").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("log_path").alias("log_files"),
    )


def _may_contain_phrase(raw_line: Column, phrase: str) -> Column:
    """Prefilter raw lines with a substring check, which is much cheaper than parsing.

    Letters appear verbatim in the raw JSON unless the line uses Unicode escapes.
    """
    longest_token = max(re.findall("[a-z]+", phrase.lower()), key=len, default="")
    return F.lower(raw_line).contains(longest_token) | raw_line.contains("\\u")


def find_phrase_matches(lines: DataFrame, phrase: str) -> DataFrame:
    """Search raw lines for entries whose event contains the phrase, ignoring case and punctuation."""
    entries = parse_log_entries(
        lines.filter(_may_contain_phrase(F.col("line_text"), phrase))
    )
    matches = entries.filter(has_phrase(F.col("event"), phrase))
    return deduplicate_lines(matches, "log_path", "logged_at", "level", "event")


def summarize_task_attempts(entries: DataFrame) -> DataFrame:
    """Summarize attempts, time range, errors and last-attempt failure per job, run and task."""
    attempt_entries = entries.filter(F.col("log_path").rlike(ATTEMPT_PATH_PATTERN))
    lines = deduplicate_lines(
        attempt_entries, "log_path", "logged_at", is_error().alias("is_error")
    )
    job, run, task, attempt = (
        F.regexp_extract("log_path", ATTEMPT_PATH_PATTERN, n) for n in (1, 2, 3, 4)
    )
    file_stats = lines.groupBy("log_path").agg(
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        F.count_if("is_error").alias("error_lines"),
    )
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("error_lines").alias("error_lines"),
    ]
    # Paths such as attempt=1 and attempt=01 refer to the same attempt.
    attempt_stats = file_stats.groupBy(
        job.alias("job"),
        run.alias("run"),
        task.alias("task"),
        attempt.cast("int").alias("attempt"),
    ).agg(*aggregations)
    return attempt_stats.groupBy("job", "run", "task").agg(
        F.count("*").alias("attempts"),
        *aggregations,
        (F.max_by("error_lines", "attempt") > 0).alias("failed"),
    )


def find_log_gaps(entries: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive entries of a log.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are needed. The window therefore holds one row per bucket, regardless of log volume.
    """
    buckets = (
        entries.filter(F.col("logged_at").isNotNull())
        .groupBy(
            "log_path",
            floor_time(F.col("logged_at"), threshold_seconds).alias("period"),
        )
        .agg(F.min("logged_at").alias("gap_end"), F.max("logged_at").alias("last"))
    )
    gap_start = F.lag("last").over(Window.partitionBy("log_path").orderBy("period"))
    return (
        buckets.select("log_path", gap_start.alias("gap_start"), "gap_end")
        .withColumn(
            "gap_micros", F.timestamp_diff("MICROSECOND", "gap_start", "gap_end")
        )
        .filter(F.col("gap_micros") > threshold_seconds * MICROS_PER_SECOND)
    )
