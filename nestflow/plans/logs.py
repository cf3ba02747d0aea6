"""Observability plans for the platform's job logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.catalog import qualify_with_new_database
from nestflow.functions.columns import is_true
from nestflow.functions.times import time_literal
from nestflow.operators.logs import anomalies, reports
from nestflow.operators.logs.entries import (
    parse_log_entries,
    deduplicate_lines,
    parse_lines,
)
from nestflow.operators.logs.severity import SeverityModel
from nestflow.operators.logs.templates import mine_templates
from nestflow.sources.dataset import read_for_parsing, read_table


def _read_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log_entries(read_for_parsing(spark, data_dir, "log_lines"))


def logs_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated log lines to a typed table that keeps the raw text of unparsed lines."""
    table_name = qualify_with_new_database(spark, "logs")
    parsed_df = parse_lines(read_for_parsing(spark, data_dir, "log_lines")).distinct()
    parsed_df.write.format("parquet").saveAsTable(table_name)
    return spark.table(table_name).drop("unparsed_text")


def log_phrase_search(
    spark: SparkSession, data_dir: str, phrase: str = "connection timed out"
) -> DataFrame:
    """Find log entries whose message contains the given phrase."""
    return reports.find_phrase_matches(read_table(spark, data_dir, "log_lines"), phrase)


def log_level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and log files per hour, logger and level."""
    return reports.compute_level_histogram(_read_log_entries(spark, data_dir))


def task_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task run's attempt count and time range, and whether its last attempt failed."""
    return reports.summarize_task_attempts(_read_log_entries(spark, data_dir))


def log_silence_gaps(
    spark: SparkSession, data_dir: str, seconds: int = 300
) -> DataFrame:
    """Find gaps longer than ``seconds`` in each log, which may indicate a stalled service."""
    return reports.find_log_gaps(_read_log_entries(spark, data_dir), seconds)


def log_level_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 3, 24)
) -> DataFrame:
    """Train on labelled lines before ``train_before`` and predict log levels for the rest."""
    entries_df = _read_log_entries(spark, data_dir).filter(F.col("event").isNotNull())
    is_train = is_true(F.col("logged_at") < time_literal(train_before)) & F.isnotnull(
        "level"
    )
    model = SeverityModel.train(entries_df.filter(is_train))
    predictions_df = model.predict(
        entries_df.filter(~is_train).select("line_id", "level", "event")
    )
    return deduplicate_lines(
        predictions_df, F.lower("level").alias("label"), "predicted"
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group log messages by template to help identify rare and new patterns."""
    return mine_templates(_read_log_entries(spark, data_dir))


def log_volume_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Score each logger's hourly volume against its baseline and flag anomalies."""
    return anomalies.score_hourly_anomalies(
        anomalies.compute_hourly_counts(_read_log_entries(spark, data_dir)), threshold
    )
