"""Alerts from the log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.operators.logs.entries import is_error, parse_log_entries
from nestflow.streaming.job import StreamJob
from nestflow.streaming.repeats import deduplicate_stream
from nestflow.streaming.views import maintain_totals_view

WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"


def _count_lines_per_window(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(
            F.window("logged_at", WINDOW_DURATION, SLIDE_DURATION), "logger"
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_error").alias("error_count"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "logger",
            "line_count",
            "error_count",
        )
    )


def maintain_error_alerts(
    lines_df: DataFrame,
    view: str,
    checkpoint: str,
    min_errors: int = 3,
    min_error_rate: float = 0.25,
) -> StreamJob:
    """Maintain a view of error alerts per logger over one-hour sliding windows.

    An alert requires both ``min_errors`` and ``min_error_rate`` to be reached. Redelivered lines
    are deduplicated. Late-arriving lines are included, so they can raise or retract an alert for a
    past window.
    """
    timestamped_df = parse_log_entries(lines_df).filter(F.col("logged_at").isNotNull())
    entries = timestamped_df.select(
        "line_id", "logged_at", "logger", is_error().alias("is_error")
    )
    alert_condition = f"error_count >= {min_errors:d} AND error_count >= {min_error_rate:f} * line_count"
    keys = ["window_start", "logger"]
    return maintain_totals_view(
        deduplicate_stream(entries),
        _count_lines_per_window,
        keys,
        view,
        checkpoint,
        alert_condition,
    )
