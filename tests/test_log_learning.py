"""Tests for log classification, template mining and anomaly detection on synthetic log lines."""

import json
import random
from collections import Counter
from datetime import timedelta

import pytest

from nestflow.plans import logs
from nestflow.plans.shared_sql import LOG_ENTRIES
from tests.odd_rows import at, make_log_line
from tests.support import connect_duckdb, write_tables

PLACES = [
    "Aramina",
    "Poço Fundo",
    "Vila Nova do Sul",
    "Brejo",
    "Cedro",
    "Lagoa Seca",
    "Orla",
]


def write_duplicated_logs(output_dir, lines):
    """Write each log line twice to simulate duplicate delivery."""
    output_dir.mkdir(exist_ok=True)
    return write_tables(
        output_dir, log_lines=[(n, "a.log", text) for n, text in enumerate(lines)] * 2
    )


def test_classifier_beats_majority_baseline_on_holdout_set(spark, data_dir):
    training_filter = "coalesce(logged_at < '2025-03-24' AND level IS NOT NULL, false)"
    with connect_duckdb(data_dir) as connection:
        lines = connection.sql(f"FROM ({LOG_ENTRIES}) WHERE event IS NOT NULL")
        label_counts = Counter(
            lines.filter(training_filter).select("lower(level)").fetchall()
        )
        holdout_rows = (
            lines.filter(f"NOT {training_filter}")
            .select("line_id, lower(level)")
            .fetchall()
        )
    ((majority_label,), _), *_ = label_counts.most_common()
    predictions = logs.log_level_classifier(spark, data_dir).collect()
    assert Counter((row.line_id, row.label) for row in predictions) == Counter(
        holdout_rows
    )
    assert {(row.predicted,) for row in predictions} <= label_counts.keys()
    labelled_rows = [row for row in predictions if row.label is not None]
    error_count = sum(row.predicted != row.label for row in labelled_rows)
    assert error_count <= sum(majority_label != row.label for row in labelled_rows) / 2


def test_classifier_predicts_from_event_without_label_leakage(spark, tmp_path):
    training_lines = [make_log_line(at(1), "ERROR", f"Lost node {n}") for n in range(5)]
    training_lines += [
        make_log_line(at(1), "info", f"Loaded {n} rows") for n in range(20)
    ]
    holdout_lines = [
        make_log_line(at(28), level, "Lost node 77")
        for level in [None, "debug", *["info"] * 50]
    ]
    predictions_df = logs.log_level_classifier(
        spark, write_duplicated_logs(tmp_path, training_lines + holdout_lines)
    )
    assert [row.predicted for row in predictions_df.collect()] == ["error"] * len(
        holdout_lines
    )


@pytest.mark.parametrize(
    "examples, predicted", [([], None), ([make_log_line(at(1), "Info")], "info")]
)
def test_classifier_handles_fewer_than_two_classes(
    spark, tmp_path, examples, predicted
):
    predictions_df = logs.log_level_classifier(
        spark, write_duplicated_logs(tmp_path, [make_log_line(at(28)), *examples])
    )
    assert predictions_df.collect() == [(0, "info", predicted)]


@pytest.mark.parametrize("salted", [False, True])
def test_template_mining_recovers_known_templates_and_keeps_rare_error_separate(
    spark, tmp_path, request, salted
):
    if salted:
        request.getfixturevalue("as_if_large")
    events = [
        f"Flattened {n} rows for {place} in time" for place in PLACES for n in range(3)
    ]
    events += [f"Asking node{n:02}.example for work" for n in range(8)]
    events += ["Asking abaccbde for work", "Skipped: " + ", ".join(PLACES * 3_000)]
    lines = [make_log_line(at(1), event=event) for event in events]
    lines.append(make_log_line(at(2), "error", "Flattened 3 rows but lost them"))
    templates_df = logs.log_template_mining(
        spark, write_duplicated_logs(tmp_path, lines)
    )
    assert set(
        templates_df.select(
            "template", "line_count", "error_lines", "first_seen"
        ).collect()
    ) == {
        ("Flattened <*> rows for <*> in time", 21, 0, at(1)),
        ("Asking <*> for work", 9, 0, at(1)),
        ("Skipped: <*>", 1, 0, at(1)),
        ("Flattened <*> rows but lost them", 1, 1, at(2)),
    }


def test_small_template_set_covers_each_line_once(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        counts_sql = f"SELECT count(event), count(DISTINCT event) FROM ({LOG_ENTRIES})"
        ((line_count, distinct_event_count),) = connection.sql(counts_sql).fetchall()
    templates = logs.log_template_mining(spark, data_dir).collect()
    assert sum(row.line_count for row in templates) == line_count
    assert len(templates) < distinct_event_count / 20


def test_flags_injected_anomalies_but_not_daily_seasonality(spark, tmp_path):
    rng, lines = random.Random(1), []
    injected_anomalies = {
        at(3, 2): "volume_surge",
        at(6, 12): "volume_drop",
        at(8, 14): "error_surge",
    }
    for hour in (at(1) + timedelta(hours=n) for n in range(10 * 24)):
        baseline_count = (
            rng.randint(35, 45) if 8 <= hour.hour < 18 else rng.randint(3, 6)
        )
        line_count = {"volume_surge": 40, "volume_drop": 0}.get(
            injected_anomalies.get(hour), baseline_count
        )
        error_rate = 0.6 if injected_anomalies.get(hour) == "error_surge" else 0.03
        levels = rng.choices(
            ["error", "info"], [error_rate, 1 - error_rate], k=line_count
        )
        lines += [make_log_line(hour, level) for level in levels]
    lines.append(json.dumps({"logger": "rare", "timestamp": "2025-03-02T00:00:00Z"}))
    hourly_stats = logs.log_volume_anomalies(
        spark, write_duplicated_logs(tmp_path, lines)
    ).collect()
    assert {
        row.hour_start: row.anomaly for row in hourly_stats if row.anomaly
    } == injected_anomalies
    assert sum(row.line_count for row in hourly_stats) == len(lines)


def test_does_not_flag_normal_bursts_from_bursty_logger(spark, tmp_path):
    burst_times = [at(1) + timedelta(hours=17 * n) for n in range(20)]
    lines = [
        make_log_line(hour)
        for n, hour in enumerate(burst_times)
        for _ in range(20 + n % 5)
    ]
    lines += [make_log_line(burst_times[7], "error")] * 30
    hourly_stats = logs.log_volume_anomalies(
        spark, write_duplicated_logs(tmp_path, lines)
    ).collect()
    assert {row.hour_start: row.anomaly for row in hourly_stats if row.anomaly} == {
        burst_times[7]: "error_surge"
    }
    assert {row.usual_error_rate for row in hourly_stats} == {0}


def test_flags_outages_of_any_length_and_stopped_loggers(spark, tmp_path):
    def hour_to_timestamp(hour_offset):
        return at(1) + timedelta(hours=hour_offset)

    month_hours = range(30 * 24)
    inactive_hours_by_logger = {
        "steady": (),
        "week": range(240, 408),
        "longer": range(100, 269),
        "dead": range(672, 720),
        None: range(72, 720),
        "weekly": [n for n in month_hours if n % 168 > 2],
    }
    lines = [
        json.dumps(
            {"logger": logger, "timestamp": f"{hour_to_timestamp(n).isoformat()}Z"}
        )
        for logger, hours in inactive_hours_by_logger.items()
        for n in month_hours
        if n not in hours
    ] * 3
    for outlier_hour in ("9999-12-31T23", "9999-12-31T02", "1970-01-01T00"):
        lines.append(
            json.dumps({"logger": "dead", "timestamp": f"{outlier_hour}:00:00Z"})
        )
    result_df = logs.log_volume_anomalies(spark, write_duplicated_logs(tmp_path, lines))
    anomalies_df = result_df.dropna(subset="anomaly").select(
        "logger", "hour_start", "hour_end", "anomaly"
    )
    assert set(anomalies_df.collect()) == {
        (
            logger,
            hour_to_timestamp(hours.start),
            hour_to_timestamp(hours.stop),
            "volume_drop",
        )
        for logger, hours in inactive_hours_by_logger.items()
        if isinstance(hours, range)
    }
    row_count, total_line_count = result_df.selectExpr(
        "count(*)", "sum(line_count)"
    ).first()
    assert row_count < len(inactive_hours_by_logger) * len(
        month_hours
    ) and total_line_count == len(lines)


def test_classifier_learns_all_classes_with_high_label_cardinality(spark, tmp_path):
    levels = [f"{first}{second}word" for first in "ghijklmnop" for second in "qrstuvwx"]
    lines = [make_log_line(at(1), level, f"saw {level} again") for level in levels] * 15
    lines += [make_log_line(at(28), level, f"saw {level} again") for level in levels]
    predictions = logs.log_level_classifier(
        spark, write_duplicated_logs(tmp_path, lines)
    ).collect()
    assert sorted((row.label, row.predicted) for row in predictions) == [
        (level, level) for level in levels
    ]
