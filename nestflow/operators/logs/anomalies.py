"""Detect hours in which a logger's volume or error rate deviates from its baseline.

Lines are first aggregated per logger and hour. All later steps use those counts, so the size of a
logger's window partition is bounded by the time range rather than by log volume. A gap of a day or
more is a single row regardless of its length, and is excluded from the hourly baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.functions.times import hour_start
from nestflow.operators.logs.entries import is_error, deduplicate_lines
from nestflow.scratch import materialize

HOURS_PER_DAY = 24

# Spread is estimated from the 80th percentile of the absolute deviations, which is robust to
# outliers. In a normal distribution, that percentile is SPREAD_QUANTILE_SIGMAS standard deviations.
SPREAD_QUANTILE = 0.8
SPREAD_QUANTILE_SIGMAS = 1.2816

# A logger's baseline gap is this quantile of the gaps that follow its active days. It can be
# inactive for twice that long before any lines count as missing.
PAUSE_QUANTILE = 0.9


def _get_log_time_bounds(counts: DataFrame) -> tuple[Column, Column]:
    """Return the log's first and last hour, excluding outlier days, or nulls if no days remain.

    A day is an outlier if it has only one hourly count, or fewer than a typical day has per hour.
    """
    daily_stats = counts.groupBy(F.to_date("hour_start")).agg(
        F.count("*").alias("hours"),
        F.min("hour_start").alias("first"),
        F.max("hour_start").alias("last"),
    )
    weighted_median = F.percentile("hours", 0.5, F.col("hours")).over(
        Window.partitionBy()
    )
    valid_days = daily_stats.withColumn("typical", weighted_median).filter(
        (F.col("hours") > 1) & (F.col("hours") * HOURS_PER_DAY >= F.col("typical"))
    )
    bounds = valid_days.agg(
        F.min("first").cast("string"), F.max("last").cast("string")
    ).first()
    first_hour, last_hour = (F.lit(hour).cast("timestamp_ntz") for hour in bounds)
    return first_hour, last_hour


def compute_hourly_counts(entries: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``error_count`` per logger and time interval.

    Each row spans ``hours`` hours from ``hour_start``, and every hour with entries gets its own
    row. Gaps are zero-filled up to the end of the whole log: one row per hour, or a single row for
    a gap of a day or more.
    """
    timestamped_entries = entries.filter(F.col("logged_at").isNotNull())
    hour = hour_start(F.col("logged_at")).alias("hour_start")
    counts = materialize(
        deduplicate_lines(
            timestamped_entries, "logger", hour, is_error().alias("is_error")
        )
        .groupBy("logger", "hour_start")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_error").alias("error_count"),
        )
    )

    def hours_until(end_time: Column) -> Column:
        return F.timestamp_diff("HOUR", F.col("hour_start"), end_time)

    first_hour, last_hour = _get_log_time_bounds(counts)
    next_hour = F.lead("hour_start").over(
        Window.partitionBy("logger").orderBy("hour_start")
    )
    gap_hours = F.greatest(
        F.least(hours_until(next_hour) - 1, hours_until(last_hour)), F.lit(0)
    )
    is_observed = F.col("later") == 0
    is_long_gap = F.col("silence") >= HOURS_PER_DAY
    fill_row_count = F.when(is_long_gap, 1).otherwise(F.col("silence"))
    return (
        counts.withColumn(
            "silence", F.when(hours_until(first_hour) > 0, 0).otherwise(gap_hours)
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), fill_row_count)))
        .select(
            "logger",
            F.timestamp_add("HOUR", "later", "hour_start").alias("hour_start"),
            F.when(is_long_gap & ~is_observed, F.col("silence"))
            .otherwise(1)
            .alias("hours"),
            F.when(is_observed, F.col("line_count")).otherwise(0).alias("line_count"),
            F.when(is_observed, F.col("error_count")).otherwise(0).alias("error_count"),
        )
    )


def _poisson_z_score(observed: Column, expected: Column) -> Column:
    """Return the z-score of an observed Poisson count against its expected value.

    The Anscombe transform stabilizes the variance, so small and large counts are comparable.
    """
    return 2 * (F.sqrt(observed + 3 / 8) - F.sqrt(expected + 3 / 8))


def _with_baseline_line_count(counts: DataFrame) -> DataFrame:
    """Add ``usual_lines``: the logger's hour-of-day median, or the lines missing in a long gap."""
    is_single_hour = F.col("hours") == 1
    hour_of_day_window = Window.partitionBy("logger", F.hour("hour_start"))
    median = F.median(F.when(is_single_hour, F.col("line_count"))).over(
        hour_of_day_window
    )
    baselines = counts.withColumn("usual_lines", F.when(is_single_hour, median))

    # Each active day contributes one gap length, which is zero unless a long gap follows it.
    active_day = F.when(F.col("line_count") > 0, F.to_date("hour_start"))
    quantile_index = F.ceil(
        (1 - PAUSE_QUANTILE) * (F.count_distinct(active_day) - 1)
    ).cast("int")
    gaps_desc = F.sort_array(
        F.collect_list(F.when(~is_single_hour, F.col("hours"))), asc=False
    )
    logger_stats = baselines.groupBy(F.col("logger").alias("of_logger")).agg(
        F.zeroifnull(F.get(gaps_desc, quantile_index)).alias("usual_pause"),
        F.avg("usual_lines").alias("lines_per_hour"),
    )
    excess_gap_hours = F.greatest(F.col("hours") - 2 * F.col("usual_pause"), F.lit(0))
    expected_lines = F.coalesce(
        "usual_lines", excess_gap_hours * F.col("lines_per_hour")
    )
    joined = baselines.join(
        logger_stats, F.col("logger").eqNullSafe(F.col("of_logger"))
    )
    return joined.select(*counts.columns, expected_lines.alias("usual_lines"))


def score_hourly_anomalies(counts: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Add ``hour_end``, baselines, anomaly scores and an ``anomaly`` label to each row.

    ``usual_error_rate`` is the logger's error rate excluding incidents. Scores are scaled by the
    logger's own spread, so a bursty logger needs a larger deviation than a steady one. ``anomaly``
    is 'error_surge', 'volume_surge' or 'volume_drop' for the first score to reach ``threshold``,
    and null otherwise.
    """
    logger_window = Window.partitionBy("logger")
    line_count = F.col("line_count")
    error_count = F.col("error_count")

    def compute_score(observed: Column, expected: Column) -> Column:
        # Exclude outages and normally idle hours, which do not reflect an active logger's variance.
        is_active = (F.col("hours") == 1) & (
            (line_count > 0) | (F.col("usual_lines") > 0)
        )
        deviation = _poisson_z_score(observed, expected)
        spread = F.percentile(
            F.when(is_active, F.abs(deviation)), SPREAD_QUANTILE
        ).over(logger_window)
        return deviation / F.greatest(spread / SPREAD_QUANTILE_SIGMAS, F.lit(1.0))

    def with_error_score(df: DataFrame, is_baseline: Column) -> DataFrame:
        baseline_totals = (
            F.sum(F.when(is_baseline, count)).over(logger_window)
            for count in (error_count, line_count)
        )
        with_error_rate = df.withColumn(
            "usual_error_rate", F.try_divide(*baseline_totals)
        )
        return with_error_rate.withColumn(
            "error_score",
            compute_score(error_count, line_count * F.col("usual_error_rate")),
        )

    hourly_df = _with_baseline_line_count(counts)
    hourly_df = hourly_df.withColumn(
        "hour_end", F.timestamp_add("HOUR", "hours", "hour_start")
    )
    hourly_df = hourly_df.withColumn(
        "volume_score", compute_score(line_count, F.col("usual_lines"))
    )
    # Incidents inflate the overall error rate, so recompute it without the hours it flags.
    hourly_df = with_error_score(hourly_df, F.lit(True))
    hourly_df = with_error_score(hourly_df, F.col("error_score") < threshold)
    anomaly = (
        F.when(F.col("error_score") >= threshold, "error_surge")
        .when(F.col("volume_score") >= threshold, "volume_surge")
        .when(F.col("volume_score") <= -threshold, "volume_drop")
    )
    return hourly_df.withColumn("anomaly", anomaly)
