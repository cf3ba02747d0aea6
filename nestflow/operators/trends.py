"""Daily time series. Pre-aggregating by day limits each window partition to one row per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def compute_daily_trends(readings: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Sum ``amount`` per series and ``observed_day`` as ``day_sum``, and add rolling metrics.

    ``week_days`` and ``week_avg`` cover the current day and the previous six. ``week_change`` is
    the difference from exactly seven days earlier, and ``running_sum`` is the cumulative total.
    Days without amounts are omitted rather than treated as zero.
    """
    daily_df = (
        readings.dropna(subset=["observed_at", "amount"])
        .groupBy(*series_keys, F.to_date("observed_at").alias("observed_day"))
        .agg(F.sum("amount").alias("day_sum"))
    )
    window = Window.partitionBy(*series_keys).orderBy(F.unix_date("observed_day"))
    rolling_window = window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    lag_window = window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    return daily_df.select(
        "*",
        F.count("*").over(rolling_window).cast("int").alias("week_days"),
        F.avg("day_sum").over(rolling_window).alias("week_avg"),
        (F.col("day_sum") - F.sum("day_sum").over(lag_window)).alias("week_change"),
        F.sum("day_sum").over(window).alias("running_sum"),
    )
