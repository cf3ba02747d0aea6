"""Approximate aggregates using bounded-size sketches. All rows are processed, without sampling."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.operators.summary import Measure

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14

# A KLL quantile sketch of this width takes about 200 KiB, with a rank error within 0.04 percent.
KLL_WIDTH = 8192

# A frequent-items sketch tracking n items has a count error of at most this factor * rows / n.
FREQUENT_ITEMS_ERROR = 3.5

MERGE_GROUPS = 256


def _merge_group() -> Column:
    """Return the key for a two-stage merge, so no task receives a sketch from every scan task."""
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))


def distinct_sketch_measure(column: str) -> Measure:
    """Build the ``<column>_sketch`` measure, a mergeable HLL sketch of distinct non-null values."""
    sketch_sql = f"hll_sketch_agg({column}, {HLL_LOG_REGISTERS})"
    return Measure(f"{column}_sketch", sketch_sql, F.hll_union_agg)


def estimate_distinct_count(column: str) -> Column:
    """Estimate the number of distinct values from ``<column>_sketch``."""
    return F.hll_sketch_estimate(f"{column}_sketch")


def estimate_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles of an integer column per key, with the exact non-null ``<column>_count``.

    Returns one column per quantile. Each estimate is a value that occurs in the group.
    """
    count_col = f"{column}_count"
    data_type = df.schema[column].dataType
    partial_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, _merge_group())
        .agg(
            F.count("*").alias(count_col),
            F.kll_sketch_agg_bigint(column, KLL_WIDTH).alias("sketch"),
        )
    )
    merged_df = partial_df.groupBy(*keys).agg(
        F.sum(count_col).alias(count_col),
        F.kll_merge_agg_bigint("sketch", KLL_WIDTH).alias("sketch"),
    )
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        .cast(data_type)
        .alias(name)
        for name, rank in quantiles.items()
    ]
    return merged_df.select(*keys, count_col, *estimates)


def find_heavy_hitters(
    df: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Find the values that account for at least ``share`` of the non-null rows, in one scan.

    There are no false negatives, and no value below ``share - tolerance`` is reported. The error
    in ``row_estimate`` is at most ``tolerance * all_rows``, and ``all_rows`` is exact. Only
    sketches are shuffled, never the raw values.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("Expected 0 < tolerance < share <= 1")
    max_tracked = math.ceil(FREQUENT_ITEMS_ERROR / (tolerance / 2))
    max_heavy_hitters = math.ceil(1 / (share - tolerance))
    partial_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(_merge_group())
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_tracked})").alias("sketch"),
            F.count("*").alias("all_rows"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant yields no group on empty input.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("all_rows").alias("all_rows"),
    )
    top_items = F.expr(
        f"approx_top_k_estimate(sketch, {min(max_heavy_hitters, max_tracked)})"
    )
    estimates_df = merged_df.select(
        F.inline(top_items).alias(column, "row_estimate"), "all_rows"
    )
    return estimates_df.filter(
        F.col("row_estimate") >= (share - tolerance / 2) * F.col("all_rows")
    )
