"""Common count, filter and ranking queries for serving tables.

Keys are compared exactly, null keys form their own group and duplicate rows are all counted. Ties
are broken by key, nulls last, so rankings are deterministic.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.columns import all_of
from nestflow.operators.ordering import (
    top_k_rows,
    top_k_rows_per_key,
    with_global_row_number,
)


def filter_equals(df: DataFrame, filters: Mapping[str, Any]) -> DataFrame:
    """Return the rows where every column in ``filters`` equals its given value."""
    return df.filter(all_of(F.col(name) == value for name, value in filters.items()))


def count_by(
    df: DataFrame, keys: Sequence[str] = (), count_col: str = "total"
) -> DataFrame:
    """Count rows per key, or return a single global count if ``keys`` is empty."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def _count_desc_order(keys: Sequence[str], count_col: str) -> list[Column]:
    return [F.desc(count_col), *(F.asc_nulls_last(key) for key in keys)]


def rank_groups(
    df: DataFrame, keys: Sequence[str], count_col: str = "total"
) -> DataFrame:
    """Rank all groups by descending count, adding a 1-based ``ranking``."""
    ranked = with_global_row_number(
        count_by(df, keys, count_col), _count_desc_order(keys, count_col), "ranking"
    )
    return ranked.withColumn("ranking", F.col("ranking").cast("int"))


def top_groups(
    df: DataFrame, keys: Sequence[str], k: int, count_col: str = "total"
) -> DataFrame:
    """Return the ``k`` largest groups with a 1-based ``ranking``."""
    return top_k_rows(
        count_by(df, keys, count_col), _count_desc_order(keys, count_col), k, "ranking"
    )


def top_groups_within(
    df: DataFrame,
    partition_by: Sequence[str],
    keys: Sequence[str],
    k: int,
    count_col: str = "total",
) -> DataFrame:
    """Return the ``k`` largest groups per ``partition_by`` key, with a per-key ``ranking``."""
    counts = count_by(df, [*partition_by, *keys], count_col)
    return top_k_rows_per_key(
        counts, partition_by, _count_desc_order(keys, count_col), k, "ranking"
    )


def drill_down(
    df: DataFrame, levels: Mapping[str, str], member_col: str, member_count_col: str
) -> DataFrame:
    """Count rows and distinct ``member_col`` values at each level of a hierarchy.

    The counts are returned in ``total`` and ``member_count_col``. ``levels`` maps level names to
    id columns, top level first. ``grain`` holds the level name, or 'all' for the grand total, which
    distinguishes subtotals from groups with a null id. Rows are pre-aggregated per member, so only
    those counts are replicated for each level.
    """
    id_cols = list(levels.values())
    member_counts = count_by(df, [*id_cols, member_col])
    metrics = [
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
        F.count_distinct(member_col).alias(member_count_col),
    ]
    grain = F.lit(list(reversed(levels)))[F.bit_count(F.grouping_id())]
    prefixes = [id_cols[:depth] for depth in range(1, len(id_cols) + 1)]
    subtotals = member_counts.groupingSets(prefixes, *id_cols).agg(
        grain.alias("grain"), *metrics
    )
    # Unlike a grouping set, a global aggregate returns a row even for empty input.
    grand_total = member_counts.agg(F.lit("all").alias("grain"), *metrics)
    rollup = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return rollup.select("grain", *id_cols, "total", member_count_col)
