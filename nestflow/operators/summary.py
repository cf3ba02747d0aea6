"""Summaries that can be re-aggregated to a coarser grain, across joins, or with new data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A metric defined by a SQL aggregate over raw rows and a function to merge partial results."""

    name: str
    of_rows: str
    of_parts: Callable[[str], Column]


def add_counts(name: str) -> Column:
    """Sum partial counts, returning 0 for empty input."""
    return F.coalesce(F.sum(name), F.lit(0))


def count_measure(column: str) -> Measure:
    """Build the ``<column>_count`` measure, which counts non-null values."""
    return Measure(f"{column}_count", f"count({column})", add_counts)


def sum_measure(column: str) -> Measure:
    """Build the ``<column>_sum`` measure, which is null if there are no non-null values to sum."""
    return Measure(f"{column}_sum", f"sum({column})", F.sum)


def average_from_partials(column: str) -> Column:
    """Compute ``<column>_avg`` from the merged sum and count, since averages are not additive."""
    return F.try_divide(f"{column}_sum", f"{column}_count").alias(f"{column}_avg")


ROW_COUNT = Measure("row_count", "count(*)", add_counts)


def _merge_expressions(measures: Sequence[Measure]) -> list[Column]:
    return [measure.of_parts(measure.name).alias(measure.name) for measure in measures]


def summarize(
    df: DataFrame, group_by: Sequence[Column | str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate raw rows into the given measures per group."""
    return df.groupBy(*group_by).agg(
        *(F.expr(m.of_rows).alias(m.name) for m in measures)
    )


def roll_up(
    summary_df: DataFrame, group_by: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Re-aggregate summary rows per group. Equivalent to summarizing the underlying raw rows."""
    return summary_df.groupBy(*group_by).agg(*_merge_expressions(measures))


def cube(
    summary_df: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Measure],
    grouping_sets: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Re-aggregate a summary over ``grouping_sets``, by default every subset of the dimensions.

    ``rolled_up`` is the grouping id: one bit per dimension, most significant first, set when the
    dimension is aggregated away. This distinguishes subtotals from null dimension values. Only
    the base cuboid is replicated for each grouping set.
    """
    base_df = roll_up(summary_df, dimensions, measures)
    grouped = (
        base_df.groupingSets(grouping_sets, *dimensions)
        if grouping_sets
        else base_df.cube(*dimensions)
    )
    cube_df = grouped.agg(
        F.grouping_id().cast("int").alias("rolled_up"), *_merge_expressions(measures)
    )
    return cube_df.select(
        "rolled_up", *dimensions, *(measure.name for measure in measures)
    )


def select_cuboid(
    cube_df: DataFrame, dimensions: Sequence[str], query_dims: Sequence[str]
) -> DataFrame:
    """Select the cuboid with exactly the dimensions that a query filters or groups on."""
    unknown_dims = set(query_dims) - set(dimensions)
    if unknown_dims:
        raise ValueError(f"The cube has no dimension {sorted(unknown_dims)}")
    grouping_id = sum(
        1 << bit
        for bit, name in enumerate(reversed(dimensions))
        if name not in query_dims
    )
    return cube_df.filter(F.col("rolled_up") == grouping_id)
