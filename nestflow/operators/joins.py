"""Join fact tables to dimensions.

A dimension may grow with the data, so it is broadcast only if its size, measured here or by Spark,
is under a threshold. Otherwise Spark shuffles it and splits the skewed partitions. When computing
totals, pre-aggregate the facts by their join keys so that each hot key joins as a single row.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum JSON-serialized size of a dimension that can be broadcast.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


class DuplicateKeyError(ValueError):
    """Raised when a dimension has a duplicate key, which would fan out fact rows in a join."""


class Dimension(NamedTuple):
    """A dimension table and its join key, which has the same name in referencing tables."""

    rows: DataFrame
    key: str


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate row size as the columns' JSON byte length, for :func:`broadcast_if_small`."""
    return F.octet_length(F.to_json(F.struct(*columns)))


def broadcast_if_small(df: DataFrame, size: int | None) -> DataFrame:
    """Add a broadcast hint if ``size``, the sum of :func:`estimate_row_bytes`, is within the limit.

    The sum over an empty DataFrame is null, so ``None`` is treated as zero.
    """
    return F.broadcast(df) if (size or 0) <= MAX_BROADCAST_BYTES else df


def validate_dimension(dimension: Dimension) -> tuple[DataFrame, int]:
    """Return the dimension's rows, with a broadcast hint if small enough, and the row count.

    Raises :class:`DuplicateKeyError` on duplicate keys. Null keys never match and are dropped.
    """
    df = dimension.rows.dropna(subset=dimension.key)
    key = dimension.key
    row_sizes = df.select(key, estimate_row_bytes("*").alias("_size"))
    key_stats = row_sizes.groupBy(key).agg(
        F.count("*").alias("_rows"), F.sum("_size").alias("_size")
    )
    min_duplicate_key = F.min(F.when(F.col("_rows") > 1, F.col(key)))
    duplicate_key, size, row_count = key_stats.agg(
        min_duplicate_key, F.sum("_size"), F.count("*")
    ).first()
    if duplicate_key is not None:
        raise DuplicateKeyError(
            f"{key} {duplicate_key!r} occurs more than once in the dimension"
        )
    return broadcast_if_small(df, size), row_count


def lookup(facts: DataFrame, dimension: Dimension) -> DataFrame:
    """Left join the facts to a validated dimension; null or unmatched keys yield nulls."""
    dimension_df, _ = validate_dimension(dimension)
    return facts.join(dimension_df, dimension.key, "left")


def star_join(
    facts: DataFrame, dimensions: Sequence[Dimension], how: str = "inner"
) -> DataFrame:
    """Join the facts directly to each dimension."""
    for dimension in dimensions:
        facts = facts.join(dimension.rows, dimension.key, how)
    return facts


def snowflake_join(
    facts: DataFrame, dimensions: Sequence[Dimension], how: str = "inner"
) -> DataFrame:
    """Join the facts through a chain of normalized dimensions, each referenced by the previous one.

    Joins start from the last (smallest) dimension, so each larger table is joined only once.
    """
    if not dimensions:
        return facts
    first, *rest = dimensions
    return facts.join(snowflake_join(first.rows, rest, how), first.key, how)
