"""Order-dependent operators that avoid sending a whole table or key to one task.

An unpartitioned window, or a window over a heavily skewed key, runs in a single task. These
operators aggregate instead, or range-partition the rows into even slices and carry one boundary
row from each slice into the next.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.scratch import materialize
from nestflow.session import get_shuffle_partitions

# Low bits of ``monotonically_increasing_id`` used for the row index, below the partition id.
ROW_BITS = 33


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Partial aggregation keeps one row per key and task before the shuffle. Supports streaming.
    """
    value_cols = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_greatest")
    return (
        df.groupBy(*keys).agg(max_row).select(*keys, "_greatest.*").select(*df.columns)
    )


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_k_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows for each key, numbered from 1.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def _assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows evenly and add the partition id, in sort order, as ``_slice``.

    Range boundaries come from random sampling, so the result is materialized: later scans and
    retried tasks must all see the same slices.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )


def _with_boundary_rows(sliced_df: DataFrame, boundary_df: DataFrame) -> DataFrame:
    """Add each slice's single row in ``boundary_df`` to the next slice, with ``_own`` false."""
    next_slice = F.lead("_slice").over(Window.orderBy("_slice"))
    carried_df = boundary_df.withColumn("_slice", next_slice).filter(
        F.col("_slice").isNotNull()
    )
    original_df = sliced_df.withColumn("_own", F.lit(True))
    combined_df = original_df.unionByName(
        carried_df.withColumn("_own", F.lit(False)), allowMissingColumns=True
    )
    # Hash partitioning would assign several slices to some tasks and none to others.
    return combined_df.repartitionById(
        get_shuffle_partitions(sliced_df.sparkSession), "_slice"
    )


def with_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each key's rows from 1, as a skew-tolerant ``row_number``.

    A large key spans several slices, so each slice carries its running count into the next.
    """
    sliced_df = _assign_range_slices(df, [*keys, *order_by])
    counts_df = sliced_df.groupBy("_slice", *keys).agg(F.count("*").alias("_rows"))
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    boundary_df = max_row_per_key(counts_df, ["_slice"], [*keys, "_rows"]).withColumn(
        "_rows", running_count
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_own", *order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _with_boundary_rows(sliced_df.withColumn("_rows", F.lit(1)), boundary_df)
        .withColumn(output_col, F.sum("_rows").over(running_window))
        .filter("_own")
        .select(*df.columns, output_col)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort the rows globally and number them consecutively from 1.

    Each sorted slice is numbered locally, then offset by the row count of the preceding slices.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    slice_id = F.shiftright("_id", ROW_BITS).cast("int")
    slice_sizes = dict(sorted_df.groupBy(slice_id).count().collect())
    offsets = accumulate(
        (slice_sizes.get(n, 0) for n in range(max(slice_sizes, default=0))), initial=1
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[slice_id]
    numbered_df = sorted_df.withColumn(
        output_col, offset + F.col("_id") % (1 << ROW_BITS)
    )
    return numbered_df.drop("_id").orderBy(output_col)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` per key as ``output_col``, null for the first row.

    This is a skew-tolerant ``lag``. A large key spans several slices, so the last row of each
    slice is copied into the next. ``order_by`` must be unique within a key.
    """
    sliced_df = _assign_range_slices(df, [*keys, *order_by])
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    return (
        _with_boundary_rows(
            sliced_df, max_row_per_key(sliced_df, ["_slice"], [*keys, *order_by])
        )
        .withColumn(output_col, F.lag(value_col).over(slice_window))
        .filter("_own")
        .select(*df.columns, output_col)
    )
