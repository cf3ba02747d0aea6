"""Distribute rows across tasks for partitioned or bucketed writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With at most this many partitions or buckets, skip the shuffle: every task writes a file to each.
SALTING_OUTPUT_THRESHOLD = 16

# Otherwise, salt each one across this many tasks. AQE splits any that are still too large.
NUM_SALT_BUCKETS = 8


def repartition_for_write(
    df: DataFrame, output_key: Column, output_count: int | None = None
) -> DataFrame:
    """Rebalance rows on a salted ``output_key`` to avoid small files and skewed write tasks.

    ``output_key`` identifies a row's partition or bucket. ``output_count`` is the maximum number
    of partitions or buckets, if known.
    """
    if output_count is not None and output_count <= SALTING_OUTPUT_THRESHOLD:
        return df
    shuffle_keys = {
        "_output": output_key,
        "_lane": F.pmod(F.spark_partition_id(), F.lit(NUM_SALT_BUCKETS)),
    }
    return (
        df.withColumns(shuffle_keys)
        .hint("rebalance", *shuffle_keys)
        .drop(*shuffle_keys)
    )
