"""Stream deduplication with no limit on the number of duplicates or the time between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    The result must be written in update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. The state tracks the first and last batch of each distinct
    row, and a row is new while the two are equal. Batches are identified by their timestamp, which
    is stable across replays.
    """
    return (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(F.min("_batch").alias("_first"), F.max("_batch").alias("_last"))
        .filter(F.col("_first") == F.col("_last"))
        .select(*stream.columns)
    )
