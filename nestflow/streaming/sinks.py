"""Streaming sinks that avoid data loss and duplicate rows across job restarts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from nestflow.sinks.claims import claim_folder
from nestflow.sinks.destinations import BatchedTable, Destination
from nestflow.sinks.fan_out import LoadLedger, fan_out
from nestflow.sinks.tables import append_batch_if_absent
from nestflow.streaming.job import StreamJob


def append_to_folder(
    stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append to a Parquet folder. Spark readers see only files from committed batches."""
    writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
    return StreamJob(stream.sparkSession, writer.option("path", path), checkpoint)


def append_to_table(
    stream: DataFrame, table: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append to a catalog table, creating it if needed. Use ``REFRESH TABLE`` to see new data."""
    writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
    return StreamJob(stream.sparkSession, writer, checkpoint, table)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamJob:
    """Call ``handler(batch_df, batch_id)`` per micro-batch. A restart may replay the last batch."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
    return StreamJob(stream.sparkSession, writer, checkpoint)


def append_updates(updates: DataFrame, table: str, checkpoint: str) -> StreamJob:
    """Append an aggregation's update-mode output to a table partitioned by batch."""
    spark = updates.sparkSession
    BatchedTable(table, updates.schema).claim(spark, checkpoint)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not append_batch_if_absent(batch_df, table, batch_id):
            # The batch is already written, but Spark must evaluate it to commit the stream's state.
            batch_df.write.format("noop").mode("append").save()
        spark.catalog.refreshTable(table)

    return for_each_batch(updates, append_batch, checkpoint, output_mode="update")


def write_to_destinations(
    stream: DataFrame,
    destinations: Mapping[str, Destination],
    ledger: LoadLedger,
    checkpoint: str,
) -> StreamJob:
    """Write each non-empty micro-batch to every destination that has not already loaded it."""
    claim_folder(stream.sparkSession, ledger.path, checkpoint)
    for destination in destinations.values():
        destination.claim(stream.sparkSession, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            fan_out(batch_df, destinations, batch_id, ledger, side_by_side=True)
        finally:
            batch_df.unpersist()

    return for_each_batch(stream, write_batch, checkpoint)
