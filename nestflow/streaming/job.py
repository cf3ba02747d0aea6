"""A streaming job definition that can be started, stopped and restarted."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nestflow.session import runs_in_one_process, session_settings
from nestflow.storage import locate

_POLL_SECONDS = 0.02

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State grows with the stream, so keep it on disk in RocksDB and use changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local or mounted storage, the default manager spawns several processes per checkpoint file.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamJob:
    """A stream, its sink and its checkpoint location. Every start resumes from the checkpoint.

    ``table`` is the catalog table to append to when using Spark's file sink.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    table: str | None = None

    def start(self, every: str = "0 seconds") -> StreamingQuery:
        """Start the query, triggering a micro-batch at the given interval until stopped."""
        return self._start(processingTime=every)

    def drain(self) -> None:
        """Process all currently available input, then stop."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            self._stop(query)

    def step(self) -> None:
        """Process the next micro-batch and stop, leaving any remaining input for a later run."""
        query = self.start(every="1 day")
        try:
            while query.lastProgress is None and not query.awaitTermination(
                _POLL_SECONDS
            ):
                pass
        finally:
            self._stop(query)

    def _settings(self) -> dict[str, str]:
        """Return the library's default settings, overridden by any values set on the session."""
        defaults = dict(_ROCKSDB_STATE_CONF)
        if locate(self.spark, self.checkpoint).qualified().startswith("file:"):
            defaults |= _MOUNTED_CHECKPOINT_CONF
        if runs_in_one_process(self.spark):
            # Spark never coalesces state partitions, and the default of 200 overloads one machine.
            num_cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(num_cores)
        return {
            key: self.spark.conf.get(key, None) or value
            for key, value in defaults.items()
        }

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )
        with session_settings(self.spark, self._settings()):
            return writer.toTable(self.table) if self.table else writer.start()

    def _stop(self, query: StreamingQuery) -> None:
        query.stop()
        if self.table:
            self.spark.catalog.refreshTable(self.table)
