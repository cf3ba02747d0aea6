"""Streaming version of the main job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from nestflow.operators.nested import serving_rows
from nestflow.sinks.destinations import Destination
from nestflow.sinks.fan_out import LoadLedger
from nestflow.streaming.job import StreamJob
from nestflow.streaming.sinks import write_to_destinations


def load_documents_to_stores(
    documents: DataFrame,
    stores: Mapping[str, Destination],
    ledger: LoadLedger,
    checkpoint: str,
) -> StreamJob:
    """Flatten each micro-batch of documents and load it into every serving store."""
    return write_to_destinations(serving_rows(documents), stores, ledger, checkpoint)
