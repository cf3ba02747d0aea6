"""Streaming jobs for readings and their Kafka topic.

Readings can arrive days late and must not be dropped, so no job uses a watermark. Results are
independent of micro-batch boundaries and arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.catalog import ensure_table
from nestflow.functions.times import hour_start
from nestflow.jobs.summaries import SummaryTable
from nestflow.operators.messages import VALID, decode, decode_live_readings
from nestflow.operators.ordering import max_row_per_key
from nestflow.operators.summary import ROW_COUNT, Measure, sum_measure, summarize
from nestflow.operators.territory import with_state
from nestflow.schemas import (
    ENRICHED_PAYLOAD_SCHEMA,
    READING_PAYLOAD_SCHEMA,
    READING_REQUIRED_FIELDS,
)
from nestflow.streaming.job import StreamJob
from nestflow.streaming.repeats import deduplicate_stream
from nestflow.streaming.sinks import append_to_table, append_updates, for_each_batch
from nestflow.streaming.views import maintain_latest_view
from nestflow.topic import ORIGIN_COLUMNS, Topic, to_records, to_passthrough_records

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

STATE_MEASURES = (
    ROW_COUNT,
    sum_measure("amount"),
    Measure("last_observed", "max(observed_at)", F.max),
)


def ingest_messages(messages: DataFrame, name: str, checkpoint: str) -> StreamJob:
    """Ingest valid readings into ``name`` and all other messages into ``<name>_rejects``.

    Each is a view over one partition of ``<name>_landed``. A single sink decodes the topic once
    and commits both partitions atomically, so together they account for every message read.
    """
    spark = messages.sparkSession
    landing_table = f"{name}_landed"
    is_valid = F.col("verdict") == VALID
    decoded_df = decode(
        messages, READING_PAYLOAD_SCHEMA, READING_REQUIRED_FIELDS
    ).withColumns(
        {"msg_value": F.when(~is_valid, F.col("msg_value")), "accepted": is_valid}
    )
    ensure_table(spark, landing_table, decoded_df.schema, partition_by=["accepted"])
    views = {
        name: (
            ["msg_partition", "msg_offset", *READING_PAYLOAD_SCHEMA.names],
            "accepted",
        ),
        f"{name}_rejects": ([*messages.columns, "verdict"], "NOT accepted"),
    }
    for view, (columns, condition) in views.items():
        view_sql = f"SELECT {', '.join(columns)} FROM {landing_table} WHERE {condition}"
        spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {view_sql}")
    return append_to_table(
        decoded_df, landing_table, checkpoint, partition_by=["accepted"]
    )


def ingest_distinct_readings(
    messages: DataFrame, table: str, checkpoint: str
) -> StreamJob:
    """Append deduplicated readings to a table, with no time limit on duplicate detection.

    The state store holds every distinct reading. A correction differs in at least one field, so it
    is appended as a new row.
    """
    readings = decode_live_readings(messages).select(*READING_PAYLOAD_SCHEMA.names)
    return append_updates(deduplicate_stream(readings), table, checkpoint)


def maintain_hourly_totals(
    readings: DataFrame, view: str, checkpoint: str
) -> StreamJob:
    """Maintain totals per clock hour and indicator; late readings update their event-time hour."""
    is_late = F.col("received_at") > F.col("observed_at") + F.expr(LATENESS_THRESHOLD)
    totals_df = (
        readings.filter(F.col("observed_at").isNotNull())
        .groupBy(hour_start(F.col("observed_at")).alias("hour_start"), "indicator_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("amount").alias("amount_sum"),
            F.max("amount").alias("amount_max"),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    return maintain_latest_view(
        totals_df, ["hour_start", "indicator_id"], view, checkpoint
    )


def maintain_latest_readings(
    readings: DataFrame, view: str, checkpoint: str
) -> StreamJob:
    """Maintain the latest reading per municipality and indicator.

    A late reading with an older event time never replaces a newer one, but a later correction does.
    """
    keys = ["municipio_id", "indicator_id"]
    order_by = ["observed_at", "received_at", "reading_id", "amount"]
    valid_df = readings.dropna(subset=[*keys, "observed_at"]).select(*keys, *order_by)
    return maintain_latest_view(
        max_row_per_key(valid_df, keys, order_by), keys, view, checkpoint
    )


def maintain_state_totals(
    messages: DataFrame,
    municipios: DataFrame,
    ufs: DataFrame,
    table: str,
    checkpoint: str,
) -> StreamJob:
    """Maintain a summary table with running totals of valid messages per state and indicator.

    Each batch is pre-aggregated by municipality before the lookup join, which reduces a hot key to
    a few rows.
    """
    summary_table = SummaryTable(
        messages.sparkSession, table, ["uf_sigla", "indicator_id"], STATE_MEASURES
    )

    def aggregate_and_enrich(readings: DataFrame) -> DataFrame:
        municipio_totals_df = summarize(
            readings, ["municipio_id", "indicator_id"], STATE_MEASURES
        )
        return with_state(municipio_totals_df, municipios, ufs)

    def update_totals(readings: DataFrame, batch_id: int) -> None:
        summary_table.add_summary(aggregate_and_enrich(readings), batch_id)

    summary_table.claim(
        aggregate_and_enrich(decode_live_readings(messages)), checkpoint
    )
    return for_each_batch(decode_live_readings(messages), update_totals, checkpoint)


def publish_readings(
    readings: DataFrame, topic: Topic, schema_id: int, checkpoint: str
) -> StreamJob:
    """Publish each reading's payload, keyed by municipality and framed with ``schema_id``."""
    records = to_records(
        readings.select(*READING_PAYLOAD_SCHEMA.names), "municipio_id", schema_id
    )
    return for_each_batch(
        records, lambda batch_df, _: topic.publish(batch_df), checkpoint
    )


def enrich_and_republish(
    messages: DataFrame,
    municipios: DataFrame,
    ufs: DataFrame,
    enriched_topic: Topic,
    dead_letter_topic: Topic,
    schema_id: int,
    checkpoint: str,
) -> StreamJob:
    """Enrich and republish valid messages, and forward the rest unchanged to the dead-letter topic.

    Enriched payloads follow ``ENRICHED_PAYLOAD_SCHEMA`` and are framed with ``schema_id``. A batch
    replayed after a restart publishes identical records again. Every record carries its source
    message's ``ORIGIN_COLUMNS`` as headers, which consumers can use to deduplicate.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("verdict") == VALID
        batch_df.persist()
        try:
            enriched_df = with_state(batch_df.filter(is_valid), municipios, ufs)
            readings = enriched_df.select(
                *ENRICHED_PAYLOAD_SCHEMA.names, *ORIGIN_COLUMNS
            )
            enriched_topic.publish(
                to_records(readings, "municipio_id", schema_id, ORIGIN_COLUMNS)
            )
            dead_letter_topic.publish(
                to_passthrough_records(batch_df.filter(~is_valid))
            )
        finally:
            batch_df.unpersist()

    return for_each_batch(
        decode(messages, READING_PAYLOAD_SCHEMA, READING_REQUIRED_FIELDS),
        publish_batch,
        checkpoint,
    )
