"""Streaming jobs that run over replayed tables.

Each plan stops its job after the first micro-batch and restarts it, so every run exercises
checkpoint recovery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.catalog import qualify_with_new_database
from nestflow.operators.counts import count_by
from nestflow.operators.messages import decode
from nestflow.schemas import (
    ENRICHED_PAYLOAD_SCHEMA,
    READING_PAYLOAD_SCHEMA,
    READING_REQUIRED_FIELDS,
)
from nestflow.scratch import new_folder
from nestflow.sinks.tables import BATCH_COLUMN
from nestflow.sources.dataset import read_table
from nestflow.sources.replay import deliver_files, filter_ndjson_lines
from nestflow.streaming import alerts, readings
from nestflow.streaming.job import StreamJob
from nestflow.streaming.sinks import append_to_folder, append_to_table
from nestflow.streaming.sources import read_json_folder, replay_table
from nestflow.topic import (
    ORIGIN_COLUMNS,
    BrokerTopic,
    FolderTopic,
    Topic,
    from_records,
    header,
    read_topic,
)


def _run_with_restart(job: StreamJob) -> None:
    job.step()
    job.drain()


def _new_checkpoint(spark: SparkSession) -> str:
    return new_folder(spark, "progress")


def checkpointed_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into a Parquet directory with exactly-once semantics."""
    stream_df = replay_table(spark, data_dir, "readings")
    output_dir = new_folder(spark, "lake")
    _run_with_restart(append_to_folder(stream_df, output_dir, _new_checkpoint(spark)))
    return spark.read.schema(stream_df.schema).parquet(output_dir)


def _create_topic(spark: SparkSession, servers: str, name: str) -> Topic:
    return (
        BrokerTopic(servers, name)
        if servers
        else FolderTopic(new_folder(spark, "topic"))
    )


def readings_to_topic(
    spark: SparkSession,
    data_dir: str,
    servers: str = "",
    topic: str = "readings",
    schema_id: int = 0,
) -> DataFrame:
    """Publish historical readings as keyed topic records to backfill a new consumer.

    Without ``servers``, the topic is backed by a directory. ``schema_id`` defaults to the id of
    the oldest registered schema version that contains all payload fields, or 0 if there is none.
    """
    registry_df = read_table(spark, data_dir, "schema_versions")
    missing_fields = F.array_except(
        F.lit(READING_PAYLOAD_SCHEMA.names), F.col("field_specs.name")
    )
    matching_version = (
        registry_df.filter(F.size(missing_fields) == 0)
        .orderBy("version_no", "schema_id")
        .first()
    )
    schema_id = schema_id or (matching_version.schema_id if matching_version else 0)

    history_df = replay_table(spark, data_dir, "readings")
    target_topic = _create_topic(spark, servers, topic)
    _run_with_restart(
        readings.publish_readings(
            history_df, target_topic, schema_id, _new_checkpoint(spark)
        )
    )
    return from_records(target_topic.read(spark)).selectExpr(
        "schema_id", "string(msg_key) AS msg_key", "string(msg_value) AS msg_value"
    )


def topic_enrich_republish(
    spark: SparkSession,
    data_dir: str,
    servers: str = "",
    source: str = "",
    enriched: str = "enriched",
    dead_letter: str = "dead_letter",
    schema_id: int = 1,
) -> DataFrame:
    """Republish valid messages enriched with their state, dead-letter the rest, and read both back.

    Without ``servers``, the topics are backed by directories. Without a ``source`` topic, stored
    messages are replayed. ``schema_id`` is the enriched payload's id in the consumers' registry.
    """
    if source:
        messages_df = read_topic(spark, servers, source)
    else:
        messages_df = replay_table(spark, data_dir, "topic_messages")
    dimension_dfs = [
        read_table(spark, data_dir, name) for name in ("municipios", "ufs")
    ]
    enriched_topic, dead_letter_topic = (
        _create_topic(spark, servers, name) for name in (enriched, dead_letter)
    )
    checkpoint = _new_checkpoint(spark)
    job = readings.enrich_and_republish(
        messages_df,
        *dimension_dfs,
        enriched_topic,
        dead_letter_topic,
        schema_id,
        checkpoint,
    )
    _run_with_restart(job)

    origin_columns = [
        header(name).cast(messages_df.schema[name].dataType).alias(name)
        for name in ORIGIN_COLUMNS
    ]
    consumed_df = from_records(enriched_topic.read(spark), F.col("headers"))
    decoded_df = decode(
        consumed_df, ENRICHED_PAYLOAD_SCHEMA, READING_REQUIRED_FIELDS
    ).select(
        *origin_columns,
        F.lit(enriched).alias("topic"),
        F.col("msg_key").cast("string").alias("record_key"),
        *ENRICHED_PAYLOAD_SCHEMA.names,
    )
    dead_letter_df = dead_letter_topic.read(spark).select(
        *origin_columns,
        F.lit(dead_letter).alias("topic"),
        F.hex("value").alias("raw_hex"),
    )
    return decoded_df.unionByName(dead_letter_df, allowMissingColumns=True).distinct()


def topic_to_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's valid readings into a table and store invalid messages separately."""
    messages_df = replay_table(spark, data_dir, "topic_messages")
    table = qualify_with_new_database(spark, "live")
    _run_with_restart(
        readings.ingest_messages(messages_df, table, _new_checkpoint(spark))
    )
    return spark.table(table)


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's readings, deduplicating redelivered messages."""
    messages_df = replay_table(spark, data_dir, "topic_messages")
    table = qualify_with_new_database(spark, "live")
    _run_with_restart(
        readings.ingest_distinct_readings(messages_df, table, _new_checkpoint(spark))
    )
    return spark.table(table).drop(BATCH_COLUMN)


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly totals per indicator, including late-arriving readings."""
    stream_df = replay_table(spark, data_dir, "readings")
    view = qualify_with_new_database(spark, "hourly")
    _run_with_restart(
        readings.maintain_hourly_totals(stream_df, view, _new_checkpoint(spark))
    )
    return spark.table(view)


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading per municipality and indicator."""
    stream_df = replay_table(spark, data_dir, "readings")
    view = qualify_with_new_database(spark, "latest")
    _run_with_restart(
        readings.maintain_latest_readings(stream_df, view, _new_checkpoint(spark))
    )
    return spark.table(view)


def stream_lookup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of the topic's readings per state and indicator."""
    messages_df = replay_table(spark, data_dir, "topic_messages")
    table = qualify_with_new_database(spark, "totals")
    municipios_df, ufs_df = (
        read_table(spark, data_dir, name) for name in ("municipios", "ufs")
    )
    job = readings.maintain_state_totals(
        messages_df, municipios_df, ufs_df, table, _new_checkpoint(spark)
    )
    _run_with_restart(job)
    return spark.table(table).drop("first_batch", "last_batch")


def stream_log_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect error spikes per logger over one-hour sliding windows."""
    lines_df = replay_table(spark, data_dir, "log_lines")
    view = qualify_with_new_database(spark, "alerts")
    _run_with_restart(
        alerts.maintain_error_alerts(lines_df, view, _new_checkpoint(spark))
    )
    return spark.table(view)


def file_stream_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming NDJSON files into a table with an inferred schema and count rows by state.

    The schema is inferred from about half of the files; the rest arrive later.
    """
    landing_dir = new_folder(spark, "inbox")
    table = qualify_with_new_database(spark, "records")
    group_keys = ["regiao_nome", "uf_sigla"]
    job = None
    for _ in deliver_files(
        filter_ndjson_lines(read_table(spark, data_dir, "drop_lines")), landing_dir
    ):
        if job is None:
            records_df = read_json_folder(spark, landing_dir, as_text=group_keys)
            job = append_to_table(records_df, table, _new_checkpoint(spark))
        job.drain()
    return count_by(spark.table(table), group_keys)
