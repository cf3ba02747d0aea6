"""Test that streaming results are unaffected by batching, restarts and replays."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nestflow.operators.hybrid import create_hybrid_view
from nestflow.operators.messages import decode_with_registry, decode_live_readings
from nestflow.plans import streams, streams_sql
from nestflow.schemas import READING_PAYLOAD_SCHEMA, TABLE_SCHEMAS
from nestflow.sources.dataset import read_table
from nestflow.streaming import alerts, readings, sinks, views
from nestflow.streaming.repeats import deduplicate_stream
from nestflow.streaming.sources import read_json_folder, replay_table
from nestflow.topic import FolderTopic, from_records, header, to_records
from tests.odd_rows import at, make_log_line, payload
from tests.support import assert_matches_sql, collect_multiset, make_df, write_files


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, base_dir, schema):
        self.spark = spark
        self.schema = TABLE_SCHEMAS.get(schema, schema)
        self.folder = write_files(base_dir / "feed")
        self.checkpoint = str(base_dir / "checkpoint")
        reader = spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(self.folder)

    def add(self, *rows):
        batch_df = make_df(self.spark, list(rows), self.schema)
        batch_df.coalesce(1).write.mode("append").parquet(self.folder)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "key string, n long")


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Fail a job once, after its sink writes batch 1 but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    errors = [ConnectionError("crashed")]

    def crashing_foreach_batch(writer, handler):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1 and errors:
                raise errors.pop()

        return original_foreach_batch(writer, handle_and_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", crashing_foreach_batch)


def drain_with_simulated_crash(job):
    with pytest.raises(StreamingQueryException, match="crashed"):
        job.drain()
    job.drain()


def test_folder_sink_resumes_from_checkpoint(spark, tmp_path, feed):
    feed.add(("a", 1), ("a", 1))
    feed.add((None, None))
    job = sinks.append_to_folder(feed.stream, f"{tmp_path}/lake", feed.checkpoint)
    row_counts = []
    for run in (job.step, job.drain, job.drain):
        run()
        row_counts.append(spark.read.parquet(f"{tmp_path}/lake").count())
    assert row_counts == [2, 3, 3]


def test_deduplicates_across_batches_and_replays(
    spark, database, feed, crash_after_second_batch
):
    feed.add(("a", 1), ("a", 1), (None, None))
    feed.add(("a", 1), ("b", 1))
    feed.add((None, None), ("b", 1), ("b", 2))
    table = f"{database}.once"
    drain_with_simulated_crash(
        sinks.append_updates(deduplicate_stream(feed.stream), table, feed.checkpoint)
    )
    actual = collect_multiset(spark.table(table).select("key", "n"))
    assert actual == {("a", 1): 1, (None, None): 1, ("b", 1): 1, ("b", 2): 1}


def test_duplicates_are_partially_aggregated_before_state_store(spark, database, feed):
    feed.add(*[("a", 1)] * 500, ("b", 1))
    job = sinks.append_updates(
        deduplicate_stream(feed.stream), f"{database}.once", feed.checkpoint
    )
    query = job.start()
    try:
        query.processAllAvailable()
        with redirect_stdout(io.StringIO()) as plan:
            query.explain()
    finally:
        query.stop()
    assert "partial_min" in plan.getvalue().partition("Exchange")[2]
    assert spark.table(f"{database}.once").count() == 2


def sums(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("keeps_state", [True, False])
def test_view_is_correct_after_replaying_compaction_batch(
    spark, database, feed, crash_after_second_batch, keeps_state
):
    for n in (1, 1, 10, 100):
        feed.add(("a", n), (None, 1))
    view = f"{database}.sums"
    if keeps_state:
        job = views.maintain_latest_view(
            sums(feed.stream), ["key"], view, feed.checkpoint, compact_every=2
        )
    else:
        job = views.maintain_totals_view(
            feed.stream, sums, ["key"], view, feed.checkpoint, compact_every=2
        )
    drain_with_simulated_crash(job)
    assert dict(spark.table(view).collect()) == {"a": 112, None: 4}
    assert spark.table(f"{view}_changes").count() == 4


def test_state_totals_count_replayed_batch_once(
    spark, database, odd_dir, tmp_path, crash_after_second_batch
):
    messages = replay_table(spark, odd_dir, "topic_messages", 4)
    table = f"{database}.totals"
    dimensions = [read_table(spark, odd_dir, name) for name in ("municipios", "ufs")]
    drain_with_simulated_crash(
        readings.maintain_state_totals(messages, *dimensions, table, str(tmp_path))
    )
    totals_df = spark.table(table).drop("first_batch", "last_batch")
    assert_matches_sql(totals_df, streams_sql.LIVE_TOTALS_PER_STATE, odd_dir)


def test_latest_readings_apply_corrections_and_ignore_stale_arrivals(
    spark, database, tmp_path
):
    feed = FileStreamSource(spark, tmp_path, "readings")
    view = f"{database}.latest"
    feed.add((2, at(20), at(20), 1, 101, 7, 50, None))
    feed.add((2, at(20), at(21), 1, 101, 7, None, None))
    feed.add((1, at(10), at(25), 1, 101, 7, 99, None))
    readings.maintain_latest_readings(feed.stream, view, feed.checkpoint).drain()
    assert spark.table(view).collect() == [(1, 101, at(20), at(21), 2, None)]


def test_alerts_appear_while_streaming_and_are_retracted_by_late_data(
    spark, database, tmp_path
):
    feed = FileStreamSource(spark, tmp_path, "log_lines")
    view = f"{database}.alerts"
    query = alerts.maintain_error_alerts(feed.stream, view, feed.checkpoint).start()

    def ingest_and_get_alerts(line_ids, level):
        feed.add(*((n, "main.log", make_log_line(at(1, 10), level)) for n in line_ids))
        query.processAllAvailable()
        return sorted(row.window_start for row in spark.table(view).collect())

    try:
        assert ingest_and_get_alerts([1, 1, 2], "error") == []
        assert ingest_and_get_alerts([2, 3], "error") == [
            *(at(1, 9, m) for m in (15, 30, 45)),
            at(1, 10),
        ]
        assert ingest_and_get_alerts(range(10, 20), "info") == []
    finally:
        query.stop()


def test_every_message_is_ingested_or_rejected(spark, database, tmp_path):
    feed = FileStreamSource(spark, tmp_path, "topic_messages")
    table = f"{database}.live"
    rejects = {None: "no_value", b"{": "bad_json", payload(amount="5"): "bad_type"}
    rejects[payload(None)] = "missing_field"
    feed.add(
        *(
            (0, 0, at(26), None, None, value)
            for value in [payload(), payload(), *rejects]
        )
    )
    readings.ingest_messages(feed.stream, table, feed.checkpoint).drain()
    assert spark.table(table).count() == 2
    assert (
        dict(spark.table(f"{table}_rejects").select("msg_value", "verdict").collect())
        == rejects
    )


def test_hybrid_view_reflects_live_table_appends(spark, database, tmp_path):
    history, live, view = (
        f"{database}.{name}" for name in ("history", "live", "hybrid")
    )
    rows = [
        {"reading_id": 1, "observed_at": at(24)},
        {"reading_id": 2, "observed_at": at(26)},
    ]
    make_df(spark, rows, "readings").write.saveAsTable(history)
    feed = FileStreamSource(spark, tmp_path, "topic_messages")
    job = readings.ingest_messages(feed.stream, live, feed.checkpoint)
    create_hybrid_view(spark, view, history, live, "observed_at", at(25))
    expected = {("history", 1): 1}
    for reading_id in (2, 3):
        feed.add((reading_id, 0, at(26), None, None, payload(reading_id)))
        job.drain()
        expected["live", reading_id] = 1
        assert (
            collect_multiset(spark.table(view).select("side", "reading_id")) == expected
        )


def test_record_not_matching_inferred_schema_is_still_ingested(
    spark, database, tmp_path
):
    input_dir = write_files(tmp_path / "in", a='{"n": 1, "s": "a"}\n{"cut')
    table = f"{database}.found"
    job = sinks.append_to_table(
        read_json_folder(spark, input_dir), table, f"{tmp_path}/checkpoint"
    )
    job.drain()
    mismatched_json = '{"n": "two", "s": "b"}'
    write_files(tmp_path / "in", b=mismatched_json)
    job.drain()
    assert set(collect_multiset(spark.table(table))) == {
        (1, "a", None),
        (None, "b", mismatched_json),
    }


@pytest.mark.parametrize("schema_id", [None, 70_000])
def test_readings_round_trip_through_topic_records(spark, schema_id):
    values = [(1, at(1, micros=1), 5, 2, 3, -4), (2, at(2), None, None, None, None)]
    df = make_df(spark, values, READING_PAYLOAD_SCHEMA)
    broker_columns = {
        "offset": F.lit(0),
        "partition": F.lit(0),
        "timestamp": F.expr("TIMESTAMP '2025-03-03T00:00:00Z'"),
    }
    messages = from_records(
        to_records(df, "municipio_id", schema_id).withColumns(broker_columns)
    )
    envelopes = messages.select("schema_id", "msg_time", "msg_key").collect()
    assert envelopes == [(schema_id, at(3), b"5"), (schema_id, at(3), None)]
    assert collect_multiset(
        decode_live_readings(messages).drop("received_at")
    ) == collect_multiset(df)


def test_published_history_decodes_with_registered_schema(spark, data_dir):
    published_df = streams.readings_to_topic(spark, data_dir)
    registry_df = read_table(spark, data_dir, "schema_versions")
    decoded_df = decode_with_registry(
        published_df, registry_df, READING_PAYLOAD_SCHEMA
    ).filter("verdict = 'valid'")
    expected_df = read_table(spark, data_dir, "readings").dropna(subset="observed_at")
    assert collect_multiset(
        decoded_df.select(*READING_PAYLOAD_SCHEMA.names)
    ) == collect_multiset(expected_df.select(*READING_PAYLOAD_SCHEMA.names))


def test_dead_letters_preserve_raw_bytes_and_restart_loses_no_messages(
    spark, odd_dir, tmp_path, crash_after_second_batch
):
    feed = FileStreamSource(spark, tmp_path, "topic_messages")
    for offset, value in enumerate([payload(), b"\xff", payload(2)]):
        feed.add((offset, 4, at(26), 21, b"\xfe", value))
    output_topic = FolderTopic(f"{tmp_path}/good")
    dlq_topic = FolderTopic(f"{tmp_path}/bad")
    dimensions = [read_table(spark, odd_dir, name) for name in ("municipios", "ufs")]
    job = readings.enrich_and_republish(
        feed.stream, *dimensions, output_topic, dlq_topic, 77, feed.checkpoint
    )
    drain_with_simulated_crash(job)
    enriched_df = from_records(
        output_topic.read(spark), header("msg_offset").alias("origin")
    )
    assert set(collect_multiset(enriched_df.select("origin", "schema_id"))) == {
        ("0", 77),
        ("2", 77),
    }
    dlq_df = dlq_topic.read(spark).select(
        "key", "value", header("msg_partition"), header("msg_offset")
    )
    assert set(collect_multiset(dlq_df)) == {(b"\xfe", b"\xff", "4", "1")}
