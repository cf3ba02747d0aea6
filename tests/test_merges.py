"""Tests that merges are idempotent, resumable and order-independent, and avoid needless rewrites."""

import pytest

from nestflow.jobs import merges
from nestflow.sinks import tables
from nestflow.sinks.keyed import KeyedTable
from nestflow.sinks.tables import read_sharded_table
from nestflow.sources.dataset import read_table
from nestflow.storage import locate
from tests.odd_rows import at, document, make_member, payload, served
from tests.support import collect_multiset, make_df


def make_documents_df(spark, *documents):
    rows = [
        {"record_id": n, "extracted_at": at(1), **doc}
        for n, doc in enumerate(documents)
    ]
    return make_df(spark, rows, "aglomeracao_docs")


@pytest.fixture
def serving_table(spark, database):
    df = make_df(spark, [served(str(n), n) for n in range(20)], "served_rows")
    return KeyedTable.create(df, f"{database}.served", "aglomeracao_id")


def collect_members(spark, table):
    return collect_multiset(
        spark.table(table.name).select("aglomeracao_id", "municipio_id")
    )


def stop(*arguments):
    raise ConnectionError("stopped")


def test_interrupted_upsert_can_be_retried(spark, serving_table, monkeypatch):
    documents_df = make_documents_df(
        spark, *(document(str(n), [make_member(-1)]) for n in range(30))
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables, "location_clause", stop)
        merges.upsert_documents(documents_df, serving_table)
    assert collect_members(spark, serving_table) == {(str(n), n): 1 for n in range(20)}
    for _ in range(2):
        merges.upsert_documents(documents_df, serving_table)
        assert collect_members(spark, serving_table) == {
            (str(n), -1): 1 for n in range(30)
        }


def test_sparse_upsert_does_not_rewrite_base_files(spark, database):
    df = make_df(spark, [served(str(n), n) for n in range(2000)], "served_rows")
    table = KeyedTable.create(df, f"{database}.served", "aglomeracao_id")
    base_files = set(table.read().inputFiles())
    documents_df = make_documents_df(
        spark, *(document(str(n), [make_member(-1)]) for n in range(0, 2000, 100))
    )
    merges.upsert_documents(documents_df, table)
    assert base_files < set(table.read().inputFiles())
    assert spark.table(table.batches_table).count() == 2000 + 2 * 20
    assert collect_members(spark, table) == {
        (str(n), n if n % 100 else -1): 1 for n in range(2000)
    }


def test_compaction_recovers_from_failure_and_supersedes_old_versions(
    spark, serving_table, monkeypatch
):
    for members in ([make_member(-1)], []):
        merges.upsert_documents(
            make_documents_df(spark, document("3", members)), serving_table
        )
    expected = {(str(n), n): 1 for n in range(20) if n != 3}
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("nestflow.sinks.keyed.partition_numbers", stop)
        serving_table.compact()
    assert collect_members(spark, serving_table) == expected

    new_rows_df = make_df(spark, [served("new", 1)], "served_rows")
    serving_table.upsert(new_rows_df, new_rows_df, compact_after=3)
    assert spark.table(serving_table.batches_table).count() == 20
    superseded_folders = tables.list_superseded_folders(
        spark, serving_table.batches_table
    )
    assert len(superseded_folders) == 5 and all(
        locate(spark, folder).exists() for folder in superseded_folders
    )
    active_paths = "".join(serving_table.read().inputFiles())
    assert not any(
        folder.rpartition("/")[2] in active_paths for folder in superseded_folders
    )
    assert collect_members(spark, serving_table) == expected | {("new", 1): 1}


def test_upsert_can_empty_and_repopulate_table(spark, serving_table):
    empty_documents_df = make_documents_df(
        spark, *(document(str(n), []) for n in range(20))
    )
    merges.upsert_documents(empty_documents_df, serving_table)
    assert collect_members(spark, serving_table) == {}
    merges.upsert_documents(
        make_documents_df(spark, document("3", [make_member(7)])), serving_table
    )
    assert collect_members(spark, serving_table) == {("3", 7): 1}


def test_registry_merge_is_idempotent(spark, database, odd_dir):
    documents_df, registry_df = (
        read_table(spark, odd_dir, name) for name in ("aglomeracao_docs", "municipios")
    )
    table = KeyedTable.create(registry_df, f"{database}.registry", "municipio_id")
    assert merges.merge_registry(documents_df, table).count() > 0
    merged_rows = collect_multiset(table.read())
    assert merges.merge_registry(documents_df, table).count() == 0
    assert collect_multiset(table.read()) == merged_rows


def test_message_merge_is_order_independent_and_idempotent(
    spark, database, odd_dir, tmp_path
):
    messages_df = read_table(spark, odd_dir, "topic_messages")
    early_df = messages_df.filter("msg_offset < 3")
    late_df = messages_df.filter("msg_offset >= 3")

    def merge_and_collect(table_name, *batches):
        merges.create_history_table(
            read_table(spark, odd_dir, "readings"), f"{database}.{table_name}"
        )
        for batch_df in batches:
            merges.merge_messages(
                batch_df, f"{database}.{table_name}", f"{tmp_path}/{table_name}"
            )
        return collect_multiset(read_sharded_table(spark, f"{database}.{table_name}"))

    assert merge_and_collect("at_once", messages_df) == merge_and_collect(
        "in_parts", late_df, early_df, late_df
    )


def test_message_merge_keeps_existing_row_on_tie_and_writes_rejects_once(
    spark, database, tmp_path
):
    table = f"{database}.history"
    existing_row = (1, at(26, 10), at(27), 1, 101, 7, 5, '{"a": 1}')
    merges.create_history_table(make_df(spark, [existing_row], "readings"), table)
    payloads = enumerate([payload(), b"\xff"])
    messages_df = make_df(
        spark, [(n, 0, at(27), 1, None, v) for n, v in payloads], "topic_messages"
    )
    for _ in range(2):
        merges.merge_messages(messages_df, table, str(tmp_path))
    assert read_sharded_table(spark, table).collect() == [existing_row]
    rejects_df = spark.read.parquet(str(tmp_path)).select("msg_value", "verdict")
    assert rejects_df.collect() == [(b"\xff", "bad_json")]


def test_deduplicate_table_is_idempotent(spark, database):
    table = f"{database}.served"
    df = make_df(spark, [served("1", 1), served("1", 1), {}, {}, {}], "served_rows")
    df.write.saveAsTable(table)
    assert sorted(
        row.copies for row in merges.deduplicate_table(spark, table).collect()
    ) == [2, 3]
    assert sorted(
        row.copies for row in merges.deduplicate_table(spark, table).collect()
    ) == [1, 1]
    assert collect_multiset(spark.table(table)) == collect_multiset(df.distinct())
