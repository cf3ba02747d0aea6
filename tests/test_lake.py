"""Tests that compaction preserves rows, caps rows per file and skips already compact partitions."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nestflow.jobs import lake
from nestflow.plans.files import lake_compaction
from tests.odd_rows import at
from tests.support import assert_matches_sql, collect_multiset, make_df

MAX_ROWS = 10


@pytest.fixture
def readings(spark):
    """Return readings for four day partitions: compact, fragmented, oversized and fragmented null."""
    timestamps = [(at(1), at(1))] * 10 + [(at(3), at(3))] * 95
    timestamps += [
        (observed_at, at(day)) for observed_at in (at(2), None) for day in range(2, 8)
    ]
    rows = [(n // 2, *pair, 1, 2, 3, n, "{}") for n, pair in enumerate(timestamps)]
    return make_df(spark, rows, "readings").coalesce(1)


@pytest.fixture
def table(readings, database):
    lake.write_daily_batches(readings, f"{database}.lake")
    return f"{database}.lake"


def count_rows_per_file(spark, table) -> Counter:
    """Return row counts keyed by (day, file path)."""
    return collect_multiset(
        spark.table(table).selectExpr("day(observed_day)", "_metadata.file_path")
    )


def test_compaction_rewrites_only_fragmented_or_oversized_partitions(
    spark, readings, table
):
    counts_before = count_rows_per_file(spark, table)
    assert Counter(day for day, _ in counts_before) == {1: 1, 2: 6, 3: 1, None: 6}
    assert len(lake.compact_lake(spark, table, "observed_day", MAX_ROWS)) == 3
    counts_after = count_rows_per_file(spark, table)
    files_per_day = Counter(day for day, _ in counts_after)
    assert 10 <= files_per_day.pop(3) <= 19 and files_per_day == {1: 1, 2: 1, None: 1}
    assert max(counts_after.values()) == MAX_ROWS and [
        day for day, _ in counts_before & counts_after
    ] == [1]
    assert collect_multiset(
        spark.table(table).drop("observed_day")
    ) == collect_multiset(readings)
    assert lake.compact_lake(spark, table, "observed_day", MAX_ROWS) == []


def test_empty_file_triggers_partition_compaction(spark, table):
    (path,) = (
        Path(path.removeprefix("file:"))
        for day, path in count_rows_per_file(spark, table)
        if day == 1
    )
    pq.write_table(pq.read_schema(path).empty_table(), path.with_name("empty.parquet"))
    lake.compact_lake(spark, table, "observed_day", MAX_ROWS)
    assert len(spark.table(table).inputFiles()) == len(
        count_rows_per_file(spark, table)
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, readings, table, monkeypatch
):
    clause_builders = iter([lake.location_clause])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            lake, "location_clause", lambda *args: next(clause_builders)(*args)
        )
        lake.compact_lake(spark, table, "observed_day", MAX_ROWS)
    assert collect_multiset(
        spark.table(table).drop("observed_day")
    ) == collect_multiset(readings)
    assert len(lake.compact_lake(spark, table, "observed_day", MAX_ROWS)) == 2
    assert collect_multiset(
        spark.table(table).drop("observed_day")
    ) == collect_multiset(readings)


def test_sample_readings_compact_to_one_file_per_day(spark, data_dir):
    expected_sql = """
        SELECT observed_at::DATE AS observed_day, count(*) AS row_count,
               sum(amount)::BIGINT AS amount_sum, count(DISTINCT received_at::DATE) AS deliveries,
               1::BIGINT AS file_count
        FROM readings GROUP BY 1"""
    assert_matches_sql(lake_compaction(spark, data_dir), expected_sql, data_dir)
