"""Tests that ordering operators match standard window functions when keys span partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nestflow.operators import ordering
from tests.support import collect_multiset, make_df


def make_ordered_window():
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture
def rows(spark, many_slices):
    """Return rows with two hot keys (one null) that span partitions, plus many infrequent keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN NULL ELSE chr(97 + id % 20) END"
    return spark.range(400).selectExpr(
        f"{key_expr} AS key", "xxhash64(id) AS place", "id AS value"
    )


def test_row_numbers_continue_across_partitions(rows):
    expected_df = rows.withColumn("number", F.row_number().over(make_ordered_window()))
    assert collect_multiset(
        ordering.with_row_number_per_key(rows, ["key"], ["place"], "number")
    ) == collect_multiset(expected_df)


def test_lag_crosses_partitions_but_not_keys(rows):
    expected_df = rows.withColumn(
        "previous", F.lag("value").over(make_ordered_window())
    )
    result_df = ordering.with_lag(rows, ["key"], ["place"], "value", "previous")
    assert collect_multiset(result_df) == collect_multiset(expected_df)


def test_global_row_number_follows_sort_order(rows):
    ranked_rows = ordering.with_global_row_number(
        rows, [F.desc("value")], "number"
    ).collect()
    assert [(row.number, row.value) for row in ranked_rows] == [
        (n, 400 - n) for n in range(1, 401)
    ]


def test_max_row_per_key_returns_full_row_and_ranks_nulls_lowest(spark):
    versions = [
        ("a", 1, 9, "old"),
        ("a", 2, None, "new"),
        (None, 1, None, "x"),
        (None, 1, -5, "y"),
    ]
    df = make_df(spark, versions, "key string, time int, amount int, note string")
    result_df = ordering.max_row_per_key(df, ["key"], ["time", "amount"])
    assert set(collect_multiset(result_df)) == {versions[1], versions[3]}
