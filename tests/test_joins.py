"""Tests for dimension lookups and salted joins."""

import pytest
from pyspark.sql import functions as F

from nestflow.operators import joins, skew
from nestflow.operators.graph.extract import join_outgoing_edges
from nestflow.operators.joins import Dimension, DuplicateKeyError, lookup
from nestflow.operators.skew import SaltedKey
from nestflow.session import session_settings
from tests.support import collect_multiset, make_df, get_plan_text


@pytest.fixture
def facts(spark):
    return spark.range(300).selectExpr("id", "IF(id % 3 = 0, 1, NULLIF(id, 2)) AS key")


def test_lookup_rejects_duplicate_dimension_keys(spark, facts):
    dimension_df = make_df(spark, [(1, "a"), (1, "b")], "key long, label string")
    with pytest.raises(DuplicateKeyError, match="key 1 occurs more than once"):
        lookup(facts, Dimension(dimension_df, "key"))


@pytest.mark.parametrize("max_bytes, is_broadcast", [(1_000, True), (10, False)])
def test_lookup_preserves_fact_rows_and_broadcasts_only_small_dimensions(
    spark, as_if_large, monkeypatch, facts, max_bytes, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    dimension_df = make_df(
        spark, [(1, "a"), (None, "b"), (None, "c")], "key long, label string"
    )
    labels_df = lookup(facts, Dimension(dimension_df, "key")).select("label")
    assert collect_multiset(labels_df) == {("a",): 101, (None,): 199}
    assert ("Broadcast" in get_plan_text(labels_df)) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, facts, how):
    labels_df = make_df(
        spark, [(1, "a"), (1, "b"), (4, "c"), (999, "d")], "key long, label string"
    )
    salted_key = SaltedKey.from_rows(facts, "key")
    assert salted_key.hot == (1,)
    assert collect_multiset(salted_key.join(facts, labels_df, how)) == collect_multiset(
        facts.join(labels_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(as_if_large, many_slices, facts):
    joined_df = SaltedKey.from_rows(facts, "key").join(
        facts, facts.groupBy("key").count()
    )
    key_partition_counts = collect_multiset(
        joined_df.select("key", F.spark_partition_id())
    )
    assert max(key_partition_counts.values()) < 101 / 3


def test_salted_join_preserves_rows_when_hot_keys_exceed_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(100).selectExpr("id", "id % 5 AS key")
    salted_key = SaltedKey.from_rows(df, "key")
    assert len(salted_key.hot) == 2
    assert salted_key.join(df, df.groupBy("key").count()).count() == 100


def test_hot_key_threshold_scales_with_row_count(spark):
    thresholds = [
        skew.get_hot_key_threshold(spark, row_count)
        for row_count in (10, 1_600_000, 10**12)
    ]
    assert thresholds == [skew.MIN_HOT_KEY_ROWS, 100_000, skew.DEFAULT_HOT_KEY_ROWS]


def test_aqe_splits_skewed_partitions_in_unsalted_joins(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    edges_df = spark.range(30_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, id, 1) AS id",
        "IF(id % 3 = 0, 'a', 'b') AS kind",
        "xxhash64(id) AS to_id",
    )
    vertices_df = make_df(spark, [(1, "b"), (2, "a"), (3, "a")], "id long, kind string")
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_settings):
        enriched_df = lookup(edges_df, Dimension(vertices_df, "id"))
        for joined_df in (enriched_df, join_outgoing_edges(vertices_df, edges_df)):
            joined_df.collect()
            assert "skew=true" in get_plan_text(joined_df)
