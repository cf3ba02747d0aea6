"""Test catalog tables: creation, appends, SQL execution, bucketing and write partitioning."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from nestflow import catalog
from nestflow.catalog import SchemaMismatchError, ensure_table
from nestflow.schemas import INT, SERVING_ROW_SCHEMA, TEXT, build_struct
from nestflow.sinks.layout import NUM_SALT_BUCKETS, repartition_for_write
from nestflow.sinks.tables import (
    append_by_name,
    read_without_bucketing,
    overwrite_table,
    write_bucketed,
)
from tests.support import collect_multiset, make_df, count_shuffles

SCHEMA = build_struct(code=TEXT, name=TEXT)


@pytest.fixture
def table(spark, database):
    ensure_table(spark, f"{database}.places", SCHEMA, {"code": 2})
    append_by_name(
        make_df(spark, [("Um", "ãé")], "name string, code string"), f"{database}.places"
    )
    return f"{database}.places"


def test_ensure_table_preserves_rows_appended_by_name(spark, table):
    ensure_table(spark, table, SCHEMA, {"code": 2})
    assert spark.table(table).collect() == [("ãé", "Um")]


@pytest.mark.parametrize(
    "schema, limits",
    [
        (build_struct(code=TEXT, name=INT), {"code": 2}),
        (SCHEMA, {"code": 3}),
        (SERVING_ROW_SCHEMA, None),
    ],
)
def test_ensure_table_rejects_schema_mismatch(spark, table, schema, limits):
    with pytest.raises(SchemaMismatchError):
        ensure_table(spark, table, schema, limits)


def test_append_rejects_schema_mismatch_and_strings_over_length_limit(spark, table):
    with pytest.raises(SchemaMismatchError):
        append_by_name(make_df(spark, [("a", "b")], "code string, nome string"), table)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        append_by_name(make_df(spark, [("abc", "b")], SCHEMA), table)
    assert spark.table(table).count() == 1


def test_schema_round_trips_through_field_spec(spark, database):
    spec = catalog.build_field_spec("places", SERVING_ROW_SCHEMA)
    assert spec["dimensionFieldSpecs"][2] == {"name": "municipio_id", "dataType": "INT"}
    assert (
        spark.table(catalog.ensure_table_from_spec(spark, database, spec)).schema
        == SERVING_ROW_SCHEMA
    )


def test_run_sql_binds_parameters_and_restores_current_database(spark, database, table):
    statement = "SELECT count(*) FROM places WHERE code = :code"
    assert catalog.run_sql(spark, statement, database, {"code": "ãé"}).first()[0] == 1
    assert (
        catalog.run_sql(spark, statement, database, {"code": "' OR ''='"}).first()[0]
        == 0
    )
    with pytest.raises(AnalysisException):
        catalog.run_sql(spark, "SELECT * FROM nowhere", database)
    assert spark.catalog.currentDatabase() == "default"


def test_overwrite_table_from_itself_preserves_existing_files(
    spark, database, tmp_path
):
    location = tmp_path / "it's a folder"
    table = f"{database}.places"
    ensure_table(spark, table, SCHEMA, location=str(location))
    append_by_name(make_df(spark, [("a", "b")], SCHEMA), table)
    original_files = set(location.rglob("*.parquet"))
    for expected in (2, 4):
        overwrite_table(spark.table(table).union(spark.table(table)), table)
        assert spark.table(table).count() == expected
    assert original_files < set(location.rglob("*.parquet")) and list(
        tmp_path.iterdir()
    ) == [location]


def test_bucketing_avoids_shuffle_and_unbucketed_read_distributes_hot_key(
    spark, database
):
    df = spark.range(400, numPartitions=4).selectExpr("IF(id % 4 = 0, id, NULL) AS key")
    table = f"{database}.bucketed"
    write_bucketed(df, table, ["key"], 4)
    assert count_shuffles(spark.table(table).groupBy("key").count()) == 0
    unbucketed_df = read_without_bucketing(spark, table)
    assert (
        len(
            collect_multiset(
                unbucketed_df.filter("key IS NULL").select(F.spark_partition_id())
            )
        )
        > 1
    )
    assert collect_multiset(unbucketed_df.groupBy("key").count()) == collect_multiset(
        df.groupBy("key").count()
    )


def test_skewed_partition_is_written_by_bounded_number_of_tasks(spark, many_slices):
    df = spark.range(1_000, numPartitions=4 * NUM_SALT_BUCKETS).withColumn(
        "day", F.lit(1)
    )
    assert count_shuffles(repartition_for_write(df, F.col("day"), output_count=3)) == 0
    rows_per_task = collect_multiset(
        repartition_for_write(df, F.col("day")).select(F.spark_partition_id())
    )
    assert 2 < len(rows_per_task) <= NUM_SALT_BUCKETS
