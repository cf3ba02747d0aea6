"""Test summary tables, cubes, the hybrid view and sketch error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nestflow.jobs.summaries import SummaryTable
from nestflow.operators.sketches import find_heavy_hitters, estimate_percentiles
from nestflow.operators.summary import (
    ROW_COUNT,
    cube,
    select_cuboid,
    sum_measure,
    summarize,
)
from nestflow.plans import analytics
from tests.odd_rows import at
from tests.support import collect_multiset, make_df, read_table_rows

MEASURES = (ROW_COUNT, sum_measure("amount"))


@pytest.fixture
def rows(spark):
    values = [("a", "x", 1), ("a", None, 2), (None, "x", None)]
    return make_df(spark, values, "day string, kind string, amount int")


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_summary_applies_each_batch_once(spark, database, rows):
    summary = SummaryTable(spark, f"{database}.summary", ["day"], MEASURES)
    applied = [summary.add_rows(rows, batch_id) for batch_id in (0, 1, 1, 0)]
    assert applied == [True, True, False, False]
    assert set(collect_multiset(summary.answer(["day"]))) == {
        ("a", 4, 6),
        (None, 2, None),
    }


def test_summary_queries_do_not_scan_source_files(spark, odd_dir):
    for plan in (analytics.summary_query, analytics.approx_distinct_summary):
        assert not any(odd_dir in path for path in plan(spark, odd_dir).inputFiles())


def test_cube_with_grouping_sets_distinguishes_null_from_rolled_up(rows):
    dimensions = ["day", "kind"]
    cube_df = cube(
        summarize(rows, dimensions, MEASURES), dimensions, MEASURES, [["day"], ["kind"]]
    )
    assert {row.rolled_up for row in cube_df.collect()} == {1, 2}
    by_kind_df = select_cuboid(cube_df, dimensions, ["kind"]).select(
        "kind", "row_count"
    )
    assert dict(by_kind_df.collect()) == {"x": 2, None: 1}
    with pytest.raises(ValueError, match="colour"):
        select_cuboid(cube_df, dimensions, ["colour"])


def test_hybrid_view_supports_sql_and_boundary_updates(spark, odd_dir):
    def query_sides(boundary):
        analytics.hybrid_table(spark, odd_dir, boundary)
        statement = (
            f"SELECT DISTINCT side FROM {analytics.HYBRID_VIEW} WHERE reading_id = 5"
        )
        return [row.side for row in spark.sql(statement).collect()]

    assert query_sides(at(25)) == ["history"]
    assert query_sides(at(25, micros=-1)) == ["live"]


def test_approx_distinct_station_counts_are_within_five_percent(spark, any_dir):
    groups = defaultdict(list, {("all", None): []})
    for row in read_table_rows(any_dir, "readings"):
        for group in (("all", None), ("indicator", row["indicator_id"])):
            groups[group].append(row["station_id"])
    actual = analytics.approx_distinct_summary(spark, any_dir).collect()
    assert Counter((row.grain, row.indicator_id) for row in actual) == Counter(
        groups.keys()
    )
    for row in actual:
        stations = groups[row.grain, row.indicator_id]
        distinct_count = len(set(stations) - {None})
        assert row.row_count == len(stations)
        assert abs(row.stations - distinct_count) <= 0.05 * distinct_count


def test_approx_percentiles_are_input_values_within_rank_error(spark, any_dir):
    groups = defaultdict(list)
    for row in read_table_rows(any_dir, "readings"):
        if row["amount"] is not None:
            groups[row["indicator_id"]].append(row["amount"])
    actual = analytics.approx_amount_percentiles(spark, any_dir).collect()
    assert {row.indicator_id for row in actual} == groups.keys()
    for row in actual:
        amounts = sorted(groups[row.indicator_id])
        tolerance = 0.001 * len(amounts) + 1
        assert row.amount_count == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_approx_percentiles_stay_within_rank_error_at_sketch_capacity(
    spark, many_slices
):
    size = 1_000_003
    permuted_df = spark.range(size, numPartitions=7).selectExpr(
        f"id * 7919 % {size} AS n"
    )
    actual = estimate_percentiles(
        permuted_df, [], "n", {"median": 0.5, "tail": 0.99}
    ).first()
    assert actual == pytest.approx((size, 0.5 * size, 0.99 * size), abs=0.001 * size)


def assert_heavy_hitters(actual, counts):
    total = counts.total()
    estimates = {row[0]: row.row_estimate for row in actual}
    assert {
        key for key, count in counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    assert all(row.all_rows == total for row in actual)
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.009 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


def test_finds_all_heavy_hitter_municipalities(spark, any_dir):
    counts = Counter(
        row["municipio_id"] for row in read_table_rows(any_dir, "readings")
    )
    del counts[None]
    assert_heavy_hitters(
        analytics.approx_heavy_municipios(spark, any_dir).collect(), counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, many_slices
):
    size = 200_000
    key = F.when(F.col("id") % 100 < 3, F.col("id") % 100).when(
        F.col("id") % 115 == 4, 3
    )
    keys_df = spark.range(size, numPartitions=5).select(
        F.coalesce(key, -F.col("id")).alias("key")
    )
    actual = find_heavy_hitters(keys_df, "key", share=0.01, tolerance=0.001).collect()
    assert {row.key for row in actual} == {0, 1, 2}
    assert_heavy_hitters(actual, Counter(keys_df.toArrow()["key"].to_pylist()))
