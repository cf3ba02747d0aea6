"""Tests for reports with nondeterministic row selection and for ranking edge cases."""

from collections import Counter

from nestflow.operators.counts import top_groups
from nestflow.plans import reports
from tests.support import collect_multiset, make_df, read_table_rows


def test_preview_returns_ten_source_rows(spark, data_dir):
    result_rows = collect_multiset(reports.preview_limit(spark, data_dir))
    assert result_rows.total() == 10
    assert result_rows <= Counter(
        tuple(row.values()) for row in read_table_rows(data_dir, "served_rows")
    )


def test_state_filter_returns_twenty_matching_rows(spark, data_dir):
    state_rows = [
        row
        for row in read_table_rows(data_dir, "served_rows")
        if row["uf_sigla"] == "SP"
    ]
    result_rows = collect_multiset(reports.filter_equals_limit(spark, data_dir))
    assert result_rows.total() == 20
    assert result_rows <= Counter(
        (row["municipio_nome"], row["aglomeracao_nome"]) for row in state_rows
    )


def test_state_filter_requires_exact_match(spark, odd_dir):
    assert reports.filter_equals_limit(spark, odd_dir, state="sp").count() == 1


def test_group_limit_applies_after_aggregation(spark, data_dir):
    expected_counts = Counter(
        row["regiao_nome"] for row in read_table_rows(data_dir, "served_rows")
    )
    actual_counts = dict(
        reports.count_by_group_limit(spark, data_dir, groups=3).collect()
    )
    assert len(actual_counts) == 3 and actual_counts.items() <= expected_counts.items()


def test_top_groups_breaks_ties_by_name_ascending_with_nulls_last(spark):
    df = make_df(
        spark, [(name,) for name in [None, "b", "a", "B", "z", "z"]], "name string"
    )
    assert top_groups(df, ["name"], k=3).collect() == [
        ("z", 2, 1),
        ("B", 1, 2),
        ("a", 1, 3),
    ]
