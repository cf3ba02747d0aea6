"""Tests for scans and shuffles in Spark's physical plans."""

import re

import pytest

from nestflow.operators.search import term_postings
from nestflow.plans import analytics, quality, reports, search
from nestflow.sources.dataset import read_for_parsing, read_table
from tests.support import get_plan_text, count_shuffles


@pytest.mark.parametrize(
    "plan",
    [
        quality.string_limit_violations,
        analytics.lookup_join,
        analytics.hybrid_table,
    ],
)
def test_row_level_plans_avoid_shuffles_and_python_udfs(spark, odd_dir, plan):
    df = plan(spark, odd_dir)
    assert count_shuffles(df) == 0
    assert not re.search("Python|Arrow|Pandas", get_plan_text(df))


def test_term_postings_does_not_shuffle(spark, odd_dir):
    assert count_shuffles(term_postings(read_table(spark, odd_dir, "documents"))) == 0


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    assert "EqualTo(uf_sigla,SP)" in get_plan_text(
        reports.filter_equals_limit(spark, odd_dir)
    )
    assert "struct<regiao_nome:string>" in get_plan_text(
        reports.count_by_group(spark, odd_dir)
    )
    assert "LessThan(observed_at," in get_plan_text(
        analytics.hybrid_table(spark, odd_dir)
    )


def test_top_k_avoids_full_sort(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_plan_text(
        reports.top_k_groups(spark, odd_dir)
    )
    for plan in (reports.top_groups_per_state, search.full_text_search):
        assert "row_number(), 10, Partial" in get_plan_text(plan(spark, odd_dir))


@pytest.mark.parametrize(
    "plan, costly",
    [
        (analytics.hybrid_state_dashboard, "from_json("),
        (analytics.json_path_query, "parseJson("),
        (search.full_text_search, "regexp_extract_all("),
    ],
)
def test_text_is_parsed_only_once(spark, odd_dir, plan, costly):
    assert get_plan_text(plan(spark, odd_dir)).count(costly) == 1


def test_read_for_parsing_repartitions_only_tables_with_few_files(
    spark, data_dir, tmp_path
):
    assert count_shuffles(read_for_parsing(spark, data_dir, "documents")) == 1
    repartitioned_df = read_table(spark, data_dir, "documents").repartition(8)
    repartitioned_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert count_shuffles(read_for_parsing(spark, str(tmp_path), "documents")) == 0
