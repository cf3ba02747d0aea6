"""Compare columns, types and rows against DuckDB for every plan that can be expressed in SQL.

Each plan runs on the sample, edge-case and empty datasets.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from nestflow.plans import (
    analytics,
    analytics_sql,
    files,
    files_sql,
    graph,
    graph_sql,
    logs,
    logs_sql,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    search,
    search_sql,
    streams,
    streams_sql,
)
from nestflow.plans.index import all_plans
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_PLAN = {
    files.document_files_to_region_ranking: files_sql.REGION_RANKING_OF_DOCUMENTS,
    files.csv_folder_to_table: files_sql.ACCEPTED_CSV_RECORDS,
    files.ndjson_ingest: files_sql.SERVED_AND_ACCEPTED_JSON_RECORDS,
    files.inferred_schema_scan: files_sql.INFERRED_COLUMNS,
    files.ndjson_export: files_sql.EXPORTED_ROWS,
    files.served_rows_to_documents: files_sql.DOCUMENT_PAGES,
    files.lake_partitioned_io: files_sql.DAILY_TOTALS,
    files.skip_empty_load: files_sql.LOADS_PER_REGION,
    files.bucketed_sorted_table: files_sql.ROWS_PER_AGGLOMERATION,
    reports.count_all: reports_sql.TOTAL_ROW_COUNT,
    reports.count_by_group: reports_sql.ROWS_PER_REGION,
    reports.count_by_group_sorted: reports_sql.REGION_RANKING,
    reports.top_k_groups: reports_sql.LARGEST_AGGLOMERATIONS,
    reports.top_groups_per_state: reports_sql.LARGEST_AGGLOMERATIONS_PER_STATE,
    reports.hierarchy_rollup: reports_sql.HIERARCHY_TOTALS,
    reports.sql_over_catalog: reports_sql.STATEMENT_RESULTS,
    analytics.lookup_join: analytics_sql.READINGS_WITH_INDICATOR,
    analytics.star_join: analytics_sql.TOTALS_PER_MUNICIPIO_TYPE,
    analytics.snowflake_schema_join: analytics_sql.TOTALS_PER_STATE,
    analytics.agglomeration_indicator_totals: analytics_sql.TOTALS_PER_AGGLOMERATION,
    analytics.preaggregated_cube: analytics_sql.READINGS_CUBE,
    analytics.cube_state_averages: analytics_sql.AVERAGES_PER_STATE,
    analytics.summary_query: analytics_sql.TOTALS_OF_ONE_WEEK,
    analytics.summary_incremental_refresh: analytics_sql.REFRESHED_DAILY_SUMMARY,
    analytics.hybrid_table: analytics_sql.HISTORY_AND_LIVE_READINGS,
    analytics.hybrid_state_dashboard: analytics_sql.DAILY_METRICS_PER_STATE,
    analytics.json_path_query: analytics_sql.LOW_BATTERY_READINGS,
    analytics.json_to_typed_columns: analytics_sql.READINGS_WITH_TYPED_ATTRIBUTES,
    analytics.indicator_daily_trends: analytics_sql.DAILY_TRENDS,
    analytics.lake_to_sql_mart: analytics_sql.DAILY_METRICS_PER_CAPITA,
    maintenance.upsert_latest_documents: maintenance_sql.ROWS_AFTER_UPSERT,
    maintenance.municipio_registry_merge: maintenance_sql.MERGED_REGISTRY,
    maintenance.live_to_history_merge: maintenance_sql.CURRENT_READINGS,
    maintenance.served_rows_dedup: maintenance_sql.DISTINCT_SERVED_ROWS,
    maintenance.membership_changes: maintenance_sql.MEMBERSHIP_CHANGES,
    maintenance.membership_periods: maintenance_sql.MEMBERSHIP_PERIODS,
    quality.string_limit_violations: quality_sql.LENGTH_VIOLATIONS,
    quality.schema_drift_report: quality_sql.SCHEMA_KEY_DRIFT,
    quality.load_reconciliation: quality_sql.MEMBERSHIP_RECONCILIATION,
    quality.registry_mismatch_check: quality_sql.REGISTRY_FINDINGS,
    quality.schema_checked_decode: quality_sql.MESSAGE_VALIDATION_RESULTS,
    quality.schema_upgrade_impact: quality_sql.LATEST_SCHEMA_VALIDATION_COUNTS,
    quality.topic_offset_audit: quality_sql.CONTIGUOUS_OFFSET_RANGES,
    streams.checkpointed_stream_sink: streams_sql.ALL_READINGS,
    streams.readings_to_topic: streams_sql.READINGS_AS_RECORDS,
    streams.topic_enrich_republish: streams_sql.REPUBLISHED_MESSAGES,
    streams.topic_to_live_table: streams_sql.LANDED_MESSAGES,
    streams.stream_dedup_messages: streams_sql.DISTINCT_LIVE_READINGS,
    streams.stream_window_totals: streams_sql.HOURLY_TOTALS,
    streams.stream_latest_reading: streams_sql.LATEST_READINGS,
    streams.stream_lookup_totals: streams_sql.LIVE_TOTALS_PER_STATE,
    streams.stream_log_error_alerts: streams_sql.ERROR_SPIKES,
    streams.file_stream_inferred: streams_sql.RECORDS_PER_STATE,
    search.full_text_search: search_sql.TOP_KEYWORD_MATCHES,
    search.relevance_ranked_search: search_sql.BM25_SCORES,
    search.search_index_build: search_sql.TERM_POSTINGS,
    search.indexed_keyword_search: search_sql.TOP_ALL_TERMS_MATCHES,
    search.indexed_relevance_search: search_sql.BM25_SCORES,
    search.inverted_index_lookup: search_sql.MUNICIPIOS_PER_LOOKUP,
    search.place_name_linkage: search_sql.LINKED_PLACE_NAMES,
    logs.logs_to_table: logs_sql.TYPED_LOG_LINES,
    logs.log_phrase_search: logs_sql.TIMED_OUT_CONNECTIONS,
    logs.log_level_histogram: logs_sql.LINES_PER_HOUR_AND_LEVEL,
    logs.task_attempt_summary: logs_sql.TASK_RUNS,
    logs.log_silence_gaps: logs_sql.LOG_GAPS,
    graph.hierarchy_to_graph: graph_sql.VERTICES_WITH_EDGES,
    graph.graph_import_files: graph_sql.RECORDS_PER_LABEL,
    graph.graph_shared_members: graph_sql.OVERLAPPING_AGGLOMERATIONS,
    graph.graph_components: graph_sql.URBAN_SYSTEMS,
    graph.graph_shortest_hops: graph_sql.HOPS_FROM_LARGEST,
    graph.graph_pagerank: graph_sql.PAGERANK_SCORES,
}

# These plans are verified by brute-force or property checks in their own test modules.
PLANS_WITHOUT_SQL = [
    plan for plan in all_plans().values() if plan not in REFERENCE_SQL_BY_PLAN
]

CASES = [
    (plan, tables)
    for tables in ("sample", "odd", "empty")
    for plan in REFERENCE_SQL_BY_PLAN
]
CASES += [(plan, tables) for tables in ("odd", "empty") for plan in PLANS_WITHOUT_SQL]


def check(spark, plan, data_dir):
    result_df = plan(spark, data_dir)
    if plan in REFERENCE_SQL_BY_PLAN:
        assert_matches_sql(result_df, REFERENCE_SQL_BY_PLAN[plan], data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, odd_dir, empty_dir):
    """Yield a future per selected case, run concurrently because one case leaves most cores idle."""
    dataset_dirs = {"sample": data_dir, "odd": odd_dir, "empty": empty_dir}
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["plan"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (plan, tables): pool.submit(
            check, spark.newSession(), plan, dataset_dirs[tables]
        )
        for plan, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan, tables", CASES)
def test_plan(checks, plan, tables):
    checks[plan, tables].result()
