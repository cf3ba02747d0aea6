"""DuckDB SQL equivalents of the plans in :mod:`nestflow.plans.logs`."""

from nestflow.plans.shared_sql import LOG_ENTRIES, PARSED_LOG_LINES

TYPED_LOG_LINES = PARSED_LOG_LINES

TIMED_OUT_CONNECTIONS = rf"""
SELECT line_id, log_path, logged_at, level, event FROM ({LOG_ENTRIES})
WHERE regexp_matches(
    lower(event), '(^|[^\pL\pN])connection[^\pL\pN]+timed[^\pL\pN]+out([^\pL\pN]|$)')
"""

LINES_PER_HOUR_AND_LEVEL = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, logger, lower(level) AS level,
       count(*) AS line_count, count(DISTINCT log_path) AS log_files
FROM ({LOG_ENTRIES}) GROUP BY 1, 2, 3
"""

TASK_RUNS = f"""
WITH named AS (
    SELECT *, unnest(regexp_extract(
        log_path, '^job=([^/]+)/run=([^/]+)/task=([^/]+)/attempt=([0-9]{{1,9}})[.]log$',
        ['job', 'run', 'task', 'number']))
    FROM ({LOG_ENTRIES})),
lines AS (SELECT *, TRY_CAST(number AS INTEGER) AS attempt FROM named WHERE job <> '')
SELECT job, run, task, count(DISTINCT attempt) AS attempts,
       min(logged_at) AS started_at, max(logged_at) AS ended_at,
       count(*) FILTER (is_error) AS error_lines,
       max(attempt) FILTER (is_error) IS NOT DISTINCT FROM max(attempt) AS failed
FROM lines GROUP BY 1, 2, 3
"""

LOG_GAPS = f"""
SELECT *, date_diff('microsecond', gap_start, gap_end) AS gap_micros
FROM (SELECT log_path, lag(logged_at) OVER (PARTITION BY log_path ORDER BY logged_at) AS gap_start,
             logged_at AS gap_end
      FROM ({LOG_ENTRIES}) WHERE logged_at IS NOT NULL)
WHERE gap_micros > 300000000
"""
