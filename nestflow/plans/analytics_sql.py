"""DuckDB SQL equivalents of the plans in :mod:`nestflow.plans.analytics`."""

from nestflow.plans.shared_sql import (
    MEMBERSHIPS,
    PAYLOAD_COLUMNS,
    MUNICIPIO_STATE_LOOKUP,
    VALID_MESSAGES,
    json_integer,
    json_object,
)

READINGS_WITH_INDICATOR = """
SELECT reading_id, received_at, indicator_id, amount, code, theme, unit
FROM readings LEFT JOIN indicators USING (indicator_id)
"""

TOTALS_PER_MUNICIPIO_TYPE = """
SELECT indicator_id, zona, relevo, code, unit,
       count(*) AS row_count, sum(amount)::BIGINT AS amount_sum
FROM readings JOIN municipios USING (municipio_id) JOIN indicators USING (indicator_id)
GROUP BY ALL
"""

TOTALS_PER_STATE = """
SELECT uf_id, indicator_id, ufs.sigla AS uf_sigla, regioes.nome AS regiao_nome,
       count(*) AS row_count, count(DISTINCT municipio_id) AS municipios,
       sum(amount)::BIGINT AS amount_sum
FROM readings JOIN municipios USING (municipio_id) JOIN ufs USING (uf_id)
     JOIN regioes USING (regiao_id)
GROUP BY ALL
"""

TOTALS_PER_AGGLOMERATION = f"""
SELECT aglomeracao_id, indicator_id, count(*) AS row_count,
       count(DISTINCT municipio_id) AS municipios, sum(amount)::BIGINT AS amount_sum
FROM readings JOIN ({MEMBERSHIPS}) USING (municipio_id) GROUP BY ALL
"""

READINGS_CUBE = """
SELECT grouping(observed_day, indicator_id, uf_id)::INTEGER AS rolled_up,
       observed_day, indicator_id, uf_id,
       count(*) AS row_count, count(amount) AS amount_count, sum(amount)::BIGINT AS amount_sum
FROM (SELECT *, observed_at::DATE AS observed_day FROM readings)
     LEFT JOIN municipios USING (municipio_id)
GROUP BY CUBE (observed_day, indicator_id, uf_id) HAVING count(*) > 0
"""

AVERAGES_PER_STATE = """
SELECT uf_id, indicator_id, count(*) AS row_count, avg(amount) AS amount_avg
FROM readings LEFT JOIN municipios USING (municipio_id) GROUP BY ALL
"""

TOTALS_OF_ONE_WEEK = """
SELECT indicator_id, count(*) AS row_count, sum(amount)::BIGINT AS amount_sum,
       avg(amount) AS amount_avg
FROM readings WHERE observed_at::DATE BETWEEN '2025-03-10' AND '2025-03-16' GROUP BY 1
"""

REFRESHED_DAILY_SUMMARY = """
SELECT observed_at::DATE AS observed_day, indicator_id, count(*) AS row_count,
       count(amount) AS amount_count, sum(amount)::BIGINT AS amount_sum,
       CASE WHEN max(received_at) < TIMESTAMP '2025-03-20' THEN 'unchanged'
            WHEN min(received_at) >= TIMESTAMP '2025-03-20' THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM readings GROUP BY 1, 2
"""

HISTORY_AND_LIVE_READINGS = f"""
SELECT 'history' AS side, {PAYLOAD_COLUMNS} FROM readings
WHERE observed_at < TIMESTAMP '2025-03-25' OR observed_at IS NULL
UNION ALL
SELECT 'live', {PAYLOAD_COLUMNS} FROM ({VALID_MESSAGES})
WHERE observed_at >= TIMESTAMP '2025-03-25'
"""

DAILY_METRICS_PER_STATE = f"""
SELECT observed_at::DATE AS observed_day, uf_sigla, indicator_id, count(*) AS row_count,
       count(*) FILTER (side = 'live') AS live_rows, avg(amount) AS amount_avg
FROM ({HISTORY_AND_LIVE_READINGS}) LEFT JOIN ({MUNICIPIO_STATE_LOOKUP}) USING (municipio_id)
GROUP BY ALL
"""

LOW_BATTERY_READINGS = """
WITH valid AS (SELECT CASE WHEN json_valid(attrs) THEN attrs END AS attrs FROM readings)
SELECT attrs ->> '$.channel' AS channel, attrs ->> '$.device.model' AS model,
       attrs ->> '$.tags[0]' AS first_tag, count(*) AS row_count, min(battery) AS battery_min
FROM (SELECT attrs, TRY_CAST(attrs ->> '$.device.battery' AS INTEGER) AS battery FROM valid)
WHERE json_type(attrs, '$.device.battery') IN ('BIGINT', 'UBIGINT') AND battery < 20
GROUP BY ALL
"""

READINGS_WITH_TYPED_ATTRIBUTES = f"""
SELECT reading_id, received_at, amount, record ->> '$.channel' AS channel,
       record ->> '$.device.model' AS model,
       {json_integer("record", "$.device.battery")} AS battery, len(tags)::INTEGER AS tag_count,
       CASE WHEN tags IS NOT NULL THEN coalesce(array_to_string(tags, ','), '') END AS tag_list
FROM (SELECT *, CASE WHEN json_type(record, '$.tags') = 'ARRAY' THEN record ->> '$.tags[*]' END
                    AS tags
      FROM (SELECT *, {json_object("attrs")} AS record FROM readings))
"""

DAILY_TRENDS = """
SELECT *, (count(*) OVER week)::INTEGER AS week_days, avg(day_sum) OVER week AS week_avg,
       CASE WHEN min(observed_day) OVER since = observed_day - 7
            THEN day_sum - first_value(day_sum) OVER since END AS week_change,
       (sum(day_sum) OVER series)::BIGINT AS running_sum
FROM (SELECT municipio_id, indicator_id, observed_at::DATE AS observed_day,
             sum(amount)::BIGINT AS day_sum
      FROM readings WHERE observed_at IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
WINDOW series AS (PARTITION BY municipio_id, indicator_id ORDER BY observed_day),
       week AS (series RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       since AS (series RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)
"""

DAILY_METRICS_PER_CAPITA = """
WITH corrected AS (
    SELECT * FROM readings QUALIFY row_number() OVER (
        PARTITION BY reading_id
        ORDER BY received_at DESC, amount DESC NULLS LAST, observed_at DESC NULLS LAST,
                 municipio_id DESC NULLS LAST, indicator_id DESC NULLS LAST) = 1),
states AS (SELECT uf_id, sum(populacao)::BIGINT AS population FROM municipios GROUP BY uf_id)
SELECT observed_at::DATE AS observed_day, uf_id, indicator_id, count(*) AS reading_count,
       sum(amount)::BIGINT AS amount_sum, population,
       CASE WHEN population > 0 THEN sum(amount)::DOUBLE / population END AS per_capita
FROM corrected LEFT JOIN municipios USING (municipio_id) LEFT JOIN states USING (uf_id)
GROUP BY observed_day, uf_id, indicator_id, population
"""
