"""DuckDB SQL batch queries that reproduce the final results of :mod:`nestflow.plans.streams`."""

from nestflow.plans.shared_sql import (
    LOG_ENTRIES,
    NDJSON_RECORDS,
    PAYLOAD_COLUMNS,
    MUNICIPIO_STATE_LOOKUP,
    VALID_MESSAGES,
)

ALL_READINGS = "SELECT * FROM readings"

READINGS_AS_RECORDS = f"""
SELECT coalesce((SELECT schema_id FROM schema_versions
                 WHERE list_has_all(list_transform(field_specs, lambda spec: spec.name),
                                    {PAYLOAD_COLUMNS.split(", ")})
                 ORDER BY version_no, schema_id LIMIT 1), 0) AS schema_id,
       municipio_id::VARCHAR AS msg_key,
       json_object('reading_id', reading_id,
                   'observed_at', strftime(observed_at, '%Y-%m-%dT%H:%M:%S.%fZ'),
                   'municipio_id', municipio_id, 'indicator_id', indicator_id,
                   'station_id', station_id, 'amount', amount)::VARCHAR AS msg_value
FROM readings
"""

REPUBLISHED_MESSAGES = f"""
SELECT DISTINCT msg_partition, msg_offset,
       CASE WHEN reading_id IS NULL THEN 'dead_letter' ELSE 'enriched' END AS topic,
       municipio_id::VARCHAR AS record_key, {PAYLOAD_COLUMNS}, uf_sigla,
       CASE WHEN reading_id IS NULL THEN hex(msg_value) END AS raw_hex
FROM topic_messages
LEFT JOIN ({VALID_MESSAGES}) USING (msg_partition, msg_offset)
LEFT JOIN ({MUNICIPIO_STATE_LOOKUP}) USING (municipio_id)
"""

LANDED_MESSAGES = (
    f"SELECT msg_partition, msg_offset, {PAYLOAD_COLUMNS} FROM ({VALID_MESSAGES})"
)

DISTINCT_LIVE_READINGS = f"SELECT DISTINCT {PAYLOAD_COLUMNS} FROM ({VALID_MESSAGES})"

HOURLY_TOTALS = """
SELECT date_trunc('hour', observed_at) AS hour_start, indicator_id, count(*) AS row_count,
       sum(amount)::BIGINT AS amount_sum, max(amount) AS amount_max,
       count(*) FILTER (received_at > observed_at + INTERVAL 1 HOUR) AS late_rows
FROM readings WHERE observed_at IS NOT NULL GROUP BY 1, 2
"""

LATEST_READINGS = """
SELECT municipio_id, indicator_id, observed_at, received_at, reading_id, amount FROM readings
WHERE municipio_id IS NOT NULL AND indicator_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY municipio_id, indicator_id
    ORDER BY observed_at DESC, received_at DESC, reading_id DESC, amount DESC NULLS LAST) = 1
"""

LIVE_TOTALS_PER_STATE = f"""
SELECT uf_sigla, indicator_id, count(*) AS row_count, sum(amount)::BIGINT AS amount_sum,
       max(observed_at) AS last_observed
FROM ({VALID_MESSAGES}) LEFT JOIN ({MUNICIPIO_STATE_LOOKUP}) USING (municipio_id) GROUP BY 1, 2
"""

ERROR_SPIKES = f"""
SELECT quarter - to_minutes(15 * back) AS window_start, logger,
       count(*) AS line_count, count(*) FILTER (is_error) AS error_count
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, logged_at) AS quarter, unnest(range(4)) AS back
      FROM ({LOG_ENTRIES}) WHERE logged_at IS NOT NULL)
GROUP BY 1, 2 HAVING error_count >= 3 AND 4 * error_count >= line_count
"""

RECORDS_PER_STATE = f"""
SELECT record ->> '$.regiao_nome' AS regiao_nome, record ->> '$.uf_sigla' AS uf_sigla,
       count(*) AS total
FROM ({NDJSON_RECORDS}) GROUP BY 1, 2
"""
