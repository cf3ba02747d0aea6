"""DuckDB SQL equivalents of the plans in :mod:`nestflow.plans.quality`."""

from nestflow.plans.shared_sql import (
    LATEST_DOCUMENTS,
    MESSAGE_PAYLOADS,
    flatten_documents_sql,
    json_integer,
    json_timestamp,
)
from nestflow.schemas import LENGTH_LIMITS

LENGTH_VIOLATIONS = f"""
SELECT * FROM (
    SELECT record_id, member_no::INTEGER AS member_no,
           unnest({list(LENGTH_LIMITS)}) AS column_name,
           length(unnest([{", ".join(LENGTH_LIMITS)}]))::INTEGER AS char_count,
           unnest({list(LENGTH_LIMITS.values())}) AS max_chars
    FROM ({flatten_documents_sql("aglomeracao_docs", ", record_id, member_no")}))
WHERE char_count > max_chars
"""

SCHEMA_KEY_DRIFT = """
WITH bodies AS (
    SELECT response_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_responses WHERE http_status < 400),
visited AS (
    SELECT response_id, 'document' AS scope, ['id', 'nome', 'municipios'] AS declared,
           unnest(json_extract(body, '$[*]')) AS item FROM bodies
    UNION ALL
    SELECT response_id, 'municipio', ['id', 'nome', 'UF'],
           unnest(json_extract(body, '$[*].municipios[*]')) FROM bodies
    UNION ALL
    SELECT response_id, 'uf', ['id', 'sigla', 'nome', 'regiao'],
           unnest(json_extract(body, '$[*].municipios[*].UF')) FROM bodies
    UNION ALL
    SELECT response_id, 'regiao', ['id', 'sigla', 'nome'],
           unnest(json_extract(body, '$[*].municipios[*].UF.regiao')) FROM bodies),
keys AS (
    SELECT response_id, scope, declared, json_keys(item) AS present,
           unnest(list_distinct(declared || json_keys(item))) AS key_name
    FROM visited WHERE json_type(item) = 'OBJECT')
SELECT scope, key_name, if(list_contains(declared, key_name), 'missing', 'unknown') AS issue,
       count(*) AS objects, count(DISTINCT response_id) AS responses
FROM keys WHERE list_contains(declared, key_name) <> list_contains(present, key_name)
GROUP BY ALL
"""

MEMBERSHIP_RECONCILIATION = f"""
WITH served AS (
    SELECT aglomeracao_id, list_distinct(list(municipio_id)) AS loaded
    FROM served_rows WHERE aglomeracao_id IS NOT NULL GROUP BY 1),
latest AS (
    SELECT id AS aglomeracao_id,
           coalesce(list_distinct(list_transform(municipios, lambda m: m.id)), []) AS listed
    FROM ({LATEST_DOCUMENTS}))
SELECT aglomeracao_id, coalesce(len(list_intersect(listed, loaded)), 0) AS in_both,
       coalesce(len(listed), 0) - in_both AS missing, coalesce(len(loaded), 0) - in_both AS surplus,
       CASE WHEN loaded IS NULL THEN 'not_served' WHEN listed IS NULL THEN 'no_document'
            WHEN missing + surplus = 0 THEN 'equal' ELSE 'differs' END AS verdict
FROM served FULL JOIN latest USING (aglomeracao_id)
"""

REGISTRY_FINDINGS = """
SELECT s.uf_id,
       CASE WHEN s.municipio_id IS NULL THEN 'no_id'
            WHEN r.municipio_id IS NULL THEN 'unknown_municipio'
            WHEN s.uf_id IS DISTINCT FROM r.uf_id THEN 'other_state'
            WHEN s.municipio_nome IS DISTINCT FROM r.nome THEN 'other_name'
            ELSE 'ok' END AS finding,
       count(*) AS row_count, count(DISTINCT s.municipio_id) AS municipios
FROM served_rows s LEFT JOIN municipios r ON r.municipio_id = s.municipio_id GROUP BY 1, 2
"""


def _build_validation_sql(schema_registry: str) -> str:
    return f"""
WITH messages AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_value IS NULL AS is_empty, payload, field_specs
    FROM ({MESSAGE_PAYLOADS}) LEFT JOIN {schema_registry} USING (schema_id)),
fields AS (
    SELECT msg_partition, msg_offset, place, spec.*, payload -> spec.name AS item,
           {json_integer("item", "$")} AS as_int, {json_integer("item", "$", "BIGINT")} AS as_long,
           {json_timestamp("item", "$")} AS as_time, (item ->> '$') IS NULL AS is_absent
    FROM (SELECT *, unnest(field_specs) AS spec, generate_subscripts(field_specs, 1) AS place
          FROM messages)),
checked AS (
    SELECT msg_partition, msg_offset,
           arg_min(name, place) FILTER (NOT is_absent AND CASE data_type
               WHEN 'INT' THEN as_int IS NULL WHEN 'LONG' THEN as_long IS NULL
               WHEN 'TIMESTAMP' THEN as_time IS NULL END) AS mistyped,
           arg_min(name, place) FILTER (required AND is_absent) AS lacking,
           max(as_long) FILTER (name = 'reading_id') AS reading_id,
           max(as_time) FILTER (name = 'observed_at') AS observed_at,
           max(as_long) FILTER (name = 'station_id') AS station_id,
           max(as_int) FILTER (name = 'amount') AS amount
    FROM fields GROUP BY 1, 2)
SELECT msg_partition, msg_offset,
       CASE WHEN is_empty THEN 'no_value' WHEN field_specs IS NULL THEN 'unknown_schema'
            WHEN payload IS NULL THEN 'bad_json' WHEN mistyped IS NOT NULL THEN 'bad_type'
            WHEN lacking IS NOT NULL THEN 'missing_field' ELSE 'valid' END AS verdict,
       CASE verdict WHEN 'bad_type' THEN mistyped
                    WHEN 'missing_field' THEN lacking END AS bad_field,
       if(verdict = 'valid', reading_id, NULL) AS reading_id,
       if(verdict = 'valid', observed_at, NULL) AS observed_at,
       if(verdict = 'valid', station_id, NULL) AS station_id,
       if(verdict = 'valid', amount, NULL) AS amount
FROM messages LEFT JOIN checked USING (msg_partition, msg_offset)
"""


MESSAGE_VALIDATION_RESULTS = _build_validation_sql("schema_versions")

_LATEST_FIELD_SPECS = """(
    SELECT schema_id, first(field_specs) OVER (
        PARTITION BY subject ORDER BY version_no DESC, schema_id DESC) AS field_specs
    FROM schema_versions)"""

LATEST_SCHEMA_VALIDATION_COUNTS = f"""
SELECT subject, version_no, verdict, bad_field, count(*) AS messages
FROM ({_build_validation_sql(_LATEST_FIELD_SPECS)})
JOIN (SELECT DISTINCT msg_partition, msg_offset, schema_id FROM topic_messages)
     USING (msg_partition, msg_offset)
JOIN schema_versions USING (schema_id)
GROUP BY ALL
"""

CONTIGUOUS_OFFSET_RANGES = """
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) - count(DISTINCT msg_offset) AS redeliveries
FROM (SELECT *, dense_rank() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS place
      FROM topic_messages)
GROUP BY msg_partition, msg_offset - place
"""
