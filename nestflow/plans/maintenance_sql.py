"""DuckDB SQL equivalents of the plans in :mod:`nestflow.plans.maintenance`."""

from nestflow.plans.shared_sql import (
    LATEST_DOCUMENTS,
    PAYLOAD_COLUMNS,
    VALID_MESSAGES,
    flatten_documents_sql,
)

ROWS_AFTER_UPSERT = f"""
WITH latest AS ({LATEST_DOCUMENTS})
SELECT served_rows.* FROM served_rows ANTI JOIN latest ON aglomeracao_id = latest.id
UNION ALL
{flatten_documents_sql("latest")}
"""

MERGED_REGISTRY = f"""
WITH seen AS (
    SELECT municipio_id::BIGINT AS municipio_id, municipio_nome AS nome, uf_id::BIGINT AS uf_id
    FROM ({flatten_documents_sql("aglomeracao_docs", ", extracted_at, record_id, member_no")})
    WHERE municipio_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY municipio_id
                               ORDER BY extracted_at DESC, record_id DESC, member_no DESC) = 1)
SELECT coalesce(s.municipio_id, r.municipio_id) AS municipio_id, coalesce(s.nome, r.nome) AS nome,
       coalesce(s.uf_id, r.uf_id) AS uf_id, r.populacao,
       CASE WHEN r.municipio_id IS NULL THEN 'inserted'
            WHEN coalesce(s.nome, r.nome) IS DISTINCT FROM r.nome
              OR coalesce(s.uf_id, r.uf_id) IS DISTINCT FROM r.uf_id THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM municipios r FULL JOIN seen s ON s.municipio_id = r.municipio_id
"""

CURRENT_READINGS = f"""
SELECT * FROM (
    SELECT {PAYLOAD_COLUMNS}, received_at FROM readings
    UNION ALL
    SELECT {PAYLOAD_COLUMNS}, msg_time FROM ({VALID_MESSAGES}))
QUALIFY row_number() OVER (
    PARTITION BY reading_id
    ORDER BY received_at DESC, amount DESC NULLS LAST, observed_at DESC NULLS LAST,
             municipio_id DESC NULLS LAST, indicator_id DESC NULLS LAST,
             station_id DESC NULLS LAST) = 1
"""

DISTINCT_SERVED_ROWS = "SELECT *, count(*) AS copies FROM served_rows GROUP BY ALL"

MEMBERSHIP_CHANGES = """
WITH versions AS (
    SELECT *, lead(record_id) OVER history AS next_id, row_number() OVER history AS version
    FROM aglomeracao_docs WHERE id IS NOT NULL
    WINDOW history AS (PARTITION BY id ORDER BY extracted_at, record_id)),
members AS (
    SELECT record_id, next_id, m.id AS municipio_id
    FROM (SELECT *, unnest(municipios) AS m FROM versions) WHERE m.id IS NOT NULL),
now AS (SELECT record_id, municipio_id FROM members),
was AS (SELECT next_id AS record_id, municipio_id FROM members),
moves AS (
    SELECT *, 'joined' AS movement FROM (FROM now EXCEPT FROM was)
    UNION ALL
    SELECT *, 'left' FROM (FROM was EXCEPT FROM now))
SELECT record_id, municipio_id, id AS aglomeracao_id, extracted_at, movement
FROM moves JOIN versions USING (record_id) WHERE version > 1
"""

MEMBERSHIP_PERIODS = """
WITH versions AS (
    SELECT *, lead(extracted_at) OVER history AS next_at, row_number() OVER history AS version
    FROM aglomeracao_docs WHERE id IS NOT NULL
    WINDOW history AS (PARTITION BY id ORDER BY extracted_at, record_id)),
members AS (
    SELECT DISTINCT id, m.id AS municipio_id, version, record_id, extracted_at, next_at
    FROM (SELECT *, unnest(municipios) AS m FROM versions) WHERE m.id IS NOT NULL)
SELECT id AS aglomeracao_id, municipio_id, arg_min(record_id, version) AS record_id,
       min(extracted_at) AS valid_from, arg_max_null(next_at, version) AS valid_to
FROM (SELECT *, version - row_number() OVER (PARTITION BY id, municipio_id ORDER BY version) AS stay
      FROM members)
GROUP BY id, municipio_id, stay
"""
