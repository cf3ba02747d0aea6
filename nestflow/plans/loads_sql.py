"""DuckDB SQL equivalents of the plans in :mod:`nestflow.plans.loads`."""

from nestflow.plans.shared_sql import (
    FLAT_ROWS,
    flatten_documents_sql,
    json_cast_is_valid,
    json_integer,
)
from nestflow.schemas import LENGTH_LIMITS

_WITHIN_LENGTH_LIMITS = " AND ".join(
    f"coalesce(length({name}), 0) <= {limit}" for name, limit in LENGTH_LIMITS.items()
)

_MEMBER_MATCHES_SCHEMA = " AND ".join(
    f"coalesce(json_type(m, '{path}'), 'NULL') IN ('NULL', 'OBJECT')"
    f" AND {json_cast_is_valid('m', f'{path}.id', json_integer('m', f'{path}.id'))}"
    for path in ("$", "$.UF", "$.UF.regiao")
)

_DOCUMENTS_STRUCTURE = """[{"id": "VARCHAR", "nome": "VARCHAR", "municipios": [{
    "id": "INTEGER", "nome": "VARCHAR", "UF": {
        "id": "INTEGER", "sigla": "VARCHAR", "nome": "VARCHAR",
        "regiao": {"id": "INTEGER", "sigla": "VARCHAR", "nome": "VARCHAR"}}}]}]"""

_PARSED_RESPONSES = f"""
    SELECT response_id, request_url, fetched_at,
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN content IS NULL THEN 'bad_json'
                WHEN json_type(content) <> 'ARRAY' THEN 'bad_schema'
                WHEN len(list_filter(json_extract(content, '$[*]'), lambda d:
                         json_type(d) <> 'OBJECT'
                         OR json_type(d, '$.municipios') NOT IN ('NULL', 'ARRAY'))) > 0
                  OR len(list_filter(json_extract(content, '$[*].municipios[*]'), lambda m:
                         NOT ({_MEMBER_MATCHES_SCHEMA}))) > 0 THEN 'bad_schema'
                ELSE 'ok' END AS outcome,
           CASE WHEN outcome = 'ok' THEN from_json(content, '{_DOCUMENTS_STRUCTURE}') END AS docs
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS content FROM api_responses)"""

FETCHED_DOCUMENTS = f"""
WITH bound AS ({_PARSED_RESPONSES}),
listed AS (
    SELECT response_id, generate_subscripts(docs, 1) AS doc_no, unnest(docs) AS doc FROM bound)
SELECT response_id, outcome, doc_no::INTEGER AS doc_no, doc.id AS id, doc.nome AS nome,
       len(doc.municipios)::INTEGER AS members
FROM bound LEFT JOIN listed USING (response_id)
"""

URLS_WITH_FAILED_LAST_FETCH = f"""
SELECT request_url, outcome, count(*) OVER url AS fetches, fetched_at AS last_fetched_at,
       max(fetched_at) FILTER (outcome = 'ok') OVER url AS last_good_at
FROM ({_PARSED_RESPONSES})
WINDOW url AS (PARTITION BY request_url)
QUALIFY row_number() OVER (url ORDER BY fetched_at DESC, response_id DESC) = 1 AND outcome <> 'ok'
"""

ROWS_PER_STORE = f"""
WITH fetched AS (SELECT doc.* FROM (SELECT unnest(docs) AS doc FROM ({_PARSED_RESPONSES}))),
flat AS ({flatten_documents_sql("fetched")})
SELECT 'batch' AS store, * FROM flat
UNION ALL
SELECT 'bounded', * FROM flat WHERE {_WITHIN_LENGTH_LIMITS}
"""

LISTED_MEMBERS = f"""
SELECT record_id, aglomeracao_id, member_no::INTEGER AS member_no, municipio_id
FROM ({flatten_documents_sql("aglomeracao_docs", ", record_id, member_no")})
"""

FLATTENED_DOCUMENTS = FLAT_ROWS

FLAT_ROWS_WITHIN_LIMITS = f"SELECT * FROM ({FLAT_ROWS}) WHERE {_WITHIN_LENGTH_LIMITS}"

SERVED_ROWS = "SELECT * FROM served_rows"

ROWS_PER_MUNICIPIO = (
    "SELECT municipio_id, count(*) AS total FROM served_rows GROUP BY 1"
)

ROWS_BEFORE_AND_AFTER_TWO_LOADS = f"""
SELECT aglomeracao_id, sum(was)::BIGINT AS rows_before, sum(now)::BIGINT AS rows_after
FROM (SELECT aglomeracao_id, 1 AS was, 1 AS now FROM served_rows
      UNION ALL
      SELECT aglomeracao_id, 0, 2 FROM ({FLAT_ROWS}))
GROUP BY 1
"""

ROWS_PER_STAGE = f"""
SELECT 'documents' AS stage, count(*) AS row_count FROM aglomeracao_docs
UNION ALL
SELECT 'documents_dropped', count(*) FROM aglomeracao_docs WHERE coalesce(len(municipios), 0) = 0
UNION ALL
SELECT unnest(['flat_rows', 'written']), count(*) FROM ({FLAT_ROWS})
"""
