"""DuckDB SQL equivalents of the plans in :mod:`nestflow.plans.files`."""

from nestflow.plans.shared_sql import (
    FLAT_ROWS,
    NDJSON_RECORDS,
    json_cast_is_valid,
    json_integer,
)
from nestflow.schemas import INT, SERVING_ROW_SCHEMA

_INTEGER_COLUMNS = [field.name for field in SERVING_ROW_SCHEMA if field.dataType == INT]

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'
_CSV_RECORD_PATTERN = ",".join([_CSV_FIELD_PATTERN] * len(SERVING_ROW_SCHEMA))
_CSV_INTEGERS_VALID = " AND ".join(
    f"({name} IS NULL OR (regexp_full_match({name}, '[+-]?[0-9]+')"
    f" AND TRY_CAST({name} AS INTEGER) IS NOT NULL))"
    for name in _INTEGER_COLUMNS
)
_CSV_INTEGER_CASTS = ", ".join(
    f"TRY_CAST({name} AS INTEGER) AS {name}" for name in _INTEGER_COLUMNS
)

_JSON_COLUMNS = ", ".join(
    (
        json_integer("record", f"$.{name}")
        if name in _INTEGER_COLUMNS
        else f"record ->> '$.{name}'"
    )
    for name in SERVING_ROW_SCHEMA.names
)
_JSON_INTEGERS_VALID = " AND ".join(
    json_cast_is_valid("record", f"$.{name}", json_integer("record", f"$.{name}"))
    for name in _INTEGER_COLUMNS
)

REGION_RANKING_OF_DOCUMENTS = f"""
SELECT regiao_nome, count(*) AS total,
       row_number() OVER (ORDER BY count(*) DESC, regiao_nome NULLS LAST)::INTEGER AS ranking
FROM ({FLAT_ROWS}) GROUP BY 1 ORDER BY ranking
"""

ACCEPTED_CSV_RECORDS = f"""
WITH split AS (
    SELECT unnest(regexp_extract(line_text, '^{_CSV_RECORD_PATTERN}$', {SERVING_ROW_SCHEMA.names}))
    FROM drop_lines
    WHERE ends_with(file_name, '.csv') AND line_no > 1
      AND regexp_full_match(line_text, '{_CSV_RECORD_PATTERN}')),
unquoted AS (
    SELECT nullif(CASE WHEN starts_with(COLUMNS(*), '"')
                       THEN replace(COLUMNS(*)[2:-2], '""', '"') ELSE COLUMNS(*) END, '')
    FROM split)
SELECT * REPLACE ({_CSV_INTEGER_CASTS}) FROM (SELECT * FROM unquoted WHERE {_CSV_INTEGERS_VALID})
"""

SERVED_AND_ACCEPTED_JSON_RECORDS = f"""
SELECT * FROM served_rows
UNION ALL
SELECT {_JSON_COLUMNS} FROM ({NDJSON_RECORDS}) WHERE {_JSON_INTEGERS_VALID}
"""

INFERRED_COLUMNS = f"""
WITH cells AS (
    SELECT key, nullif(replace(type, 'UBIGINT', 'BIGINT'), 'NULL') AS kind
    FROM ({NDJSON_RECORDS}), LATERAL json_each(record)),
keys AS (
    SELECT key, count(kind) AS filled, string_agg(DISTINCT kind, ' ' ORDER BY kind) AS kinds
    FROM cells GROUP BY 1)
SELECT key AS column_name, row_number() OVER (ORDER BY key)::INTEGER AS column_no,
       CASE WHEN kinds IN ('BIGINT', 'DOUBLE', 'BOOLEAN', 'ARRAY') THEN lower(kinds)
            WHEN kinds = 'BIGINT DOUBLE' THEN 'double'
            WHEN kinds = 'OBJECT' THEN 'struct'
            ELSE 'string' END AS data_type,
       filled
FROM keys
"""

EXPORTED_ROWS = "SELECT *, 10 AS key_count FROM served_rows"

DOCUMENT_PAGES = """
SELECT aglomeracao_id AS id, aglomeracao_nome AS nome, (member_no + 99) // 100 AS page_no,
       count(*)::INTEGER AS members,
       min(municipio_id) AS first_municipio, max(municipio_id) AS last_municipio
FROM (SELECT *, row_number() OVER (PARTITION BY aglomeracao_id, aglomeracao_nome
                                   ORDER BY municipio_id NULLS FIRST) AS member_no
      FROM (SELECT DISTINCT * FROM served_rows))
GROUP BY ALL
"""

DAILY_TOTALS = """
SELECT observed_at::DATE AS observed_day, count(*) AS row_count,
       sum(amount)::BIGINT AS amount_sum, max(received_at) AS last_received
FROM readings GROUP BY 1
"""

LOADS_PER_REGION = """
SELECT r.regiao_id, count(s.regiao_id) > 0 AS loaded, count(s.regiao_id) AS row_count
FROM regioes r LEFT JOIN served_rows s ON s.regiao_id = r.regiao_id GROUP BY 1
"""

ROWS_PER_AGGLOMERATION = """
SELECT aglomeracao_id, count(*) AS total, count(DISTINCT municipio_id) AS municipios
FROM served_rows GROUP BY 1
"""
