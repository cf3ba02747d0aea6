"""DuckDB SQL subqueries shared by the queries of several plans."""


def json_object(text_expr: str) -> str:
    """Build SQL that returns the text if it is a JSON object, otherwise null."""
    return f"CASE WHEN json_valid({text_expr}) AND regexp_matches({text_expr}, '^\\s*\\{{') THEN {text_expr} END"


def json_integer(json_expr: str, path: str, sql_type: str = "INTEGER") -> str:
    """Build SQL that extracts the JSON integer at ``path``, or null if invalid or out of range."""
    return (
        f"CASE WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT')"
        f" THEN TRY_CAST({json_expr} ->> '{path}' AS {sql_type}) END"
    )


def json_timestamp(json_expr: str, path: str) -> str:
    """Build SQL that parses the ISO 8601 timestamp at ``path`` to UTC, or null if invalid."""
    text_expr = f"({json_expr} ->> '{path}')"
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    )
    return (
        f"CASE WHEN regexp_full_match({text_expr}, '{pattern}')"
        f" THEN make_timestamp(epoch_us(TRY_CAST({text_expr} AS TIMESTAMPTZ))) END"
    )


def json_cast_is_valid(json_expr: str, path: str, cast_expr: str) -> str:
    """Build a predicate: the value at ``path`` is missing or null, or ``cast_expr`` succeeded."""
    return f"(({json_expr} ->> '{path}') IS NULL OR ({cast_expr}) IS NOT NULL)"


def flatten_documents_sql(relation: str, extra_columns: str = "") -> str:
    """Build a query that flattens a relation of nested documents into serving rows."""
    return f"""
    SELECT id AS aglomeracao_id, nome AS aglomeracao_nome,
           m.id AS municipio_id, m.nome AS municipio_nome,
           m.UF.id AS uf_id, m.UF.sigla AS uf_sigla, m.UF.nome AS uf_nome,
           m.UF.regiao.id AS regiao_id, m.UF.regiao.sigla AS regiao_sigla,
           m.UF.regiao.nome AS regiao_nome {extra_columns}
    FROM (SELECT *, unnest(municipios) AS m, generate_subscripts(municipios, 1) AS member_no
          FROM {relation})"""


FLAT_ROWS = flatten_documents_sql("aglomeracao_docs")

LATEST_DOCUMENTS = """
    SELECT * FROM aglomeracao_docs WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, record_id DESC) = 1"""

MEMBERSHIPS = """
    SELECT DISTINCT aglomeracao_id, municipio_id FROM served_rows
    WHERE aglomeracao_id IS NOT NULL AND municipio_id IS NOT NULL"""

MESSAGE_PAYLOADS = f"""
    SELECT *, {json_object("text")} AS payload
    FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)"""

_OPTIONAL_FIELDS = ("municipio_id", "indicator_id", "station_id", "amount")

VALID_MESSAGES = f"""
    SELECT * EXCLUDE (payload) FROM (
        SELECT msg_partition, msg_offset, msg_time, payload,
               {json_integer("payload", "$.reading_id", "BIGINT")} AS reading_id,
               {json_timestamp("payload", "$.observed_at")} AS observed_at,
               {json_integer("payload", "$.municipio_id", "BIGINT")} AS municipio_id,
               {json_integer("payload", "$.indicator_id", "BIGINT")} AS indicator_id,
               {json_integer("payload", "$.station_id", "BIGINT")} AS station_id,
               {json_integer("payload", "$.amount")} AS amount
        FROM ({MESSAGE_PAYLOADS}))
    WHERE reading_id IS NOT NULL AND observed_at IS NOT NULL
      AND {" AND ".join(json_cast_is_valid("payload", f"$.{name}", name) for name in _OPTIONAL_FIELDS)}"""

PAYLOAD_COLUMNS = (
    "reading_id, observed_at, municipio_id, indicator_id, station_id, amount"
)

MUNICIPIO_STATE_LOOKUP = """
    SELECT municipio_id, sigla AS uf_sigla FROM municipios JOIN ufs USING (uf_id)"""

PARSED_LOG_LINES = f"""
    SELECT line_id, log_path, entry IS NOT NULL AS parsed,
           {json_timestamp("entry", "$.timestamp")} AS logged_at,
           entry ->> '$.level' AS level, entry ->> '$.event' AS event,
           entry ->> '$.logger' AS logger, entry ->> '$.filename' AS filename,
           {json_integer("entry", "$.lineno")} AS lineno
    FROM (SELECT DISTINCT line_id, log_path, {json_object("line_text")} AS entry FROM log_lines)"""

LOG_ENTRIES = f"""
    SELECT *, coalesce(lower(level) IN ('error', 'critical'), false) AS is_error
    FROM ({PARSED_LOG_LINES}) WHERE parsed"""

NDJSON_RECORDS = f"""
    SELECT {json_object("line_text")} AS record FROM drop_lines
    WHERE ends_with(file_name, '.ndjson') AND record IS NOT NULL"""
