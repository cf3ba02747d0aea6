"""DuckDB SQL equivalents of the plans in :mod:`nestflow.plans.search`."""

_TOKENS = r"""
    SELECT doc_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS tokens
          FROM documents)"""

TOP_KEYWORD_MATCHES = f"""
WITH tokens AS ({_TOKENS}),
matches AS (
    SELECT 'all' AS match_mode, doc_id, count(*) AS score FROM tokens
    WHERE term IN ('the', 'with') GROUP BY 2 HAVING count(DISTINCT term) = 2
    UNION ALL
    SELECT 'any', doc_id, count(*) FROM tokens WHERE term IN ('con', 'ber') GROUP BY 2)
SELECT *,
       row_number() OVER (PARTITION BY match_mode ORDER BY score DESC, doc_id)::INTEGER AS ranking
FROM matches QUALIFY ranking <= 10
"""

TOP_ALL_TERMS_MATCHES = f"""
SELECT doc_id, score, ranking FROM ({TOP_KEYWORD_MATCHES}) WHERE match_mode = 'all'
"""

TERM_POSTINGS = f"""
SELECT term, doc_id, count(*) AS term_count, min(place)::INTEGER AS first_position,
       count(*) OVER (PARTITION BY term) AS doc_count
FROM ({_TOKENS}) GROUP BY 1, 2
"""

BM25_SCORES = f"""
WITH postings AS ({TERM_POSTINGS}),
lengths AS (
    SELECT doc_id, sum(term_count) AS size, count(*) OVER () AS docs,
           avg(sum(term_count)) OVER () AS mean_size
    FROM postings GROUP BY 1)
SELECT doc_id, count(*)::INTEGER AS matched,
       sum(ln(1 + (docs - doc_count + 0.5) / (doc_count + 0.5)) * 2.2 * term_count
           / (term_count + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
FROM postings JOIN lengths USING (doc_id) WHERE term IN ('the', 'with', 'con') GROUP BY 1
"""

MUNICIPIOS_PER_LOOKUP = """
SELECT 'rural_serra' AS lookup, municipio_id FROM municipios
WHERE zona = 'rural' AND relevo = 'serra'
UNION ALL
SELECT 'urbana_litoral', municipio_id FROM municipios WHERE zona = 'urbana' AND relevo = 'litoral'
UNION ALL
SELECT 'zona_mista', municipio_id FROM municipios WHERE zona = 'mista'
"""

_NORMALIZED_NAME_TEMPLATE = r"""array_to_string(regexp_extract_all(
    lower(regexp_replace(strip_accents({}), '\p{{M}}', '', 'g')), '[\p{{L}}\p{{N}}]+'), ' ')"""

# Two names are within edit distance 1 if their common prefix and suffix leave at most one
# character unmatched.
LINKED_PLACE_NAMES = f"""
WITH served AS (SELECT DISTINCT municipio_nome, uf_id, {_NORMALIZED_NAME_TEMPLATE.format("municipio_nome")} AS a
                FROM served_rows),
registry AS (SELECT municipio_id, uf_id AS state, {_NORMALIZED_NAME_TEMPLATE.format("nome")} AS b FROM municipios),
near AS MATERIALIZED (
    SELECT *, least(length(a), length(b)) AS shorter FROM served, registry
    WHERE (uf_id IS NULL OR uf_id = state) AND a != '' AND b != ''
      AND abs(length(a) - length(b)) <= 1
      AND (left(a, 3) = left(b, 3) OR right(a, 3) = right(b, 3) OR length(a) < 8)),
matches AS (
    SELECT municipio_nome, uf_id, municipio_id, (a != b)::INTEGER AS edits FROM near
    WHERE len(list_filter(range(1, shorter + 1), lambda n: left(a, n) = left(b, n)))
        + len(list_filter(range(1, shorter + 1), lambda n: right(a, n) = right(b, n)))
        >= greatest(length(a), length(b)) - 1
    QUALIFY edits = min(edits) OVER (PARTITION BY municipio_nome, uf_id))
SELECT served.municipio_nome, served.uf_id,
       CASE count(edits) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'linked' ELSE 'ambiguous' END
           AS outcome,
       CASE WHEN count(edits) = 1 THEN min(municipio_id) END AS linked_id,
       min(edits) AS edits, count(edits) AS candidates
FROM served LEFT JOIN matches
  ON served.municipio_nome IS NOT DISTINCT FROM matches.municipio_nome
 AND served.uf_id IS NOT DISTINCT FROM matches.uf_id
GROUP BY 1, 2
"""
