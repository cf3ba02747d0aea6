"""DuckDB SQL equivalents of the plans in :mod:`nestflow.plans.reports`."""

TOTAL_ROW_COUNT = "SELECT count(*) AS total FROM served_rows"

ROWS_PER_REGION = "SELECT regiao_nome, count(*) AS total FROM served_rows GROUP BY 1"

REGION_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY total DESC, regiao_nome NULLS LAST)::INTEGER AS ranking
FROM ({ROWS_PER_REGION}) ORDER BY ranking
"""

LARGEST_AGGLOMERATIONS = """
SELECT aglomeracao_nome, count(*) AS qtd_municipios,
       row_number() OVER (ORDER BY count(*) DESC, aglomeracao_nome NULLS LAST)::INTEGER AS ranking
FROM served_rows GROUP BY 1 QUALIFY ranking <= 10 ORDER BY ranking
"""

LARGEST_AGGLOMERATIONS_PER_STATE = """
SELECT uf_sigla, aglomeracao_nome, count(*) AS qtd_municipios,
       row_number() OVER (PARTITION BY uf_sigla
                          ORDER BY count(*) DESC, aglomeracao_nome NULLS LAST)::INTEGER AS ranking
FROM served_rows GROUP BY 1, 2 QUALIFY ranking <= 10
"""

HIERARCHY_TOTALS = """
SELECT CASE grouping(regiao_id, uf_id, aglomeracao_id)
           WHEN 7 THEN 'all' WHEN 3 THEN 'regiao' WHEN 1 THEN 'uf' ELSE 'aglomeracao' END AS grain,
       regiao_id, uf_id, aglomeracao_id,
       count(*) AS total, count(DISTINCT municipio_id) AS municipios
FROM served_rows GROUP BY ROLLUP (regiao_id, uf_id, aglomeracao_id)
"""

STATEMENT_RESULTS = """
SELECT unnest(['qualified', 'bare']) AS naming, * FROM (
    SELECT 'all' AS statement, NULL::VARCHAR AS label, count(*) AS total FROM served_rows
    UNION ALL
    SELECT 'by_region', regiao_nome, count(*) FROM served_rows GROUP BY 2
    UNION ALL
    SELECT 'one_state', aglomeracao_nome, count(*) FROM served_rows
    WHERE uf_sigla = 'SP' GROUP BY 2)
"""
