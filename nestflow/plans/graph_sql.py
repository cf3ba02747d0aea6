"""DuckDB SQL equivalents of the plans in :mod:`nestflow.plans.graph`."""

from nestflow.plans.shared_sql import MEMBERSHIPS

VERTICES_WITH_EDGES = """
WITH mentions AS (
    SELECT unnest(['aglomeracao', 'municipio', 'uf', 'regiao']) AS kind,
           unnest([aglomeracao_id, municipio_id::VARCHAR, uf_id::VARCHAR,
                   regiao_id::VARCHAR]) AS id,
           unnest([aglomeracao_nome, municipio_nome, uf_nome, regiao_nome]) AS nome
    FROM served_rows),
vertices AS (
    SELECT kind, id, nome FROM mentions WHERE id IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY count(nome) DESC, nome) = 1),
links AS (
    SELECT unnest(['municipio', 'municipio', 'uf']) AS kind,
           unnest([municipio_id, municipio_id, uf_id])::VARCHAR AS id,
           unnest(['aglomeracao', 'uf', 'regiao']) AS to_kind,
           unnest([aglomeracao_id, uf_id::VARCHAR, regiao_id::VARCHAR]) AS to_id
    FROM served_rows)
SELECT * FROM vertices
LEFT JOIN (SELECT DISTINCT * FROM links WHERE to_id IS NOT NULL) USING (kind, id)
"""

RECORDS_PER_LABEL = f"""
WITH graph AS ({VERTICES_WITH_EDGES})
SELECT 'nodes' AS element, upper(kind[1]) || kind[2:] AS label, count(DISTINCT id) AS records
FROM graph GROUP BY 2
UNION ALL
SELECT 'relationships', 'IN_' || upper(to_kind), count(*)
FROM graph WHERE to_kind IS NOT NULL GROUP BY 2
"""

OVERLAPPING_AGGLOMERATIONS = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY aglomeracao_id) AS size FROM ({MEMBERSHIPS}))
SELECT a.aglomeracao_id AS first_id, b.aglomeracao_id AS second_id, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.municipio_id = b.municipio_id AND a.aglomeracao_id < b.aglomeracao_id
GROUP BY 1, 2, a.size, b.size
"""

_NEIGHBOUR_CTES = f"""
memberships AS ({MEMBERSHIPS}),
neighbours AS (
    SELECT DISTINCT a.aglomeracao_id, b.aglomeracao_id AS neighbour
    FROM memberships a JOIN memberships b USING (municipio_id))"""

URBAN_SYSTEMS = f"""
WITH RECURSIVE {_NEIGHBOUR_CTES},
labels(aglomeracao_id, component_id) USING KEY (aglomeracao_id) AS (
    SELECT DISTINCT aglomeracao_id, aglomeracao_id FROM memberships
    UNION ALL
    SELECT neighbour, min(changed.component_id)
    FROM labels changed JOIN neighbours USING (aglomeracao_id)
         JOIN recurring.labels known ON known.aglomeracao_id = neighbour
    WHERE changed.component_id < known.component_id GROUP BY 1),
sizes AS (
    SELECT component_id, count(DISTINCT aglomeracao_id) AS aglomeracoes,
           count(DISTINCT municipio_id) AS municipios
    FROM labels JOIN memberships USING (aglomeracao_id) GROUP BY 1)
SELECT * FROM labels JOIN sizes USING (component_id)
"""

HOPS_FROM_LARGEST = f"""
WITH RECURSIVE {_NEIGHBOUR_CTES},
reached(aglomeracao_id, hops) USING KEY (aglomeracao_id) AS (
    (SELECT aglomeracao_id, 0 FROM memberships GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    SELECT DISTINCT neighbour, hops + 1 FROM reached JOIN neighbours USING (aglomeracao_id)
    WHERE neighbour NOT IN (SELECT aglomeracao_id FROM recurring.reached))
SELECT DISTINCT aglomeracao_id, hops FROM memberships LEFT JOIN reached USING (aglomeracao_id)
"""

PAGERANK_SCORES = f"""
WITH RECURSIVE arcs AS (
    SELECT *, count(*) OVER (PARTITION BY kind, id) AS degree
    FROM (SELECT unnest(['aglomeracao', 'municipio']) AS kind,
                 unnest([aglomeracao_id, municipio_id::VARCHAR]) AS id,
                 unnest(['municipio', 'aglomeracao']) AS to_kind,
                 unnest([municipio_id::VARCHAR, aglomeracao_id]) AS to_id
          FROM ({MEMBERSHIPS}))),
scores AS (
    SELECT kind, id, degree, 1 / count(*) OVER () AS even, even AS score, 0 AS iteration
    FROM arcs GROUP BY 1, 2, 3
    UNION ALL
    SELECT to_kind, to_id, count(*), even, 0.15 * even + 0.85 * sum(score / arcs.degree),
           iteration + 1
    FROM scores JOIN arcs USING (kind, id) WHERE iteration < 20
    GROUP BY to_kind, to_id, even, iteration)
SELECT kind, id, degree, score FROM scores WHERE iteration = 20
"""
