"""DuckDB reference SQL for the queries in :mod:`rxweave.plans.ingest`."""

from rxweave.plans.shared_sql import RAW_GRAPH

_DICTIONARY = f"""{RAW_GRAPH},
numbered AS (SELECT *, row_number() OVER (ORDER BY type, code) - 1 AS id FROM raw_vertices)"""

VERTEX_DICTIONARY = f"""
WITH {_DICTIONARY}
SELECT ['Disease', 'Drug'][type + 1] AS type_name, code, id AS vertex_id FROM numbered
"""

GRAPH_EDGES = f"""
WITH {_DICTIONARY}
SELECT s.id AS src_id, d.id AS dst_id, kind
FROM raw_edges
JOIN numbered s ON s.type = kind - 1 AND s.code = src_code
JOIN numbered d ON d.type = 1 AND d.code = dst_code
"""

PARALLEL_EDGE_COUNTS = f"""
WITH {RAW_GRAPH}
SELECT ['Disease', 'Drug'][kind] AS src_type, src_code, dst_code, kind, count(*) AS copies
FROM raw_edges GROUP BY ALL
"""

REJECTED_EDGE_ROWS = """
WITH known AS (SELECT drug FROM treatments WHERE drug <> ''),
listed AS (
    SELECT 'treatments' AS list_kind, coalesce(disease, '') AS left_code,
           coalesce(drug, '') AS right_code
    FROM treatments
    UNION ALL SELECT 'interactions', coalesce(drug1, ''), coalesce(drug2, '') FROM interactions
),
judged AS (
    SELECT *, CASE
        WHEN left_code = '' OR right_code = '' THEN 'missing_code'
        WHEN list_kind = 'treatments' THEN NULL
        WHEN left_code NOT IN (FROM known) AND right_code NOT IN (FROM known) THEN 'unknown_both'
        WHEN left_code NOT IN (FROM known) THEN 'unknown_drug1'
        WHEN right_code NOT IN (FROM known) THEN 'unknown_drug2'
    END AS reason
    FROM listed
)
SELECT *, count(*) AS row_count FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""

INTERACTION_PAIR_CATALOG = """
SELECT least(drug1, drug2) AS drug_a, greatest(drug1, drug2) AS drug_b,
       count(*) FILTER (drug1 <= drug2) AS forward_rows,
       count(*) FILTER (drug1 > drug2) AS backward_rows,
       CASE WHEN bool_and(drug1 = drug2) THEN 'self'
            WHEN count(DISTINCT drug1) = 2 THEN 'both' ELSE 'one_way' END AS direction,
       count(DISTINCT origin) AS origins,
       min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at
FROM interactions WHERE drug1 <> '' AND drug2 <> '' GROUP BY 1, 2
"""
