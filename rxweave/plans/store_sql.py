"""Reference DuckDB SQL for the queries in :mod:`rxweave.plans.store`."""

from rxweave.plans.shared_sql import DRUG_PATHS, EXPORT, RAW_GRAPH, STORE

_PATH_DRUGS = """
SELECT node_id, code
FROM (SELECT unnest([start_id, mid_id, end_id]) AS node_id FROM two_hops)
JOIN nodes USING (node_id) WHERE node_type = 'Drug'"""

PATH_DRUGS = f"WITH {STORE}, {DRUG_PATHS} {_PATH_DRUGS}"

PATH_DRUG_COUNTS_AFTER_EXPORT = f"""
WITH {EXPORT},
nodes AS (
    SELECT e.*, s.node_labels FROM exported_nodes e LEFT JOIN store_nodes s USING (node_id)
    UNION ALL SELECT * FROM store_nodes ANTI JOIN exported_nodes USING (node_id)
),
relationships AS (FROM store_relationships UNION FROM exported_pairs),
{DRUG_PATHS}
SELECT node_id, code, count(*) AS occurrences FROM ({_PATH_DRUGS}) GROUP BY ALL
"""

UPSERTED_NODES = f"""
WITH {EXPORT}
SELECT e.*, CASE
    WHEN s.node_id IS NULL THEN 'inserted'
    WHEN s.node_type IS DISTINCT FROM e.node_type OR s.code IS DISTINCT FROM e.code THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM exported_nodes e LEFT JOIN store_nodes s ON s.node_id = e.node_id
UNION ALL
SELECT node_id, node_type, code, 'untouched'
FROM store_nodes ANTI JOIN exported_nodes USING (node_id)
"""

UPSERTED_RELATIONSHIPS = f"""
WITH {EXPORT}
SELECT *, 'inserted' AS outcome FROM (FROM exported_pairs EXCEPT FROM store_relationships)
UNION ALL SELECT *, 'matched' FROM (FROM exported_pairs INTERSECT FROM store_relationships)
UNION ALL SELECT *, 'untouched' FROM (FROM store_relationships EXCEPT FROM exported_pairs)
"""

EDGES_MATCHED_BY_CODE = f"""
WITH {RAW_GRAPH},
lowest AS (SELECT node_type, code, min(node_id) AS node_id FROM store_nodes GROUP BY ALL),
listed AS (SELECT DISTINCT ['Disease', 'Drug'][kind] AS src_type, src_code, dst_code FROM raw_edges)
SELECT src_type, src_code, dst_code AS dest_code, s.node_id AS src_match, d.node_id AS dest_match,
       CASE WHEN r.src_id IS NULL THEN 'inserted' ELSE 'matched' END AS outcome
FROM listed
LEFT JOIN lowest s ON s.node_type = src_type AND s.code = src_code
LEFT JOIN lowest d ON d.node_type = 'Drug' AND d.code = dst_code
LEFT JOIN (SELECT DISTINCT * FROM store_relationships) r
       ON r.src_id = s.node_id AND r.dest_id = d.node_id
"""

NODE_LABELS = """
SELECT node_id, node_label, bool_and(added) AS added
FROM (
    SELECT node_id, unnest(node_labels) AS node_label, false AS added FROM store_nodes
    UNION ALL
    SELECT node_id, node_type, true FROM store_nodes WHERE node_type IN ('Disease', 'Drug')
)
WHERE node_label IS NOT NULL GROUP BY ALL
"""

PANEL_DRUG_MATRIX = """
WITH cells AS (
    SELECT node_id AS drug_id, code AS drug_code,
           unnest((SELECT list(vertex_id) FROM panel_ids)) AS disease_id
    FROM store_nodes WHERE node_type = 'Drug'
)
SELECT disease_id, drug_id, code AS disease_code, drug_code, r.src_id IS NOT NULL AS linked
FROM cells
JOIN store_nodes ON node_id = disease_id AND node_type = 'Disease'
LEFT JOIN (SELECT DISTINCT * FROM store_relationships) r
       ON r.src_id = disease_id AND r.dest_id = drug_id
"""

STORE_RECONCILIATION = f"""
WITH {EXPORT},
of_nodes AS (
    SELECT 'node_missing' AS problem, node_id
    FROM exported_nodes ANTI JOIN store_nodes USING (node_id)
    UNION ALL
    SELECT 'node_surplus', node_id FROM store_nodes ANTI JOIN exported_nodes USING (node_id)
    UNION ALL
    SELECT 'type_differs', node_id FROM store_nodes s JOIN exported_nodes e USING (node_id)
    WHERE s.node_type IS DISTINCT FROM e.node_type
    UNION ALL
    SELECT 'code_differs', node_id FROM store_nodes s JOIN exported_nodes e USING (node_id)
    WHERE s.code IS DISTINCT FROM e.code
)
SELECT problem, node_id AS first_id, node_id AS second_id FROM of_nodes
UNION ALL
SELECT 'relationship_missing', * FROM (FROM exported_pairs EXCEPT FROM store_relationships)
UNION ALL
SELECT 'relationship_surplus', * FROM (FROM store_relationships EXCEPT FROM exported_pairs)
"""

FEED_PROBLEMS = """
WITH mentions AS (
    SELECT src_id AS node_id, src_type AS node_type, src_code AS code FROM triplet_feed
    UNION ALL SELECT dest_id, dest_type, dest_code FROM triplet_feed
)
SELECT * FROM (
    SELECT node_id, 'unknown_type' AS problem, count(*) AS occurrences FROM mentions
    WHERE coalesce(node_type, '') NOT IN ('Disease', 'Drug') GROUP BY 1
    UNION ALL
    SELECT node_id, 'missing_code', count(*) FROM mentions WHERE coalesce(code, '') = '' GROUP BY 1
    UNION ALL
    SELECT node_id, 'conflicting_type', 2 FROM mentions WHERE node_type IN ('Disease', 'Drug')
    GROUP BY 1 HAVING count(DISTINCT node_type) = 2
    UNION ALL
    SELECT node_id, 'conflicting_code', count(DISTINCT code) FROM mentions WHERE code <> ''
    GROUP BY 1 HAVING count(DISTINCT code) > 1
)
WHERE node_id IS NOT NULL
"""
