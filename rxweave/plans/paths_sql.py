"""Reference DuckDB SQL for the queries in :mod:`rxweave.plans.paths`."""

from rxweave.plans.shared_sql import DRUG_PATHS, SCORES, STORE

TWO_HOP_PATHS = (
    f"WITH {STORE}, {DRUG_PATHS} SELECT start_id, mid_id, end_id FROM two_hops"
)

PATH_COUNTS_BY_DEPTH = f"""
WITH {STORE}, {DRUG_PATHS},
listed AS (
    SELECT here AS start_id, 1 AS hops FROM moves
    UNION ALL SELECT start_id, 2 FROM two_hops
    UNION ALL
    SELECT start_id, 3 FROM two_hops JOIN moves ON here = end_id
    WHERE via <> first_via AND via <> second_via
)
SELECT start_id, hops, coalesce(paths, 0) AS paths
FROM (SELECT node_id AS start_id, unnest([1, 2, 3]) AS hops FROM starts)
LEFT JOIN (SELECT *, count(*) AS paths FROM listed GROUP BY ALL) USING (start_id, hops)
"""

DIRECTED_PATHS = f"""
WITH {SCORES},
arcs AS (SELECT DISTINCT src_id, dst_id, attr FROM triplets WHERE dst_type = 1),
treated AS (SELECT * FROM arcs WHERE attr = 1 AND src_id IN (SELECT vertex_id FROM focus))
SELECT src_id AS start_id, 1 AS hops, dst_id AS first_id, dst_id AS last_id FROM treated
UNION ALL
SELECT t.src_id, 2, t.dst_id, a.dst_id FROM treated t JOIN arcs a ON a.src_id = t.dst_id
WHERE a.attr = 2
"""
