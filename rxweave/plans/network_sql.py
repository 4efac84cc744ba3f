"""DuckDB reference SQL for the non-iterative queries in :mod:`rxweave.plans.network`."""

from rxweave.plans.shared_sql import FORMULARY

VERTEX_DEGREES = """
WITH linked AS (
    SELECT src_id AS a, dst_id AS b FROM saved_edges UNION SELECT dst_id, src_id FROM saved_edges
)
SELECT *, rank() OVER (PARTITION BY vertex_type ORDER BY neighbours DESC) AS hub_rank
FROM (
    SELECT vertex_id, vertex_type,
           (SELECT count(*) FROM saved_edges WHERE src_id = vertex_id) AS out_edges,
           (SELECT count(*) FROM saved_edges WHERE dst_id = vertex_id) AS in_edges,
           (SELECT count(*) FROM linked WHERE a = vertex_id AND a <> b) AS neighbours
    FROM saved_vertices
)
"""

DRUG_TRIANGLES = f"""
WITH {FORMULARY},
closed AS (
    SELECT x.a, count(*) AS triangles
    FROM interacts x
    JOIN interacts y ON y.a = x.a AND y.b > x.b
    JOIN interacts z ON z.a = x.b AND z.b = y.b GROUP BY 1
)
SELECT a AS drug_id, partners, coalesce(triangles, 0) AS triangles,
       coalesce(2 * triangles / (partners * (partners - 1)), 0) AS clustering
FROM (SELECT a, count(*) AS partners FROM interacts GROUP BY 1) LEFT JOIN closed USING (a)
"""
