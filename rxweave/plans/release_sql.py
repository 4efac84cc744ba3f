"""Reference DuckDB SQL for the queries in :mod:`rxweave.plans.release`."""

from rxweave.plans.shared_sql import RAW_GRAPH, SCORES, TRIPLETS

VERTICES_WITH_EDGE_COUNTS = """
SELECT vertex_id, ['Disease', 'Drug'][vertex_type + 1] AS type_name, code,
       (SELECT count(*) FROM saved_edges WHERE src_id = vertex_id) AS out_edges,
       (SELECT count(*) FROM saved_edges WHERE dst_id = vertex_id) AS in_edges
FROM saved_vertices
"""

FOCUS_SUBGRAPH_EDGES = f"""
WITH {SCORES},
kept AS (SELECT vertex_id FROM focus UNION SELECT vertex_id FROM scores WHERE focus_edges > 0)
SELECT src_id, dst_id, attr, src_code, dst_code, count(*) AS copies
FROM triplets WHERE src_id IN (FROM kept) AND dst_id IN (FROM kept) GROUP BY ALL
"""

EDGE_TRIPLETS = f"""
WITH {TRIPLETS}
SELECT src_id, ['Disease', 'Drug'][t.src_type + 1] AS src_type, src_code,
       dst_id AS dest_id, ['Disease', 'Drug'][dst_type + 1] AS dest_type, dst_code AS dest_code,
       attr AS kind
FROM triplets t
"""

_EDGE_KIND_IS_VALID = (
    "(dst_type = 1 AND ((attr = 1 AND src_type = 0) OR (attr = 2 AND src_type = 1)))"
)

SAVED_GRAPH_PROBLEMS = f"""
WITH {TRIPLETS},
touches AS (
    SELECT src_id AS vertex_id FROM saved_edges
    UNION ALL SELECT dst_id FROM saved_edges WHERE dst_id <> src_id
)
SELECT vertex_id, 'dangling' AS problem, count(*) AS occurrences
FROM touches ANTI JOIN saved_vertices USING (vertex_id) GROUP BY 1
UNION ALL SELECT src_id, 'wrong_kind', count(*) FROM triplets WHERE NOT {_EDGE_KIND_IS_VALID} GROUP BY 1
UNION ALL
SELECT a.vertex_id, 'duplicate_code', count(*)
FROM saved_vertices a JOIN saved_vertices b USING (vertex_type, code)
WHERE code <> '' AND a.vertex_id <> b.vertex_id GROUP BY 1
UNION ALL SELECT vertex_id, 'missing_code', 1 FROM saved_vertices WHERE coalesce(code, '') = ''
UNION ALL SELECT vertex_id, 'isolated', 1 FROM saved_vertices ANTI JOIN touches USING (vertex_id)
"""

MERGED_DUPLICATE_VERTICES = """
WITH plain AS (
    SELECT *, nullif(translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz',
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS form
    FROM saved_vertices
),
grouped AS (
    SELECT vertex_id, min(vertex_id) OVER same AS kept_id, count(*) OVER same AS group_size
    FROM plain
    WINDOW same AS (PARTITION BY vertex_type, form, CASE WHEN form IS NULL THEN vertex_id END)
),
moved AS (
    SELECT coalesce(s.kept_id, src_id) AS a, coalesce(d.kept_id, dst_id) AS b
    FROM saved_edges
    LEFT JOIN grouped s ON s.vertex_id = src_id LEFT JOIN grouped d ON d.vertex_id = dst_id
),
touches AS (SELECT a FROM moved UNION ALL SELECT b FROM moved WHERE a <> b)
SELECT *, (SELECT count(*) FROM touches WHERE a = kept_id) AS kept_edges FROM grouped
"""

RELEASE_DIFF = f"""
WITH {RAW_GRAPH}, {TRIPLETS},
saved AS (
    SELECT attr AS kind, src_code, dst_code FROM triplets
    WHERE {_EDGE_KIND_IS_VALID} AND src_code <> '' AND dst_code <> ''
)
SELECT *, 'added' AS outcome FROM (FROM raw_edges EXCEPT FROM saved)
UNION ALL SELECT *, 'withdrawn' FROM (FROM saved EXCEPT FROM raw_edges)
"""

MONTHLY_GRAPH_GROWTH = """
WITH t AS (SELECT *, date_trunc('month', received_at)::DATE AS arrived FROM treatments),
i AS (SELECT *, date_trunc('month', received_at)::DATE AS arrived FROM interactions),
calendar AS (SELECT arrived AS month_start FROM t UNION SELECT arrived FROM i),
t_so_far AS (
    SELECT DISTINCT month_start, disease, drug FROM calendar JOIN t ON arrived <= month_start
),
i_so_far AS (
    SELECT DISTINCT month_start, drug1, drug2 FROM calendar JOIN i ON arrived <= month_start
),
drugs AS (SELECT DISTINCT month_start, drug FROM t_so_far WHERE drug <> ''),
totals AS (
    SELECT month_start, 'drugs' AS element, count(*) AS total FROM drugs GROUP BY 1
    UNION ALL
    SELECT month_start, 'diseases', count(DISTINCT disease) FROM t_so_far
    WHERE disease <> '' GROUP BY 1
    UNION ALL
    SELECT month_start, 'treatments', count(*) FROM t_so_far
    WHERE disease <> '' AND drug <> '' GROUP BY 1
    UNION ALL
    SELECT p.month_start, 'interactions', count(*) FROM i_so_far p
    SEMI JOIN drugs a ON a.month_start = p.month_start AND a.drug = drug1
    SEMI JOIN drugs b ON b.month_start = p.month_start AND b.drug = drug2 GROUP BY 1
)
SELECT month_start, element,
       total - lag(total, 1, 0) OVER (PARTITION BY element ORDER BY month_start) AS added, total
FROM totals QUALIFY added > 0
"""
