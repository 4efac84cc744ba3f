"""Reference DuckDB SQL for the queries in :mod:`rxweave.plans.scoring`."""

from rxweave.plans.shared_sql import RAW_GRAPH, SCORES, TRIPLETS

INTERACTION_SCORES = f"WITH {SCORES} SELECT *, score = 3 AS flagged FROM scores"

_RAW_SCORES = f"""{SCORES}, {RAW_GRAPH},
raw_scores AS (
    SELECT *, focus_edges + 2 * interaction_edges AS score FROM (
        SELECT code AS drug,
               count(*) FILTER (kind = 1 AND src_code IN (SELECT code FROM focus)) AS focus_edges,
               count(*) FILTER (kind = 2) AS interaction_edges
        FROM raw_vertices LEFT JOIN raw_edges ON dst_code = code WHERE type = 1 GROUP BY 1
    )
)"""

FLAGGED_DRUGS_OF_RAW_LISTS = (
    f"WITH {_RAW_SCORES} SELECT * FROM raw_scores WHERE score = 3"
)

FLAG_EVIDENCE = f"""
WITH {SCORES}
SELECT dst_id AS drug_id, src_id AS source_id, src_type AS source_type, src_code AS source_code,
       sum(1 + src_type)::BIGINT AS points
FROM triplets
WHERE dst_id IN (SELECT vertex_id FROM scores WHERE score = 3)
  AND (src_type = 1 OR src_id IN (SELECT vertex_id FROM focus))
GROUP BY ALL
"""

FLAG_CHANGES = f"""
WITH {_RAW_SCORES},
saved AS (
    SELECT code AS drug, arg_min(score, vertex_id) AS score FROM scores WHERE code <> '' GROUP BY 1
)
SELECT drug, o.score AS old_score, n.score AS new_score,
       CASE WHEN n.score = 3 THEN 'raised' ELSE 'cleared' END AS outcome
FROM saved o FULL JOIN raw_scores n USING (drug)
WHERE coalesce(o.score = 3, false) <> coalesce(n.score = 3, false)
"""

SEED_MARKS = """
SELECT vertex_id, vertex_type,
       CASE WHEN vertex_id IN (SELECT vertex_id FROM focus_ids) THEN 1 ELSE 0 END AS mark
FROM saved_vertices
"""

TREATED_DISEASES = f"""
WITH {TRIPLETS}
SELECT DISTINCT src_id AS vertex_id, src_code AS code
FROM triplets WHERE src_type = 0 AND dst_type = 1
"""

EXPOSURE_LEVELS = f"""
WITH {TRIPLETS},
treated AS (SELECT * FROM triplets WHERE src_type = 0 AND dst_type = 1)
SELECT vertex_id, vertex_type, CASE
    WHEN vertex_id IN (SELECT src_id FROM treated) THEN 1
    WHEN vertex_id NOT IN (SELECT dst_id FROM treated) THEN 0
    WHEN vertex_id IN (SELECT dst_id FROM triplets WHERE src_type = 1) THEN 2
    ELSE 1 END AS exposure
FROM saved_vertices
"""

SCORE_PATH_AGREEMENT = f"""
WITH {SCORES},
onto_drugs AS (
    SELECT src_id AS here, dst_id AS there FROM triplets WHERE dst_type = 1
    UNION SELECT dst_id, src_id FROM triplets WHERE src_type = 1
),
on_paths AS (
    SELECT unnest([b.here, b.there])
    FROM focus JOIN onto_drugs a ON a.here = vertex_id JOIN onto_drugs b ON b.here = a.there
)
SELECT * FROM (
    SELECT vertex_id, score, score = 3 AS by_score, vertex_id IN (FROM on_paths) AS by_path
    FROM scores
)
WHERE by_score OR by_path
"""
