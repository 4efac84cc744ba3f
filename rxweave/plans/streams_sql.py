"""DuckDB SQL for the final results of the queries in :mod:`rxweave.plans.streams`."""

from rxweave.plans.shared_sql import CASE_OPTIONS, SCORES

# The vertex registry, excluding ids because they depend on micro-batch boundaries.
VERTEX_MENTIONS = """
SELECT type_name, code, min(received_at) AS first_received_at, count(*) AS mentions
FROM (
    SELECT 'Disease' AS type_name, disease AS code, received_at FROM treatments
    UNION ALL SELECT 'Drug', drug, received_at FROM treatments
)
WHERE code <> '' GROUP BY ALL
"""

DISTINCT_INTERACTIONS = """
SELECT drug1, drug2, min(received_at) AS first_received_at
FROM interactions WHERE drug1 <> '' AND drug2 <> '' GROUP BY ALL
"""

HELD_INTERACTIONS = """
WITH known AS (SELECT drug, min(received_at) AS known_at FROM treatments GROUP BY 1),
timed AS (
    SELECT drug1, drug2, received_at,
           CASE WHEN a.drug IS NOT NULL AND b.drug IS NOT NULL
                THEN greatest(received_at, a.known_at, b.known_at) END AS released_at
    FROM interactions LEFT JOIN known a ON a.drug = drug1 LEFT JOIN known b ON b.drug = drug2
    WHERE drug1 <> '' AND drug2 <> ''
)
SELECT drug1, drug2, count(*) AS reports,
       count(*) FILTER (released_at IS NULL OR released_at > received_at) AS held_reports,
       min(released_at) AS first_released_at
FROM timed GROUP BY ALL
"""

_ON_TIME_REPORTS = """
punctual AS (
    SELECT * FROM interactions
    WHERE drug1 <> '' AND drug2 <> '' AND received_at <= reported_at + INTERVAL 168 HOUR
)"""

WEEKLY_DRUG_REPORTS = f"""
WITH {_ON_TIME_REPORTS}
SELECT date_trunc('week', reported_at)::DATE AS week_start, drug, count(*) AS reports
FROM (
    SELECT reported_at, drug1 AS drug FROM punctual
    UNION ALL SELECT reported_at, drug2 FROM punctual WHERE drug2 <> drug1
)
GROUP BY ALL
"""

RECIPROCAL_REPORTS = f"""
WITH {_ON_TIME_REPORTS}
SELECT x.drug1 AS drug_a, x.drug2 AS drug_b,
       min(greatest(x.reported_at, y.reported_at)) AS confirmed_at
FROM punctual x JOIN punctual y ON y.drug1 = x.drug2 AND y.drug2 = x.drug1
WHERE x.drug1 < x.drug2
  AND y.reported_at BETWEEN x.reported_at - INTERVAL 168 HOUR AND x.reported_at + INTERVAL 168 HOUR
GROUP BY ALL
"""

POSITIVE_SCORES = f"""
WITH {SCORES} SELECT * EXCLUDE (code), score = 3 AS flagged FROM scores WHERE score > 0
"""

NODES_AFTER_FEED = """
WITH usable AS (
    SELECT * FROM triplet_feed
    WHERE src_id IS NOT NULL AND dest_id IS NOT NULL
      AND src_type IN ('Disease', 'Drug') AND dest_type IN ('Disease', 'Drug')
),
latest AS (
    SELECT * FROM (
        SELECT src_id AS node_id, src_type AS node_type, src_code AS code, sent_at AS last_sent_at
        FROM usable
        UNION ALL SELECT dest_id, dest_type, dest_code, sent_at FROM usable
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY node_id ORDER BY last_sent_at DESC, node_type DESC, code DESC NULLS LAST
    )
),
pairs AS (FROM store_relationships UNION SELECT src_id, dest_id FROM usable)
SELECT *, (SELECT count(*) FROM pairs WHERE src_id = node_id) AS out_relationships
FROM (
    FROM latest
    UNION ALL
    SELECT node_id, node_type, code, NULL FROM store_nodes ANTI JOIN latest USING (node_id)
)
"""

CASE_ALERTS = f"""
WITH {CASE_OPTIONS},
delivered AS (
    SELECT least(src_id, dest_id) AS a, greatest(src_id, dest_id) AS b,
           min(sent_at) AS first_sent_at
    FROM triplet_feed WHERE src_id <> dest_id AND src_type = 'Drug' AND dest_type = 'Drug'
    GROUP BY ALL
)
SELECT DISTINCT x.case_id, a AS drug_a, b AS drug_b, first_sent_at
FROM (FROM delivered ANTI JOIN interacts USING (a, b))
JOIN choices x ON x.drug_id = a
JOIN choices y ON y.drug_id = b AND y.case_id = x.case_id AND y.disease_id <> x.disease_id
"""
