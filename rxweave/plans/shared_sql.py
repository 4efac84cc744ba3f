"""Common table expressions (CTEs) shared by the reference SQL queries."""

# Raw-list graph keyed by code: raw_vertices(type, code), raw_edges(kind, src_code, dst_code).
RAW_GRAPH = """
raw_vertices AS (
    SELECT 0 AS type, disease AS code FROM treatments WHERE disease <> ''
    UNION SELECT 1, drug FROM treatments WHERE drug <> ''
),
raw_edges AS (
    SELECT 1 AS kind, disease AS src_code, drug AS dst_code
    FROM treatments WHERE disease <> '' AND drug <> ''
    UNION ALL
    SELECT 2, drug1, drug2 FROM interactions
    WHERE drug1 IN (SELECT code FROM raw_vertices WHERE type = 1)
      AND drug2 IN (SELECT code FROM raw_vertices WHERE type = 1)
)"""

# Saved edges with the type and code of both endpoints. Dangling edges are excluded.
TRIPLETS = """
triplets AS (
    SELECT e.*, s.vertex_type AS src_type, s.code AS src_code,
           d.vertex_type AS dst_type, d.code AS dst_code
    FROM saved_edges e
    JOIN saved_vertices s ON s.vertex_id = e.src_id
    JOIN saved_vertices d ON d.vertex_id = e.dst_id
)"""

# Triplets, the saved focus diseases, and each saved drug's score against those diseases.
SCORES = f"""{TRIPLETS},
focus AS (
    SELECT * FROM saved_vertices
    WHERE vertex_type = 0 AND vertex_id IN (SELECT vertex_id FROM focus_ids)
),
scores AS (
    SELECT *, focus_edges + 2 * interaction_edges AS score FROM (
        SELECT v.vertex_id, v.code, count(f.vertex_id) AS focus_edges,
               count(*) FILTER (t.src_type = 1) AS interaction_edges
        FROM saved_vertices v
        LEFT JOIN triplets t ON t.dst_id = v.vertex_id
        LEFT JOIN focus f ON f.vertex_id = t.src_id
        WHERE v.vertex_type = 1 GROUP BY ALL
    )
)"""

# Triplets, plus the distinct endpoint pairs and nodes exported from the saved release.
EXPORT = f"""{TRIPLETS},
exported_pairs AS (SELECT DISTINCT src_id, dst_id AS dest_id FROM triplets),
exported_nodes AS (
    SELECT vertex_id AS node_id, ['Disease', 'Drug'][vertex_type + 1] AS node_type, code
    FROM saved_vertices
    WHERE vertex_id IN (SELECT src_id FROM triplets UNION SELECT dst_id FROM triplets)
)"""

# The current store tables, aliased to the names that DRUG_PATHS expects.
STORE = """
nodes AS (SELECT * FROM store_nodes),
relationships AS (SELECT * FROM store_relationships)"""

# Start nodes, single hops ending at a drug, and two-hop paths. Requires nodes and relationships.
DRUG_PATHS = """
starts AS (SELECT node_id FROM nodes WHERE node_id IN (SELECT vertex_id FROM focus_ids)),
moves AS (
    SELECT * FROM (
        SELECT src_id AS here, dest_id AS there, [src_id, dest_id] AS via FROM relationships
        UNION SELECT dest_id, src_id, [src_id, dest_id] FROM relationships
    )
    WHERE there IN (
        SELECT node_id FROM nodes WHERE node_type = 'Drug' OR list_contains(node_labels, 'Drug')
    )
),
two_hops AS (
    SELECT a.here AS start_id, a.there AS mid_id, b.there AS end_id,
           a.via AS first_via, b.via AS second_via
    FROM starts JOIN moves a ON a.here = node_id JOIN moves b ON b.here = a.there AND b.via <> a.via
)"""

# Saved edges split by kind: treats(disease_id, drug_id) and symmetric interacts(a, b).
FORMULARY = """
treats AS (SELECT DISTINCT src_id AS disease_id, dst_id AS drug_id FROM saved_edges WHERE attr = 1),
interacts AS (
    SELECT src_id AS a, dst_id AS b FROM saved_edges WHERE attr = 2 AND src_id <> dst_id
    UNION SELECT dst_id, src_id FROM saved_edges WHERE attr = 2 AND src_id <> dst_id
)"""

# The formulary, the distinct diseases of each case, and the drugs that treat them.
CASE_OPTIONS = f"""{FORMULARY},
cases AS (SELECT DISTINCT case_id, disease_id FROM case_diseases WHERE disease_id IS NOT NULL),
choices AS (SELECT * FROM cases JOIN treats USING (disease_id))"""
