"""DuckDB reference SQL for the queries in :mod:`rxweave.plans.conflicts`."""

from rxweave.plans.shared_sql import CASE_OPTIONS, FORMULARY, TRIPLETS

CASE_FLAGGED_DRUGS = f"""
WITH {TRIPLETS}, {CASE_OPTIONS}
SELECT * FROM (
    SELECT *, (SELECT count(*) FROM triplets WHERE dst_id = drug_id AND src_type = 1)
              AS interaction_edges
    FROM (
        SELECT case_id, dst_id AS drug_id, count(*) AS case_edges
        FROM cases JOIN triplets ON src_id = disease_id AND src_type = 0 AND dst_type = 1
        GROUP BY ALL
    )
)
WHERE case_edges + 2 * interaction_edges = 3
"""

_CONFLICTS = f"""{CASE_OPTIONS},
clashes AS (
    SELECT x.*, y.drug_id AS rival_id
    FROM choices x
    JOIN interacts ON a = x.drug_id
    JOIN choices y ON y.case_id = x.case_id AND y.drug_id = b AND y.disease_id <> x.disease_id
)"""

CASE_DRUG_CONFLICTS = f"""
WITH {_CONFLICTS}
SELECT case_id, drug_id AS drug_a, rival_id AS drug_b, count(*) AS disease_pairs
FROM clashes WHERE drug_id < rival_id GROUP BY ALL
"""

CASE_SAFE_OPTIONS = f"""
WITH {_CONFLICTS},
safe AS (
    SELECT *, drug_id AS safe_id FROM choices ANTI JOIN clashes USING (case_id, disease_id, drug_id)
)
SELECT case_id, disease_id, count(drug_id) AS drugs, count(safe_id) AS safe_drugs,
       min(safe_id) AS first_safe_id
FROM cases LEFT JOIN treats USING (disease_id) LEFT JOIN safe USING (case_id, disease_id, drug_id)
GROUP BY ALL
"""

SAME_DISEASE_CONFLICTS = f"""
WITH {FORMULARY},
clashes AS (
    SELECT x.disease_id, count(*) // 2 AS pairs, count(DISTINCT a) AS involved
    FROM treats x
    JOIN interacts ON a = x.drug_id
    JOIN treats y ON y.disease_id = x.disease_id AND y.drug_id = b GROUP BY 1
)
SELECT disease_id, drugs, coalesce(pairs, 0) AS interacting_pairs,
       drugs - coalesce(involved, 0) AS free_drugs,
       CASE WHEN drugs > 1 THEN coalesce(pairs, 0) / (drugs * (drugs - 1) / 2) END AS conflict_share
FROM (SELECT disease_id, count(*) AS drugs FROM treats GROUP BY 1)
LEFT JOIN clashes USING (disease_id)
"""

DISEASE_CONFLICT_PARTNERS = f"""
WITH {FORMULARY},
counted AS (
    SELECT x.disease_id, y.disease_id AS other_id, count(*) AS conflicts
    FROM treats x JOIN interacts ON a = x.drug_id JOIN treats y ON y.drug_id = b
    WHERE x.disease_id <> y.disease_id GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY disease_id ORDER BY conflicts DESC, other_id)::INT
          AS rank_no
FROM counted QUALIFY rank_no <= 5
"""

DRUG_SUBSTITUTES = f"""
WITH {FORMULARY},
rated AS (SELECT *, (SELECT count(*) FROM interacts WHERE a = drug_id) AS partners FROM treats)
SELECT *, first_value(drug_id) OVER best_first AS substitute_id,
       first_value(partners) OVER best_first AS substitute_partners
FROM rated
WINDOW best_first AS (PARTITION BY disease_id ORDER BY partners, drug_id)
QUALIFY partners > substitute_partners
"""
