"""Reference DuckDB SQL for the queries in :mod:`rxweave.plans.similarity`."""

_PAIRS = """
pairs AS (SELECT DISTINCT disease, drug FROM treatments WHERE disease <> '' AND drug <> '')"""

SIMILAR_DISEASES = f"""
WITH {_PAIRS},
sized AS (SELECT *, count(*) OVER (PARTITION BY disease) AS drugs FROM pairs),
scored AS (
    SELECT x.disease, y.disease AS other_disease, count(*) AS shared,
           count(*) / (max(x.drugs + y.drugs) - count(*)) AS jaccard
    FROM sized x JOIN sized y ON y.drug = x.drug AND y.disease <> x.disease GROUP BY 1, 2
)
SELECT *, row_number() OVER best_first::INT AS rank_no
FROM scored
WINDOW best_first AS (PARTITION BY disease ORDER BY jaccard DESC, shared DESC, other_disease)
QUALIFY rank_no <= 5
"""

REPURPOSING_CANDIDATES = f"""
WITH {_PAIRS},
counted AS (
    SELECT x.disease, z.drug, count(*) AS paths
    FROM pairs x JOIN pairs y ON y.drug = x.drug JOIN pairs z ON z.disease = y.disease GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY disease ORDER BY paths DESC, drug)::INT AS rank_no
FROM counted ANTI JOIN pairs USING (disease, drug) QUALIFY rank_no <= 10
"""

_PARTNER_OVERLAPS = """
WITH reports AS (SELECT * FROM interactions WHERE drug1 <> '' AND drug2 <> '' AND drug1 <> drug2),
partners AS (
    SELECT *, count(*) OVER (PARTITION BY drug) AS total
    FROM (
        SELECT drug1 AS drug, drug2 AS partner FROM reports UNION SELECT drug2, drug1 FROM reports
    )
)
SELECT x.drug AS drug_a, y.drug AS drug_b, count(*) AS shared,
       count(*) / (max(x.total + y.total) - count(*)) AS jaccard
FROM partners x JOIN partners y ON y.partner = x.partner AND y.drug > x.drug GROUP BY 1, 2
"""

SIMILAR_DRUGS = f"{_PARTNER_OVERLAPS} HAVING shared >= 5 AND jaccard >= 0.5"

# Ground truth for the approximate search, which must find most of these pairs.
MODERATELY_SIMILAR_DRUGS = f"{_PARTNER_OVERLAPS} HAVING shared >= 5 AND jaccard >= 0.3"
