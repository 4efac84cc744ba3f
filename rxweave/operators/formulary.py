"""Conflict analysis over disease treatments and drug-drug interactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.model import INTERACTS, TREATS
from rxweave.operators.edges import (
    symmetrize_edges,
    deduplicate_undirected_edges,
    filter_by_kind,
    count_neighbours,
    build_self_loops,
)
from rxweave.operators.overlap import find_shared_groups
from rxweave.operators.skew import lookup
from rxweave.operators.walks import find_top_walk_destinations, build_unit_weight_steps
from rxweave.workspace import materialize


@dataclass(frozen=True)
class Formulary:
    """Distinct ``(disease_id, drug_id)`` treatments and undirected ``(src, dst)`` interactions."""

    treatments: DataFrame
    interactions: DataFrame

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Formulary:
        """Split edges by kind, ignoring duplicates, self-interactions and interaction direction."""
        treatments = (
            filter_by_kind(edges, TREATS).distinct().toDF("disease_id", "drug_id")
        )
        return cls(
            materialize(treatments),
            deduplicate_undirected_edges(filter_by_kind(edges, INTERACTS)),
        )

    def drug_counts(self) -> DataFrame:
        """Return the number of drugs per treated disease as ``(disease_id, drugs)``."""
        return self.treatments.groupBy("disease_id").agg(F.count("*").alias("drugs"))


def count_conflicts_within_disease(formulary: Formulary) -> DataFrame:
    """Count each disease's drugs, the interacting pairs among them, and its conflict-free drugs."""
    disease_drugs = formulary.treatments.withColumnRenamed("drug_id", "id")
    conflicts = (
        symmetrize_edges(
            find_shared_groups(formulary.interactions, disease_drugs, "disease_id")
        )
        .groupBy("disease_id")
        .agg(F.count("*").alias("ends"), F.count_distinct("src").alias("involved"))
    )
    drug_count = F.col("drugs")
    counts = formulary.drug_counts().join(conflicts, "disease_id", "left").fillna(0)
    return counts.select(
        "disease_id",
        "drugs",
        F.shiftright("ends", 1).alias("interacting_pairs"),
        (drug_count - F.col("involved")).alias("free_drugs"),
        F.try_divide("ends", drug_count.cast("double") * (drug_count - 1)).alias(
            "conflict_share"
        ),
    )


def rank_conflicting_diseases(formulary: Formulary, k: int = 5) -> DataFrame:
    """For each disease, return the top ``k`` other diseases by number of interacting drug pairs."""
    steps = (
        build_unit_weight_steps(formulary.treatments, "disease_id", "drug_id"),
        build_unit_weight_steps(symmetrize_edges(formulary.interactions)),
        build_unit_weight_steps(formulary.treatments, "drug_id", "disease_id"),
    )
    diseases = formulary.treatments.select(F.col("disease_id").alias("id")).distinct()
    ranked = find_top_walk_destinations(steps, build_self_loops(diseases), k).select(
        "src", "rank_no", "dst", "weight"
    )
    return ranked.toDF("disease_id", "rank_no", "other_id", "conflicts")


def find_substitutes(formulary: Formulary) -> DataFrame:
    """Pair each treatment with the drug that has the fewest interactions for the same disease.

    Treatments that already have the minimum interaction count are excluded.
    """
    interaction_counts = count_neighbours(
        symmetrize_edges(formulary.interactions)
    ).toDF("drug_id", "partners")
    scored = lookup(formulary.treatments, interaction_counts, "drug_id", "left").fillna(
        0, "partners"
    )
    best = scored.groupBy("disease_id").agg(
        F.min(F.struct("partners", "drug_id")).alias("best")
    )
    return (
        lookup(scored, best, "disease_id")
        .filter(F.col("partners") > F.col("best.partners"))
        .select(
            *scored.columns,
            F.col("best.drug_id").alias("substitute_id"),
            F.col("best.partners").alias("substitute_partners"),
        )
    )
