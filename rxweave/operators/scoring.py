"""Score drugs against a list of focus diseases.

In message-passing terms, a focus disease sends 1 along each of its edges, a drug sends 2, and a
drug's score is the sum it receives. Messages do not depend on scores, so a single superstep (one
join and one aggregation) is enough. Points depend on the endpoint types, not on the edge kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.functions.codes import has_codes
from rxweave.functions.vertices import validate_type_ordinal
from rxweave.graph import Graph, Seeds
from rxweave.model import DISEASE, DRUG
from rxweave.operators.skew import lookup
from rxweave.workspace import materialize

# Points per incoming edge, and the score at which a drug is flagged.
FOCUS_POINTS = 1
INTERACTION_POINTS = 2
FLAG_SCORE = 3


def score(treatment_edges_col: str = "focus_edges") -> Column:
    """Compute the score from a treatment edge count and the ``interaction_edges`` column."""
    return FOCUS_POINTS * F.col(treatment_edges_col) + INTERACTION_POINTS * F.col(
        "interaction_edges"
    )


def get_scoring_sources(graph: Graph, focus: Seeds) -> DataFrame:
    """Return ``(src, from_drug)`` for vertices that add points: focus diseases and all drugs."""
    sources = graph.of_type(DRUG).unionByName(graph.among(focus, DISEASE))
    return sources.select("id", F.col("type") == DRUG).toDF("src", "from_drug")


def count_scoring_edges(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, focus_edges, interaction_edges)`` per destination; ``edges`` may be a stream."""
    return (
        lookup(edges, sources, "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.count_if(~F.col("from_drug")).alias("focus_edges"),
            F.count_if("from_drug").alias("interaction_edges"),
        )
    )


def with_score(edge_counts: DataFrame, flag_score: int = FLAG_SCORE) -> DataFrame:
    """Add ``score`` and ``flagged`` columns derived from the two edge counts."""
    return edge_counts.withColumns({"score": score(), "flagged": score() == flag_score})


def score_drugs(graph: Graph, focus: Seeds, flag_score: int = FLAG_SCORE) -> DataFrame:
    """Return ``(id, code, focus_edges, interaction_edges, score, flagged)`` for every drug.

    A score of 3 means one focus treatment and one interaction, or three focus treatments and no
    interactions; the two edge counts distinguish these cases.
    """
    edge_counts = count_scoring_edges(graph.edges, get_scoring_sources(graph, focus))
    drugs = graph.of_type(DRUG).select("id", "code").join(edge_counts, "id", "left")
    return with_score(drugs.fillna(0, ["focus_edges", "interaction_edges"]), flag_score)


def get_flagged_drugs(
    graph: Graph, focus: Seeds, flag_score: int = FLAG_SCORE
) -> DataFrame:
    """Return the drugs whose score is exactly ``flag_score``."""
    return score_drugs(graph, focus, flag_score).filter("flagged").drop("flagged")


def explain_flags(
    graph: Graph, focus: Seeds, flag_score: int = FLAG_SCORE
) -> DataFrame:
    """Return ``(dst, src, src_type, src_code, points)``: each flagged drug's points by source."""
    flagged = get_flagged_drugs(graph, focus, flag_score).select(
        F.col("id").alias("dst")
    )
    edges = lookup(graph.edges, flagged, "dst", "left_semi")
    points = F.when(F.col("from_drug"), INTERACTION_POINTS).otherwise(FOCUS_POINTS)
    totals = (
        lookup(edges, get_scoring_sources(graph, focus), "src")
        .groupBy("dst", "src")
        .agg(F.sum(points).alias("points"))
    )
    sources = graph.vertices.select("id", "type", "code").toDF(
        "src", "src_type", "src_code"
    )
    return lookup(totals, sources, "src").select("dst", *sources.columns, "points")


def compute_exposure_levels(graph: Graph, seeds: Seeds | None = None) -> DataFrame:
    """Return ``(id, type, exposure)`` for every vertex; seeds default to all treated diseases.

    Exposure is 1 for a seed disease or a drug that treats one, and 2 if that drug also has an
    incoming interaction edge. It is 0 for all other vertices.
    """
    seeds = materialize(graph.sources(DISEASE, DRUG)) if seeds is None else seeds
    edge_counts = count_scoring_edges(graph.edges, get_scoring_sources(graph, seeds))
    exposure = (
        F.when(F.col("type") == DISEASE, F.col("in_focus"))
        .when((F.col("focus_edges") > 0) & (F.col("interaction_edges") > 0), 2)
        .when(F.col("focus_edges") > 0, 1)
        .otherwise(0)
    )
    vertices = graph.mark_seeds(seeds, "in_focus").vertices.join(
        edge_counts, "id", "left"
    )
    return vertices.select(
        "id", validate_type_ordinal("type").alias("type"), exposure.alias("exposure")
    )


def diff_flags(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return the drug codes flagged in exactly one of two :func:`score_drugs` results.

    Drugs that share a code are deduplicated by keeping the one with the lowest id.
    """
    old, new = (
        scores.filter(has_codes("code"))
        .groupBy(F.col("code").alias("drug"))
        .agg(
            *[
                F.min_by(name, "id").alias(f"{prefix}_{name}")
                for name in ("score", "flagged")
            ]
        )
        for prefix, scores in (("old", old_scores), ("new", new_scores))
    )
    outcome = F.when(F.col("new_flagged"), "raised").otherwise("cleared")
    return (
        old.join(new, "drug", "full")
        .fillna(False)
        .filter(F.col("old_flagged") != F.col("new_flagged"))
        .select("drug", "old_score", "new_score", outcome.alias("outcome"))
    )
