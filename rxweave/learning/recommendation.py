"""Drug recommendations for a disease, based on diseases with similar treatments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.operators.skew import with_group_size
from rxweave.operators.walks import find_top_walk_destinations, build_unit_weight_steps
from rxweave.workspace import materialize

# Fixed-point scale for step weights, so their sums do not depend on row order.
_WEIGHT_UNITS = 10_000


def rank_candidates_by_path_count(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` candidate drugs per disease as ``(disease, rank_no, drug, paths)``.

    Expects distinct ``(disease, drug)`` pairs. A path goes from a disease to one of its drugs, then
    to another disease treated by that drug, and ends at a drug not yet linked to the first disease.
    """
    pairs = materialize(pairs)
    treated_by = build_unit_weight_steps(pairs, "disease", "drug")
    steps = (treated_by, build_unit_weight_steps(pairs, "drug", "disease"), treated_by)
    ranked = find_top_walk_destinations(steps, treated_by, k).select(
        "src", "rank_no", "dst", "weight"
    )
    return ranked.toDF("disease", "rank_no", "drug", "paths")


def recommend(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the top ``k`` drugs per disease using neighbourhood collaborative filtering.

    Returns ``(disease, rank_no, drug, score)``. Uses the same paths as
    :func:`rank_candidates_by_path_count`, but divides each path's weight by the square roots of the
    degrees of its intermediate drug and disease, since high-degree vertices are less informative.
    """
    pairs = materialize(pairs)
    treated_by = build_unit_weight_steps(pairs, "disease", "drug")
    final_step = materialize(_build_normalized_edges(pairs, "disease", "drug"))
    steps = (treated_by, _build_normalized_edges(pairs, "drug", "disease"), final_step)
    score = F.col("weight") / _WEIGHT_UNITS**2
    ranked = find_top_walk_destinations(steps, treated_by, k).select(
        "src", "rank_no", "dst", score
    )
    return ranked.toDF("disease", "rank_no", "drug", "score")


def _build_normalized_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    weight = F.ceil(_WEIGHT_UNITS / F.sqrt("degree"))
    with_degree = with_group_size(pairs, src_col, "degree")
    return with_degree.select(src_col, dst_col, weight).toDF("src", "dst", "weight")
