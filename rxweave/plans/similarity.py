"""Queries for diseases with similar treatments and drugs with similar interaction partners."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from rxweave.learning.recommendation import rank_candidates_by_path_count
from rxweave.operators.build import get_treatment_pairs
from rxweave.operators.edges import build_neighbour_arcs
from rxweave.operators.similarity import (
    SimilarityThreshold,
    find_nearest_sets,
    similar_pairs,
)
from rxweave.sources.tables import Tables

HIGH_SIMILARITY_THRESHOLD = SimilarityThreshold(shared=5, jaccard=Fraction("0.5"))
MODERATE_SIMILARITY_THRESHOLD = SimilarityThreshold(shared=5, jaccard=Fraction("0.3"))


def similar_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disease's five nearest neighbours by Jaccard similarity of their drug sets."""
    pairs = get_treatment_pairs(Tables(spark, data_dir).read("treatments"))
    nearest = find_nearest_sets(pairs.toDF("id", "item"), k=5)
    nearest = nearest.select("id", "rank_no", "other_id", "shared", "jaccard")
    return nearest.withColumnsRenamed({"id": "disease", "other_id": "other_disease"})


def similar_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all drug pairs with highly similar partner sets, such as two forms of one substance."""
    pairs = similar_pairs(
        _load_partner_sets(spark, data_dir), HIGH_SIMILARITY_THRESHOLD
    )
    return pairs.toDF("drug_a", "drug_b", "shared", "jaccard")


def approx_similar_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all drug pairs with moderately similar partner sets, regardless of partner frequency."""
    pairs = similar_pairs(
        _load_partner_sets(spark, data_dir), MODERATE_SIMILARITY_THRESHOLD
    )
    return pairs.toDF("drug_a", "drug_b", "shared", "jaccard")


def repurposing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten new drugs per disease, based on diseases that share drugs with it."""
    return rank_candidates_by_path_count(
        get_treatment_pairs(Tables(spark, data_dir).read("treatments")), k=10
    )


def _load_partner_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_neighbour_arcs(Tables(spark, data_dir).reported_interactions()).toDF(
        "id", "item"
    )
