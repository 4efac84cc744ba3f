"""Queries for drug conflicts within a case, within a disease, or between two diseases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxweave.operators import cases
from rxweave.operators.formulary import (
    Formulary,
    rank_conflicting_diseases,
    count_conflicts_within_disease,
    find_substitutes,
)
from rxweave.sources.tables import Tables


def case_flagged_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's flagged drugs, using the case's diseases as the focus set."""
    tables = Tables(spark, data_dir)
    return cases.flag_drugs_per_case(tables.saved_graph(), tables.read("case_diseases"))


def case_drug_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interacting drug pairs that treat different diseases of the same case."""
    conflicts = cases.find_cross_disease_conflicts(
        _cases(spark, data_dir), _load_formulary(spark, data_dir)
    )
    return conflicts.toDF("case_id", "drug_a", "drug_b", "disease_pairs")


def case_safe_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per case and disease, the drugs that have no cross-disease conflict."""
    return cases.summarize_safe_options(
        _cases(spark, data_dir), _load_formulary(spark, data_dir)
    )


def case_greedy_regimen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select a small set of non-interacting drugs to cover each case's diseases."""
    return cases.build_greedy_regimens(
        _cases(spark, data_dir), _load_formulary(spark, data_dir)
    )


def same_disease_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each disease's drugs and the interactions among them."""
    return count_conflicts_within_disease(_load_formulary(spark, data_dir))


def disease_conflict_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per disease, the five diseases with which it has the most treatment conflicts."""
    return rank_conflicting_diseases(_load_formulary(spark, data_dir), k=5)


def drug_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per treatment, the disease's drug with the fewest interactions, if strictly fewer."""
    return find_substitutes(_load_formulary(spark, data_dir))


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("case_diseases")


def _load_formulary(spark: SparkSession, data_dir: str) -> Formulary:
    return Formulary.from_edges(Tables(spark, data_dir).saved_edges())
