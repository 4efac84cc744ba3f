"""Batch queries over cases, where a case is one patient's list of diseases.

Cases are ``(case_id, disease_id)`` rows. Conflict detection starts from the interaction edges, so
a case's drugs are never cross-joined and no case has to fit in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.concurrency import run_concurrently
from rxweave.errors import NotConvergedError
from rxweave.graph import Graph
from rxweave.model import DISEASE, DRUG
from rxweave.operators.case_options import (
    CaseOptions,
    get_distinct_diseases,
    find_group_conflicts,
)
from rxweave.operators.edges import symmetrize_edges
from rxweave.operators.formulary import Formulary
from rxweave.operators.iteration import MAX_STEPS
from rxweave.operators.overlap import expand_smaller_endpoint, find_shared_groups
from rxweave.operators.ranking import rank_within
from rxweave.operators.scoring import FLAG_SCORE, INTERACTION_POINTS, score
from rxweave.operators.skew import skew_join, lookup
from rxweave.workspace import IterationStateTable, materialize

_CASE_DRUG_KEY = ["case_id", "drug_id"]
_CASE_DISEASE_KEY = ["case_id", "disease_id"]


def flag_drugs_per_case(graph: Graph, cases: DataFrame) -> DataFrame:
    """Return the flagged drugs for each case, scored with that case's diseases as the focus.

    Interaction counts are independent of the case, so they are computed once. Drugs whose
    interactions alone reach ``FLAG_SCORE`` are filtered out before the join to cases.
    """
    drug_in_edges = graph.triplets().filter(F.col("dst_type") == DRUG)
    drug_in_edges = materialize(drug_in_edges.groupBy("src", "src_type", "dst").count())
    interactions = (
        drug_in_edges.filter(F.col("src_type") == DRUG)
        .groupBy("dst")
        .agg(F.sum("count").alias("interaction_edges"))
    )
    treatments = (
        lookup(
            drug_in_edges.filter(F.col("src_type") == DISEASE),
            interactions,
            "dst",
            "left",
        )
        .fillna(0, "interaction_edges")
        .filter(INTERACTION_POINTS * F.col("interaction_edges") < FLAG_SCORE)
        .withColumnsRenamed({"src": "disease_id", "dst": "drug_id"})
    )
    return (
        skew_join(get_distinct_diseases(cases), treatments, "disease_id")
        .groupBy(*_CASE_DRUG_KEY, "interaction_edges")
        .agg(F.sum("count").alias("case_edges"))
        .filter(score("case_edges") == FLAG_SCORE)
        .select(*_CASE_DRUG_KEY, "case_edges", "interaction_edges")
    )


def find_cross_disease_conflicts(cases: DataFrame, formulary: Formulary) -> DataFrame:
    """Find pairs of interacting drugs that treat different diseases in the same case.

    Returns ``(case_id, src, dst, disease_pairs)``, where ``disease_pairs`` counts the ways to
    choose the two diseases.
    """
    case_options = CaseOptions.of(cases, formulary)
    drugs = case_options.others.select(*_CASE_DRUG_KEY, "pairing")
    other_options = case_options.others.select("case_id", "disease_id", "drug_id")
    members = other_options.withColumnRenamed("drug_id", "id")
    main_conflicts, probes = run_concurrently(
        cases.sparkSession,
        lambda: skew_join(drugs, case_options.clashes, "pairing"),
        lambda: expand_smaller_endpoint(case_options.formulary.interactions, members),
    )
    main_conflicts = main_conflicts.select(
        "case_id",
        F.least("drug_id", "rival_id"),
        F.greatest("drug_id", "rival_id"),
        F.lit(1),
    )
    coverage = (
        other_options.groupBy(*_CASE_DRUG_KEY)
        .count()
        .toDF("case_id", "other", "other_diseases")
    )
    same_disease = other_options.withColumnRenamed("drug_id", "other").withColumn(
        "same_disease", F.lit(1)
    )
    probes = lookup(probes, coverage, ["case_id", "other"])
    pair_count = (F.col("other_diseases") - F.zeroifnull("same_disease")).alias("ways")
    return (
        lookup(probes, same_disease, [*_CASE_DISEASE_KEY, "other"], "left")
        .select("case_id", "src", "dst", pair_count)
        .union(main_conflicts)
        .groupBy("case_id", "src", "dst")
        .agg(F.sum("ways").alias("disease_pairs"))
        .filter(F.col("disease_pairs") > 0)
    )


def summarize_safe_options(cases: DataFrame, formulary: Formulary) -> DataFrame:
    """Return total and safe drug counts and the lowest safe drug id per case and disease.

    A drug is safe if it does not interact with any drug for another disease in the case.
    """
    case_options = CaseOptions.of(cases, formulary)
    options = case_options.others
    # The conflicting drugs all treat a single disease iff their min and max disease ids are equal.
    disease_bounds = options.groupBy("case_id", F.col("drug_id").alias("rival_id")).agg(
        F.min("disease_id").alias("lowest"), F.max("disease_id").alias("highest")
    )
    conflict_bounds = (
        lookup(
            _find_case_conflicts(options, case_options.formulary),
            disease_bounds,
            ["case_id", "rival_id"],
        )
        .groupBy(*_CASE_DRUG_KEY)
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    )
    same_disease_only = (F.col("lowest") == F.col("disease_id")) & (
        F.col("highest") == F.col("disease_id")
    )
    is_safe = F.isnull("main_rivals") & (F.isnull("lowest") | same_disease_only)
    main_conflicts = case_options.clashes.groupBy("pairing").agg(
        F.count("*").alias("main_rivals")
    )
    safety = (
        lookup(
            lookup(options, main_conflicts, "pairing", "left"),
            conflict_bounds,
            _CASE_DRUG_KEY,
            "left",
        )
        .groupBy(*_CASE_DISEASE_KEY)
        .agg(
            F.count_if(~is_safe).alias("unsafe"),
            F.min(F.when(is_safe, F.col("drug_id"))).alias("first_safe_id"),
        )
        .union(case_options.main_safety(case_options.ranked_drugs()).drop("rank"))
    )
    with_safety = get_distinct_diseases(cases).join(safety, _CASE_DISEASE_KEY, "left")
    with_counts = lookup(with_safety, formulary.drug_counts(), "disease_id", "left")
    safe_drugs = F.col("drugs") - F.col("unsafe")
    return with_counts.fillna(0, ["drugs", "unsafe"]).select(
        *_CASE_DISEASE_KEY, "drugs", safe_drugs.alias("safe_drugs"), "first_safe_id"
    )


def build_greedy_regimens(
    cases: DataFrame, formulary: Formulary, max_passes: int = MAX_STEPS
) -> DataFrame:
    """Return an interaction-free greedy set cover: ``(case_id, pick_no, drug_id, newly_covered)``.

    The sequential algorithm selects the eligible drug that treats the most uncovered diseases,
    breaking ties by lowest id. Gains never increase, so a drug that outranks every drug it shares a
    disease or an interaction with is guaranteed to be selected at its current gain. Each pass
    selects all such drugs in parallel, and sorting by gain restores the sequential order.
    Interactions are looked up only for drugs that rank first for all their diseases.
    """
    case_options = CaseOptions.of(cases, formulary)
    formulary = case_options.formulary
    options = case_options.contenders()
    # Bitwise NOT reverses the id order without overflow, so lower ids get higher priority on ties.
    priority = F.struct(
        F.count("*").alias("gain"), F.bitwise_not("drug_id").alias("low_id")
    )
    selections, remaining = [], IterationStateTable()
    for _ in range(max_passes):
        priorities = options.groupBy(*_CASE_DRUG_KEY).agg(priority.alias("merit"))
        candidates = materialize(_get_top_candidates(options, priorities))
        conflicts = find_group_conflicts(
            candidates.select(*_CASE_DRUG_KEY), priorities.drop("merit"), formulary
        )
        conflicts = materialize(conflicts)
        selected = materialize(
            _filter_undominated_candidates(candidates, conflicts, priorities)
        )
        selections.append(selected)
        covered = lookup(options, selected, _CASE_DRUG_KEY, "left_semi").select(
            *_CASE_DISEASE_KEY
        )
        excluded = lookup(conflicts, selected, _CASE_DRUG_KEY, "left_semi").select(
            "case_id", "rival_id"
        )
        options = lookup(options, covered, _CASE_DISEASE_KEY, "left_anti")
        options = lookup(
            options,
            excluded.distinct().toDF(*_CASE_DRUG_KEY),
            _CASE_DRUG_KEY,
            "left_anti",
        )
        options = remaining.advance(options)
        if options.isEmpty():
            order = [F.desc("newly_covered"), "drug_id"]
            ranked = rank_within(
                reduce(DataFrame.union, selections), "case_id", order, "pick_no"
            )
            pick_no = F.col("pick_no").cast("int")
            return ranked.select("case_id", pick_no, "drug_id", "newly_covered")
    raise NotConvergedError(f"Some cases were not finished after {max_passes} passes")


def _find_case_conflicts(options: DataFrame, formulary: Formulary) -> DataFrame:
    """Return each case's interactions as ``(drug_id, rival_id, case_id)``, in both directions."""
    members = options.select("case_id", F.col("drug_id").alias("id")).distinct()
    conflicts = find_shared_groups(
        formulary.interactions, materialize(members), "case_id"
    )
    return symmetrize_edges(conflicts).toDF("drug_id", "rival_id", "case_id")


def _get_top_candidates(options: DataFrame, priorities: DataFrame) -> DataFrame:
    """Return the drugs with the highest priority for every uncovered disease they treat."""
    return (
        lookup(options, priorities, _CASE_DRUG_KEY)
        .groupBy(*_CASE_DISEASE_KEY)
        .agg(F.max("merit").alias("merit"))
        .groupBy("case_id", "merit")
        .agg(F.count("*").alias("newly_covered"))
        .filter(F.col("newly_covered") == F.col("merit.gain"))
        .withColumn("drug_id", F.bitwise_not("merit.low_id"))
    )


def _filter_undominated_candidates(
    candidates: DataFrame, conflicts: DataFrame, priorities: DataFrame
) -> DataFrame:
    """Return ``(case_id, drug_id, newly_covered)`` for candidates no interacting drug outranks."""
    conflict_priorities = (
        lookup(
            conflicts,
            priorities.toDF("case_id", "rival_id", "merit"),
            ["case_id", "rival_id"],
        )
        .groupBy(*_CASE_DRUG_KEY)
        .agg(F.max("merit").alias("rival_merit"))
    )
    return (
        candidates.join(conflict_priorities, _CASE_DRUG_KEY, "left")
        .filter(F.isnull("rival_merit") | (F.col("rival_merit") < F.col("merit")))
        .select(*_CASE_DRUG_KEY, "newly_covered")
    )
