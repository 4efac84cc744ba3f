"""Candidate drugs for each case, and their conflicts with the drugs for its main disease.

Joining cases to drugs would cause a row explosion for a common disease with many drugs. The drugs
for a case's *main* disease (the one with the most drugs) are therefore not expanded per case.
Their conflicts are computed once per (main disease, other drug) pair and shared across cases.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.concurrency import run_concurrently
from rxweave.functions.hashing import set_signature
from rxweave.operators.edges import symmetrize_edges
from rxweave.operators.formulary import Formulary
from rxweave.operators.ranking import rank_within
from rxweave.operators.skew import repeat_rows, skew_join, get_hub_threshold, lookup
from rxweave.workspace import materialize, materialize_concurrently

_OPTION_KEY = ["case_id", "disease_id", "drug_id"]


def get_distinct_diseases(cases: DataFrame) -> DataFrame:
    """Return the distinct ``(case_id, disease_id)`` pairs, dropping rows with nulls."""
    return cases.select("case_id", "disease_id").dropna().distinct()


def find_group_conflicts(
    probes: DataFrame, members: DataFrame, formulary: Formulary
) -> DataFrame:
    """Join each ``(group, drug_id)`` probe to the conflicting drugs (``rival_id``) in its group.

    ``members`` must have distinct ``(group, drug_id)`` rows and should be cheap to read. Each probe
    is joined to the smaller of the drug's neighbours and the group's members, then semi-joined to
    the other.
    """
    group_col = members.columns[0]
    arcs = symmetrize_edges(formulary.interactions).toDF("drug_id", "rival_id")
    members = members.toDF(group_col, "rival_id")
    with_counts = lookup(probes, _sizes(arcs, "drug_id", "partners"), "drug_id")
    with_counts = materialize(
        lookup(with_counts, _sizes(members, group_col, "members"), group_col)
    )

    def expand_and_filter(
        condition: Column, smaller: DataFrame, larger: DataFrame
    ) -> DataFrame:
        expanded = skew_join(
            with_counts.filter(condition).select(*probes.columns),
            smaller,
            smaller.columns[0],
        )
        return lookup(expanded, larger, larger.columns, "left_semi")

    use_neighbours = F.col("partners") <= F.col("members")
    results = run_concurrently(
        probes.sparkSession,
        lambda: expand_and_filter(use_neighbours, arcs, members),
        lambda: expand_and_filter(~use_neighbours, members, arcs),
    )
    return DataFrame.unionByName(*results)


@dataclass(frozen=True)
class CaseOptions:
    """Treatable cases, each split into its main disease and its other diseases.

    Attributes:
        formulary: The formulary, with its interactions materialized.
        mains: ``(case_id, main_id)``.
        others: ``(case_id, disease_id, drug_id, main_id, pairing)`` for the other diseases;
            ``pairing`` is the composite key of main disease and drug.
    """

    formulary: Formulary
    mains: DataFrame
    others: DataFrame

    @classmethod
    def of(cls, cases: DataFrame, formulary: Formulary) -> CaseOptions:
        """Build the options from ``(case_id, disease_id)`` rows."""
        diseases = lookup(
            get_distinct_diseases(cases), formulary.drug_counts(), "disease_id"
        )
        main_id = F.max_by("disease_id", F.struct("drugs", "disease_id")).alias(
            "main_id"
        )
        main_diseases = diseases.groupBy("case_id").agg(main_id)
        tables = lookup(diseases, main_diseases, "case_id"), formulary.interactions
        diseases, interactions = materialize_concurrently(*tables)
        is_main = F.col("disease_id") == F.col("main_id")
        expanded = skew_join(
            diseases.filter(~is_main), formulary.treatments, "disease_id"
        )
        other_options = materialize(expanded.select(*_OPTION_KEY, "main_id"))
        return cls(
            replace(formulary, interactions=interactions),
            diseases.filter(is_main).select("case_id", "main_id"),
            other_options.select("*", _pair_key()),
        )

    @cached_property
    def clashes(self) -> DataFrame:
        """``(pairing, rival_id)`` for each main-disease drug that interacts with the paired drug."""
        probes = self.others.select("main_id", "drug_id").distinct()
        treatments = self.formulary.treatments.toDF(*probes.columns)
        conflicts = find_group_conflicts(probes, treatments, self.formulary)
        return materialize(conflicts.select(_pair_key(), "rival_id"))

    def main_safety(self, ranked: DataFrame) -> DataFrame:
        """Return ``(case_id, main_id, unsafe, first_safe_id, rank)`` for each case's main disease.

        A drug is unsafe if it interacts with a drug for another disease in the case. ``ranked`` is
        the output of :meth:`ranked_drugs`, and ``rank`` is the rank of the first safe drug. If at
        most n drugs can be unsafe, only the first n + 1 are scanned to find it.
        """
        cases, profile_unsafe, case_unsafe = self._unsafe_drugs()
        cases = lookup(
            cases, _sizes(profile_unsafe, "profile", "shared"), "profile", "left"
        )
        cases = cases.join(_sizes(case_unsafe, "case_id", "own"), "case_id", "left")
        cases = materialize(cases.fillna(0, ["shared", "own"]))

        unsafe_count = (F.col("shared") + F.col("own")).alias("unsafe")
        depths = cases.groupBy("profile", "main_id").agg(
            F.max(unsafe_count).alias("depth")
        )
        candidates = lookup(
            _explode_with_index(depths, F.col("depth") + 1, "rank"),
            ranked,
            ["main_id", "rank"],
        )
        candidates = candidates.select(*profile_unsafe.columns, "rank").join(
            profile_unsafe, profile_unsafe.columns, "left_anti"
        )
        candidates = rank_within(candidates, "profile", ["rank"], "turn")
        first_safe = (
            lookup(
                _explode_with_index(cases, F.col("own") + 1, "turn"),
                candidates,
                ["profile", "turn"],
            )
            .join(case_unsafe, ["case_id", "rival_id"], "left_anti")
            .groupBy("case_id")
            .agg(F.min("rival_id").alias("first_safe_id"), F.min("rank").alias("rank"))
        )
        return cases.select("case_id", "main_id", unsafe_count).join(
            first_safe, "case_id", "left"
        )

    def ranked_drugs(self) -> DataFrame:
        """Return ``(main_id, rival_id, rank)``, ranking each disease's drugs by id from 1."""
        treatments = self.formulary.treatments.toDF("main_id", "rival_id")
        return rank_within(treatments, "main_id", ["rival_id"], "rank")

    def contenders(self) -> DataFrame:
        """Return ``(case_id, disease_id, drug_id)`` for all drugs a greedy regimen could select.

        A drug that treats only the main disease is pruned if a safe drug has a lower id, because
        the safe drug can never be excluded and always ranks higher.
        """
        ranked = self.ranked_drugs()
        safety = lookup(
            self.main_safety(ranked), _sizes(ranked, "main_id", "all"), "main_id"
        )
        depths = safety.select(
            "case_id", "main_id", F.coalesce("rank", "all").alias("depth")
        )
        top_ranked = lookup(
            _explode_with_index(depths, F.col("depth"), "rank"),
            ranked,
            ["main_id", "rank"],
        )
        other_options = self.others.withColumnRenamed("drug_id", "rival_id")
        multi_disease = lookup(
            other_options, ranked, ["main_id", "rival_id"], "left_semi"
        )
        main_options = [
            df.select("case_id", "main_id", "rival_id")
            for df in (top_ranked, multi_disease)
        ]
        return materialize(
            self.others.select(*_OPTION_KEY).union(
                DataFrame.union(*main_options).distinct()
            )
        )

    def _unsafe_drugs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return case profiles, unsafe drugs per profile, and additional unsafe drugs per case.

        A ``profile`` is a main disease plus a set of hub drugs (those with many conflicts). Their
        conflicts are shared by all cases with that profile.
        """
        drugs = self.others.select("case_id", "pairing").distinct()
        drugs = materialize(
            lookup(drugs, _sizes(self.clashes, "pairing", "rivals"), "pairing")
        )
        is_hub = F.col("rivals") > get_hub_threshold(drugs.sparkSession)
        hubs = (
            drugs.filter(is_hub)
            .groupBy("case_id")
            .agg(set_signature("pairing").alias("hubs"))
        )
        profile = F.concat_ws(":", "main_id", "hubs").alias("profile")
        cases = materialize(
            self.mains.join(hubs, "case_id", "left").select(*self.mains, profile)
        )

        drugs = lookup(drugs, cases, "case_id")
        profile_hubs = drugs.filter(is_hub).select("profile", "pairing").distinct()
        profile_unsafe = skew_join(profile_hubs, self.clashes, "pairing").select(
            "profile", "rival_id"
        )
        profile_unsafe = materialize(profile_unsafe.distinct())
        case_unsafe = skew_join(drugs.filter(~is_hub), self.clashes, "pairing")
        case_unsafe = lookup(
            case_unsafe, profile_unsafe, profile_unsafe.columns, "left_anti"
        ).select("case_id", "rival_id")
        return cases, profile_unsafe, materialize(case_unsafe.distinct())


def _pair_key() -> Column:
    return F.concat_ws(":", "main_id", "drug_id").alias("pairing")


def _sizes(df: DataFrame, group_col: str, count_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(F.count("*").alias(count_col))


def _explode_with_index(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    return repeat_rows(df, count, index_col).withColumn(index_col, F.col(index_col) + 1)
