"""Streaming jobs that incrementally update graph analyses as edges arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.graph import Graph, Seeds
from rxweave.model import DRUG, TYPE_NAMES
from rxweave.operators.cases import find_cross_disease_conflicts
from rxweave.operators.components import merge_components
from rxweave.operators.edges import get_endpoints
from rxweave.operators.feed import extract_feed_edges
from rxweave.operators.formulary import Formulary
from rxweave.operators.scoring import (
    count_scoring_edges,
    get_scoring_sources,
    with_score,
)
from rxweave.operators.skew import lookup, with_group_size
from rxweave.session import with_broadcast_limit
from rxweave.streaming.job import StreamJob
from rxweave.workspace import materialize, materialize_for_session

# Each alert batch runs dozens of joins, and every broadcast table is first collected to the driver.
_MAX_ALERT_BROADCAST_BYTES = 256 * 1024


class IncrementalScores(StreamJob):
    """Incrementally updates drug scores and flags from a stream of ``(src, dst)`` edges.

    The vertex join runs per micro-batch rather than on the stream, where a high-degree vertex's
    edges could not be split across tasks to mitigate skew.
    """

    def __init__(
        self, spark: SparkSession, folder: str, graph: Graph, focus: Seeds
    ) -> None:
        super().__init__(spark, folder)
        self._sources = materialize(get_scoring_sources(graph, focus))
        self._drugs = graph.of_type(DRUG)
        self.scores = self.table(
            "scores",
            "vertex_id bigint, focus_edges bigint, interaction_edges bigint, "
            "score bigint, flagged boolean",
            key=["vertex_id"],
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        increments = count_scoring_edges(batch, self._sources).join(
            self._drugs, "id", "left_semi"
        )
        increments = increments.toDF(
            "vertex_id", "new_focus_edges", "new_interaction_edges"
        )
        totals = {
            column: F.zeroifnull(column) + F.col(f"new_{column}")
            for column in ("focus_edges", "interaction_edges")
        }
        existing_scores = self.scores.matching(
            batch.select(F.col("dst").alias("vertex_id"))
        )
        updated_counts = increments.join(
            existing_scores, "vertex_id", "left"
        ).withColumns(totals)
        self.scores.add(with_score(updated_counts), tag)

    def result(self) -> DataFrame:
        return self.scores.read()


class IncrementalComponents(StreamJob):
    """Updates connected components from a triplet feed, writing only changed labels."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.labels = self.table(
            "components", "node_id bigint, component_id bigint", ["node_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_feed_edges(stream)

    def apply(self, batch: DataFrame, tag: str) -> None:
        nodes = get_endpoints(batch).distinct()
        existing_labels = self.labels.matching(nodes.toDF("node_id")).toDF(
            "id", "component"
        )
        merged_labels = merge_components(existing_labels, batch)
        new_nodes = merged_labels.join(
            nodes.join(existing_labels, "id", "left_anti"), "id"
        )
        # A superseded label is never reused, so only current row versions can match.
        label_mapping = merged_labels.filter(F.col("id") != F.col("component")).toDF(
            "component_id", "component"
        )
        members = self.labels.matching(label_mapping.select("component_id"))
        relabeled_nodes = lookup(members, label_mapping, "component_id").select(
            "node_id", "component"
        )
        self.labels.add(
            new_nodes.union(relabeled_nodes).toDF("node_id", "component_id"), tag
        )

    def result(self) -> DataFrame:
        return with_group_size(self.labels.read(), "component_id", "component_size")


class CaseAlerts(StreamJob):
    """Emits alerts for cases affected by triplet feed interactions that are not in the formulary."""

    def __init__(
        self, spark: SparkSession, folder: str, cases: DataFrame, formulary: Formulary
    ) -> None:
        super().__init__(spark, folder)
        self.batch_session = with_broadcast_limit(spark, _MAX_ALERT_BROADCAST_BYTES)
        self._interactions = materialize_for_session(
            self.batch_session, formulary.interactions
        )
        self._treatments = materialize_for_session(
            self.batch_session, formulary.treatments
        )
        self._cases = materialize_for_session(self.batch_session, cases)
        self.alerts = self.table(
            "alerts",
            "case_id bigint, drug_a bigint, drug_b bigint, first_sent_at timestamp_ntz",
            key=["case_id", "drug_a", "drug_b"],
            merge={"first_sent_at": F.min},
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        drug_type = TYPE_NAMES[DRUG]
        return (
            stream.filter(
                (F.col("src_type") == drug_type) & (F.col("dest_type") == drug_type)
            )
            .filter(F.col("src_id") != F.col("dest_id"))
            .select(
                F.least("src_id", "dest_id"), F.greatest("src_id", "dest_id"), "sent_at"
            )
            .toDF("src", "dst", "sent_at")
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        pairs = batch.groupBy("src", "dst").agg(F.min("sent_at").alias("first_sent_at"))
        existing_pairs = self._interactions.join(pairs, ["src", "dst"], "left_semi")
        new_pairs = materialize(pairs.join(existing_pairs, ["src", "dst"], "left_anti"))
        drugs = get_endpoints(new_pairs).distinct().toDF("drug_id")
        treatments = materialize(
            lookup(self._treatments, drugs, "drug_id", "left_semi")
        )
        diseases = treatments.select("disease_id").distinct()
        cases = lookup(self._cases, diseases, "disease_id", "left_semi")
        batch_formulary = Formulary(treatments, new_pairs.select("src", "dst"))
        conflicts = lookup(
            find_cross_disease_conflicts(cases, batch_formulary),
            new_pairs,
            ["src", "dst"],
        )
        self.alerts.add(
            conflicts.withColumnsRenamed({"src": "drug_a", "dst": "drug_b"}), tag
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
