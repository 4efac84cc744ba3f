"""Queries that score drugs against the focus diseases, directly or by message passing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.graph import Graph
from rxweave.model import DISEASE, DRUG
from rxweave.operators import scoring
from rxweave.operators.build import build_graph_by_code, with_code_ids
from rxweave.operators.edges import deduplicate_directed_edges
from rxweave.operators.messaging import (
    MessageRules,
    ActiveDirection,
    propagate_messages,
)
from rxweave.operators.paths import count_positions
from rxweave.operators.skew import lookup
from rxweave.sources.tables import Tables


def interaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each drug: one point per focus treatment and two per incoming interaction."""
    tables = Tables(spark, data_dir)
    scores = scoring.score_drugs(tables.saved_graph(), tables.focus())
    return scores.withColumnRenamed("id", "vertex_id")


def raw_lists_to_flagged_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drugs flagged for the focus diseases based on the current raw lists."""
    flagged = scoring.get_flagged_drugs(
        *_build_raw_graph_and_focus(Tables(spark, data_dir))
    )
    return flagged.drop("id").withColumnRenamed("code", "drug")


def flag_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus diseases and interacting drugs contributing to each flagged drug's score."""
    tables = Tables(spark, data_dir)
    evidence = scoring.explain_flags(tables.saved_graph(), tables.focus())
    return evidence.toDF("drug_id", "source_id", "source_type", "source_code", "points")


def flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drugs whose flag differs between the release and the current raw lists."""
    tables = Tables(spark, data_dir)
    old_scores = scoring.score_drugs(tables.saved_graph(), tables.focus())
    new_scores = scoring.score_drugs(*_build_raw_graph_and_focus(tables))
    return scoring.diff_flags(old_scores, new_scores)


def seed_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's initial message-passing state: 1 if in the focus list, else 0."""
    tables = Tables(spark, data_dir)
    vertices = tables.saved_graph().mark_seeds(tables.focus()).vertices
    return vertices.select("id", "type", "value").toDF(
        "vertex_id", "vertex_type", "mark"
    )


def treated_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diseases with an edge to a drug, which form the largest meaningful focus list."""
    graph = Tables(spark, data_dir).saved_graph()
    return graph.among(graph.sources(DISEASE, DRUG)).select(
        F.col("id").alias("vertex_id"), "code"
    )


def exposure_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each drug as unused, in use, or in use with an incoming interaction."""
    levels = scoring.compute_exposure_levels(Tables(spark, data_dir).saved_graph())
    return levels.toDF("vertex_id", "vertex_type", "exposure")


def propagate_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the focus diseases' load along treatments and interactions for four supersteps."""
    tables = Tables(spark, data_dir)
    graph = tables.saved_graph()
    seeded_graph = graph.mark_seeds(graph.among(tables.focus(), DISEASE), "amount")
    # A drug's amount is the sum over its sources, so its delta is the sum of their latest deltas.
    delta = F.col("source.rise")
    rules = MessageRules(
        send=F.when(delta > 0, delta * F.col("copies")),
        merge=F.sum,
        update={"amount": F.col("amount") + F.col("message"), "rise": F.col("message")},
        senders=ActiveDirection.SOURCE_CHANGED,
        reads_target=False,
    )
    edges = graph.edges.groupBy("src", "dst").agg(F.count("*").alias("copies"))
    drug_edges = lookup(
        edges, graph.of_type(DRUG).select("id").toDF("dst"), "dst", "left_semi"
    )
    vertices = seeded_graph.vertices.select(
        "id", "amount", F.col("amount").alias("rise")
    )
    loads = propagate_messages(
        Graph(vertices, drug_edges), rules, max_steps=4, must_converge=False
    )
    return loads.select(F.col("id").alias("vertex_id"), "amount")


def propagate_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's maximum focus exposure via interactions and the hops from its source."""
    tables = Tables(spark, data_dir)
    graph = tables.saved_graph()
    # Negate the distance so that max picks the highest exposure and breaks ties by fewest hops.
    initial_state = F.struct(
        F.col("focus_edges").alias("peak"), F.lit(0).alias("nearness")
    )
    scores = scoring.score_drugs(graph, tables.focus())
    drugs = scores.select("id", "focus_edges", initial_state.alias("best"))
    rules = MessageRules(
        send=F.col("source.best").withField(
            "nearness", F.col("source.best.nearness") - 1
        ),
        merge=F.max,
        update={"best": F.greatest("best", "message")},
        senders=ActiveDirection.SOURCE_CHANGED,
        reads_target=False,
    )
    edges = deduplicate_directed_edges(graph.induced(graph.of_type(DRUG)).edges)
    exposures = propagate_messages(Graph(drugs, edges), rules)
    hops = -F.col("best.nearness")
    return exposures.select("id", "focus_edges", "best.peak", hops).toDF(
        "vertex_id", "focus_edges", "peak", "hops"
    )


def score_path_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drugs flagged by scoring, found by two-hop path search, or both."""
    tables = Tables(spark, data_dir)
    graph = tables.saved_graph()
    position_counts = count_positions(graph, graph.among(tables.focus(), DISEASE))
    return (
        scoring.score_drugs(graph, tables.focus())
        .join(position_counts, "id", "left")
        .select("id", "score", "flagged", F.isnotnull("positions"))
        .toDF("vertex_id", "score", "by_score", "by_path")
        .filter(F.col("by_score") | F.col("by_path"))
    )


def _build_raw_graph_and_focus(tables: Tables) -> tuple[Graph, DataFrame]:
    """Build a graph from the raw lists and map the focus diseases to its IDs by saved code."""
    focus = with_code_ids(tables.saved_graph().among(tables.focus(), DISEASE))
    return build_graph_by_code(*tables.raw_lists()), focus
