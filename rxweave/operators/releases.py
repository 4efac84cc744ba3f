"""Diffing and merging of graph snapshots, matched by code because ids change between builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxweave.functions.codes import has_codes
from rxweave.functions.times import month_start
from rxweave.functions.vertices import kind_matches_endpoints
from rxweave.graph import Graph
from rxweave.model import DRUG
from rxweave.operators.build import (
    build_edges_by_code,
    resolve_edges,
    extract_vertex_mentions,
)
from rxweave.operators.edges import get_endpoints
from rxweave.operators.ranking import with_dense_index
from rxweave.operators.skew import join_endpoint_attributes
from rxweave.workspace import materialize

# Highest starting value for sequential ids that carries no risk of overflow.
_MAX_SAFE_START_ID = 2**62


def diff_edges(
    snapshot: Graph, treatments: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return the edges ``added`` or ``withdrawn`` since ``snapshot``.

    The output schema is ``(kind, src_code, dst_code, outcome)``. Snapshot edges are compared only
    if both endpoints have a code and their types match the edge kind.
    """
    new_edges = build_edges_by_code(treatments, interactions)
    old_edges = snapshot.triplets().filter(
        kind_matches_endpoints() & has_codes("src_code", "dst_code")
    )
    return (
        new_edges.withColumn("is_new", F.lit(True))
        .union(old_edges.select(*new_edges.columns, F.lit(False)))
        .groupBy(*new_edges.columns)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
        .filter(F.col("in_new") != F.col("in_old"))
        .withColumn("outcome", F.when(F.col("in_new"), "added").otherwise("withdrawn"))
        .drop("in_new", "in_old")
    )


def merge_edge_lists(
    snapshot: Graph, treatments: DataFrame, interactions: DataFrame
) -> tuple[Graph, DataFrame]:
    """Insert missing vertices and edges into ``snapshot``, preserving all existing rows and ids.

    Returns the merged graph, and ``(type, code, matched_id, id, added_edges)`` for each vertex in
    the edge lists.
    """
    vertices = match_or_assign_ids(
        extract_vertex_mentions(treatments).distinct(), snapshot
    )
    input_edges = resolve_edges(treatments, interactions, vertices).distinct()
    new_edges = materialize(
        input_edges.join(snapshot.edges.distinct(), input_edges.columns, "left_anti")
    )
    new_vertices = vertices.filter(F.isnull("matched_id")).select("id", "type", "code")
    merged = Graph(
        snapshot.vertices.unionByName(new_vertices),
        snapshot.edges.unionByName(new_edges),
    )
    new_edge_counts = new_edges.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("added_edges")
    )
    report = vertices.join(new_edge_counts, "id", "left").fillna(0, "added_edges")
    return merged, report.select(*vertices.columns, "added_edges")


def match_or_assign_ids(natural_keys: DataFrame, existing: Graph) -> DataFrame:
    """Map distinct ``(type, code)`` keys to ids, returning ``(type, code, matched_id, id)``.

    Each key gets its lowest matching id in ``existing``, or else an id unused in that graph.
    """
    min_ids = existing.vertices.groupBy("type", "code").agg(
        F.min("id").alias("matched_id")
    )
    joined = materialize(natural_keys.join(min_ids, ["type", "code"], "left"))
    used_ids = existing.vertices.select("id").union(get_endpoints(existing.edges))
    assigned = assign_unused_ids(
        joined.filter(F.isnull("matched_id")), ["type", "code"], used_ids
    )
    matched = joined.filter(F.isnotnull("matched_id")).withColumn(
        "id", F.col("matched_id")
    )
    return matched.unionByName(assigned)


def assign_unused_ids(
    df: DataFrame, key_cols: list[str], used_ids: DataFrame
) -> DataFrame:
    """Assign each row a unique ``id`` not in ``used_ids``. ``key_cols`` must form a unique key.

    Ids continue after the maximum used id. If that risks a 64-bit overflow, they fill the lowest
    gaps instead.
    """
    max_id, used_count = used_ids.agg(F.max("id"), F.count("*")).first()
    start_id = 0 if max_id is None else max_id + 1
    numbered = with_dense_index(df, key_cols, "_number")
    if start_id <= _MAX_SAFE_START_ID:
        return numbered.withColumn("id", F.col("_number") + start_id).drop("_number")
    candidate_ids = df.sparkSession.range(used_count + numbered.count())
    free_ids = candidate_ids.join(used_ids.distinct(), "id", "left_anti")
    return numbered.join(with_dense_index(free_ids, ["id"], "_number"), "_number").drop(
        "_number"
    )


def compute_monthly_growth(treatments: DataFrame, interactions: DataFrame) -> DataFrame:
    """Count new vertices and distinct edges per month as ``(month_start, element, added, total)``.

    An interaction is counted in the first month by which it and both of its drugs have been seen.
    """
    first_seen = F.min("received_at").alias("since")
    vertices = (
        extract_vertex_mentions(treatments, "received_at")
        .groupBy("type", "code")
        .agg(first_seen)
    )
    drugs = vertices.filter(F.col("type") == DRUG).select(
        F.col("code").alias("id"), "since"
    )
    treatment_edges = (
        treatments.filter(has_codes("disease", "drug"))
        .groupBy("disease", "drug")
        .agg(first_seen)
    )
    interaction_edges = (
        interactions.groupBy("drug1", "drug2")
        .agg(first_seen)
        .toDF("src", "dst", "since")
    )
    vertex_element = F.when(F.col("type") == DRUG, "drugs").otherwise("diseases")
    effective_at = F.greatest("since", "src_since", "dst_since")
    monthly_counts = (
        vertices.select(vertex_element.alias("element"), "since")
        .union(treatment_edges.select(F.lit("treatments"), "since"))
        .union(
            join_endpoint_attributes(interaction_edges, drugs).select(
                F.lit("interactions"), effective_at
            )
        )
        .groupBy(month_start("since").alias("month_start"), "element")
        .agg(F.count("*").alias("added"))
    )
    window = Window.partitionBy("element").orderBy("month_start")
    return monthly_counts.withColumn("total", F.sum("added").over(window))
