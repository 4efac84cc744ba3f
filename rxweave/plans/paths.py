"""Path and distance queries starting from the focus and panel diseases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.graph import Graph
from rxweave.model import DISEASE, DRUG, INTERACTS, TREATS
from rxweave.operators import traversal
from rxweave.operators.paths import Direction, Hop, count_drug_paths, expand_paths
from rxweave.operators.property_graph import build_drug_label_graph, label_by_type
from rxweave.sources.tables import Tables


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's two-hop drug paths from the focus nodes, to show why a drug matched."""
    tables = Tables(spark, data_dir)
    paths = expand_paths(_load_store_graph(tables), tables.focus())
    node_cols = [F.col("nodes")[position] for position in range(3)]
    return paths.select(*node_cols).toDF("start_id", "mid_id", "end_id")


def path_counts_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one- to three-hop drug paths per focus node, to estimate a deeper search's size."""
    tables = Tables(spark, data_dir)
    counts = count_drug_paths(_load_store_graph(tables), tables.focus())
    return counts.withColumnRenamed("id", "start_id")


def directed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed paths from each focus disease.

    Each path is a treatment edge, optionally followed by an outgoing interaction edge.
    """
    tables = Tables(spark, data_dir)
    graph = tables.saved_graph()
    hops = [Hop(Direction.OUT, kinds=(TREATS,)), Hop(Direction.OUT, kinds=(INTERACTS,))]
    return expand_paths(
        graph, graph.among(tables.focus(), DISEASE), hops, min_hops=1
    ).select(
        F.element_at("nodes", 1).alias("start_id"),
        "hops",
        F.element_at("nodes", 2).alias("first_id"),
        F.element_at("nodes", -1).alias("last_id"),
    )


def hops_from_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's distance from the nearest focus disease, traversing only drugs."""
    tables = Tables(spark, data_dir)
    graph = tables.saved_graph()
    origins = graph.among(tables.focus(), DISEASE)
    drugs = graph.of_type(DRUG)
    reachable = traversal.find_nearest_origins(
        graph.induced(origins.union(drugs)).edges, origins
    )
    distances = drugs.join(reachable, "id", "left").select("id", "hops", "origin")
    return distances.toDF("drug_id", "hops", "nearest_id")


def panel_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the distance and a shortest path from each panel disease to every reachable vertex."""
    tables = Tables(spark, data_dir)
    paths = traversal.find_shortest_paths(tables.saved_edges(), tables.panel())
    paths = paths.select("origin", "id", "hops", "previous")
    return paths.toDF("panel_id", "vertex_id", "hops", "previous_id")


def panel_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's betweenness centrality, using the panel diseases as sources."""
    tables = Tables(spark, data_dir)
    centrality = traversal.betweenness(tables.saved_edges(), tables.panel())
    return centrality.withColumnRenamed("id", "vertex_id")


def _load_store_graph(tables: Tables) -> Graph:
    nodes, relationships = tables.store()
    return build_drug_label_graph(label_by_type(nodes), relationships)
