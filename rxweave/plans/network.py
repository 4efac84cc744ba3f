"""Graph structure queries: components, centrality, dense subgraphs and communities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.operators import centrality, communities, components
from rxweave.operators.colouring import compute_greedy_colouring
from rxweave.operators.cores import compute_core_numbers
from rxweave.operators.feed import extract_feed_edges, from_feed
from rxweave.operators.property_graph import build_drug_label_graph
from rxweave.operators.skew import with_group_size
from rxweave.operators.strong_components import strongly_connected_components
from rxweave.operators.triangles import count_triangles
from rxweave.sources.tables import Tables


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges, vertices and connected components of the saved release graph."""
    return components.summarize_graph(Tables(spark, data_dir).saved_graph())


def feed_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and connectivity of the graph built from the feed's valid triplets."""
    return components.summarize_graph(
        from_feed(Tables(spark, data_dir).read("triplet_feed"))
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with the lowest id in its connected component."""
    labels = components.connected_components(Tables(spark, data_dir).saved_graph())
    return labels.toDF("vertex_id", "component_id")


def component_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the diseases, drugs and edges in each connected component."""
    profile = components.profile_components(Tables(spark, data_dir).saved_graph())
    return profile.withColumnRenamed("component", "component_id")


def component_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the components that applying the feed to the store would create, extend or merge."""
    tables = Tables(spark, data_dir)
    new_edges = extract_feed_edges(tables.read("triplet_feed"))
    merges = components.describe_merges(
        build_drug_label_graph(*tables.store()), new_edges
    )
    return merges.withColumnRenamed("component", "component_id")


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's edge and neighbour counts, and its hub rank within its vertex type."""
    degrees = centrality.compute_degree_stats(Tables(spark, data_dir).saved_graph())
    return degrees.withColumnsRenamed({"id": "vertex_id", "type": "vertex_type"})


def drug_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's triangle count and clustering coefficient in the interaction graph."""
    counts = count_triangles(Tables(spark, data_dir).saved_interactions())
    return counts.withColumnRenamed("id", "drug_id")


def strongly_connected_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the directed interaction graph."""
    labels = strongly_connected_components(Tables(spark, data_dir).saved_interactions())
    return labels.toDF("drug_id", "group_id", "group_size")


def drug_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's k-core number in the interaction graph."""
    cores = compute_core_numbers(Tables(spark, data_dir).saved_interactions())
    return cores.toDF("drug_id", "partners", "core_number")


def drug_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's PageRank in the directed interaction graph, using 20 iterations."""
    ranks = centrality.pagerank(Tables(spark, data_dir).saved_interactions())
    return ranks.toDF("drug_id", "pagerank")


def panel_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vertex using a 20-step random walk with restart from the panel."""
    tables = Tables(spark, data_dir)
    return centrality.proximity(tables.saved_edges(), tables.panel()).toDF(
        "vertex_id", "proximity"
    )


def drug_label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of interacting drugs using ten iterations of label propagation."""
    labels = communities.propagate_labels(Tables(spark, data_dir).saved_interactions())
    return with_group_size(
        labels.toDF("drug_id", "community_id"), "community_id", "community_size"
    )


def drug_modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's community at every Louvain level, with that level's modularity.

    Level 1 is the finest. Each community is labelled with its lowest drug id.
    """
    hierarchy = communities.build_louvain_hierarchy(
        Tables(spark, data_dir).saved_interactions()
    )
    levels = (
        partition.members.withColumns(
            {"level": F.lit(level), "modularity": F.lit(partition.modularity)}
        )
        for level, partition in enumerate(hierarchy, 1)
    )
    labels = communities.relabel_communities(reduce(DataFrame.union, levels), "level")
    labels = labels.select("id", "level", "community", "size", "modularity")
    return labels.toDF(
        "drug_id", "level", "community_id", "community_size", "modularity"
    )


def compatible_drug_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drugs by greedy graph colouring, so that no two drugs in a group interact."""
    colours = compute_greedy_colouring(Tables(spark, data_dir).saved_interactions())
    return colours.toDF("drug_id", "partners", "group_no")
