"""Queries that save, load, validate, export and update the saved release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.functions.vertices import type_name
from rxweave.graph import Graph
from rxweave.jobs.build import GRAPHML_NAME, build_or_load
from rxweave.operators import quality, releases, subgraphs
from rxweave.operators.centrality import compute_directed_degrees
from rxweave.operators.components import get_largest_component
from rxweave.operators.feed import to_feed
from rxweave.operators.skew import lookup
from rxweave.sources.graph_csv import get_csv_dirs, load_graph, save_graph
from rxweave.sources.graphml import read_graphml_elements, write_graphml
from rxweave.sources.tables import Tables, write_release
from rxweave.workspace import materialize, resolve_output_folder


def load_graph_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the release to CSV, run the full load job on the export, and return a summary."""
    csv_dirs = _save_as_csv(Tables(spark, data_dir).saved_graph(), output_dir)
    return build_or_load(spark, csv_dirs, resolve_output_folder(spark, output_dir))


def graph_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the graph through CSV and return each vertex with its out- and in-degree."""
    reloaded = load_graph(
        spark, *_save_as_csv(Tables(spark, data_dir).saved_graph(), output_dir)
    )
    return _with_degrees(reloaded).select(
        F.col("id").alias("vertex_id"),
        type_name("type").alias("type_name"),
        "code",
        "out_edges",
        "in_edges",
    )


def largest_component_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the largest connected component as a separate graph and return its vertices."""
    csv_dirs = _save_as_csv(
        get_largest_component(Tables(spark, data_dir).saved_graph()), output_dir
    )
    vertices = _with_degrees(load_graph(spark, *csv_dirs)).drop("in_edges")
    return vertices.toDF("vertex_id", "vertex_type", "code", "out_edges")


def graphml_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the release as GraphML and read its nodes and edges back."""
    path = f"{resolve_output_folder(spark, output_dir)}/{GRAPHML_NAME}"
    write_graphml(Tables(spark, data_dir).saved_graph(), path)
    return read_graphml_elements(spark, path)


def focus_subgraph_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the subgraph of focus diseases and their drugs as GraphML and return its edges."""
    tables = Tables(spark, data_dir)
    subgraph = subgraphs.extract_focus_subgraph(tables.saved_graph(), tables.focus())
    write_graphml(
        subgraph, f"{resolve_output_folder(spark, output_dir)}/{GRAPHML_NAME}"
    )
    weighted_graph = Graph(
        subgraph.vertices, subgraph.edges.groupBy("src", "dst", "kind").count()
    )
    edges = weighted_graph.triplets().select(
        "src", "dst", "kind", "src_code", "dst_code", "count"
    )
    return edges.toDF("src_id", "dst_id", "attr", "src_code", "dst_code", "copies")


def sample_edges_for_drawing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to five outgoing edges per vertex so hubs do not dominate a plot."""
    sample = subgraphs.sample_outgoing_edges(
        Tables(spark, data_dir).saved_edges(), per_vertex=5
    )
    return sample.toDF("src_id", "dst_id", "out_pairs")


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge with the type and code of both endpoints."""
    return to_feed(Tables(spark, data_dir).saved_graph())


def validate_saved_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release's vertices that fail validation, with the reason for each failure."""
    problems = quality.find_graph_problems(Tables(spark, data_dir).saved_graph())
    return problems.withColumnRenamed("id", "vertex_id")


def merge_duplicate_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a release with deduplicated vertices and return the old-to-canonical ID mapping.

    Vertices are duplicates if they differ only in the case or padding of their codes.
    """
    graph = Tables(spark, data_dir).saved_graph()
    groups = materialize(quality.find_duplicate_groups(graph.vertices))
    merged = write_release(
        quality.merge_vertices(graph, groups), resolve_output_folder(spark, output_dir)
    )
    endpoint_col = F.explode(F.array_distinct(F.array("src", "dst")))
    endpoints = merged.edges.select(endpoint_col.alias("kept_id"))
    counts = endpoints.groupBy("kept_id").agg(F.count("*").alias("kept_edges"))
    return (
        lookup(groups, counts, "kept_id", "left")
        .fillna(0)
        .withColumnRenamed("id", "vertex_id")
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges added or withdrawn in the current raw lists relative to the release."""
    tables = Tables(spark, data_dir)
    return releases.diff_edges(tables.saved_graph(), *tables.raw_lists())


def incremental_graph_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the release merged with the current raw lists and return each listed vertex's ID."""
    tables = Tables(spark, data_dir)
    merged, report = releases.merge_edge_lists(
        tables.saved_graph(), *tables.raw_lists()
    )
    write_release(merged, resolve_output_folder(spark, output_dir))
    return report.toDF("vertex_type", "code", "saved_id", "vertex_id", "added_edges")


def monthly_graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and distinct edges added by the raw lists each month."""
    return releases.compute_monthly_growth(*Tables(spark, data_dir).raw_lists())


def _save_as_csv(graph: Graph, output_dir: str | None) -> tuple[str, str]:
    csv_dirs = get_csv_dirs(resolve_output_folder(graph.spark, output_dir))
    save_graph(graph, *csv_dirs)
    return csv_dirs


def _with_degrees(graph: Graph) -> DataFrame:
    return graph.vertices.join(
        compute_directed_degrees(graph.edges), "id", "left"
    ).fillna(0)
