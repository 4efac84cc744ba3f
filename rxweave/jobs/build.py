"""Jobs that build or load a graph and report its size and connectivity."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from rxweave.concurrency import run_concurrently
from rxweave.graph import Graph
from rxweave.operators.build import build_graph, get_rejected_rows
from rxweave.operators.components import summarize_graph
from rxweave.sources import filesystem
from rxweave.sources.deliveries import Delivery
from rxweave.sources.edge_lists import read_edge_list
from rxweave.sources.graph_csv import get_csv_dirs, load_graph, save_graph
from rxweave.sources.graphml import write_graphml
from rxweave.sources.parquet import write_parquet
from rxweave.workspace import materialize

logger = logging.getLogger(__name__)

# Output names, relative to the job's output directory, and report line templates.
GRAPHML_NAME = "graph.graphml"
REPORT_NAME = "log.txt"
QUARANTINE_NAME = "quarantine"
SUMMARY_LINES = (
    "Edges: {edges}",
    "Vertices: {vertices}",
    "Connected components: {components}",
)


def build_or_load(
    spark: SparkSession, paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Build or load a graph, depending on the number of paths, and return its summary.

    To build, pass four paths: the treatment list, the interaction list, and the vertex and edge
    output directories. To load, pass two: the vertex and edge directories or single files.
    """
    if len(paths) < 2:
        raise ValueError("Give two paths to load a saved graph, or four to build one")
    if len(paths) == 4:
        treatments, interactions = run_concurrently(
            spark,
            lambda: read_edge_list(spark, paths[0], "treatments"),
            lambda: read_edge_list(spark, paths[1], "interactions"),
        )
        return run_build(treatments, interactions, paths[2], paths[3], output_dir)
    if len(paths) > 2:
        logger.warning(
            "Loading from the first two paths and ignoring %s", list(paths[2:])
        )
    return write_report(
        materialize(summarize_graph(load_graph(spark, paths[0], paths[1]))), output_dir
    )


def run_build(
    treatments: DataFrame,
    interactions: DataFrame,
    vertices_path: str,
    edges_path: str,
    output_dir: str,
) -> DataFrame:
    """Build the graph once, write it as GraphML and as CSV, and report its summary."""
    graphml_path = f"{output_dir}/{GRAPHML_NAME}"
    output_paths = (
        vertices_path,
        edges_path,
        graphml_path,
        f"{output_dir}/{REPORT_NAME}",
    )
    filesystem.require_absent(treatments.sparkSession, *output_paths)
    built_graph = build_graph(treatments, interactions)
    graph = Graph(built_graph.vertices, materialize(built_graph.edges))
    summary, *_ = run_concurrently(
        graph.spark,
        lambda: materialize(summarize_graph(graph)),
        lambda: write_graphml(graph, graphml_path),
        lambda: save_graph(graph, vertices_path, edges_path),
    )
    return write_report(summary, output_dir)


def run_delivery_build(delivery: Delivery, output_dir: str) -> DataFrame:
    """Build a graph from a delivery, write an audit of its files and quarantine rejected rows."""
    edge_lists = delivery.raw_lists()
    summary, *_ = run_concurrently(
        delivery.lines.sparkSession,
        lambda: run_build(*edge_lists, *get_csv_dirs(output_dir), output_dir),
        lambda: delivery.audit().write.parquet(f"{output_dir}/audit"),
        lambda: quarantine_rejected_rows(
            *edge_lists, f"{output_dir}/{QUARANTINE_NAME}"
        ),
    )
    return summary


def quarantine_rejected_rows(
    treatments: DataFrame, interactions: DataFrame, path: str
) -> dict[str, DataFrame]:
    """Write rejected rows to one subdirectory per edge list and return the written DataFrames."""
    return {
        list_kind: write_parquet(rejected_rows, f"{path}/{list_kind}")
        for list_kind, rejected_rows in get_rejected_rows(
            treatments, interactions
        ).items()
    }


def summary_lines(summary: Row) -> list[str]:
    """Format a summary row as report lines."""
    return [template.format(**summary.asDict()) for template in SUMMARY_LINES]


def write_report(summary: DataFrame, output_dir: str) -> DataFrame:
    """Write the summary to a text report and return it unchanged."""
    text = "".join(f"{line}\n" for line in summary_lines(summary.first()))
    filesystem.write_small_text(
        summary.sparkSession, f"{output_dir}/{REPORT_NAME}", text
    )
    return summary
