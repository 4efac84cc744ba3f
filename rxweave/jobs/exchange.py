"""Jobs that import a graph from other tools, export it to them, or restore it from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.concurrency import run_concurrently
from rxweave.functions.vertices import (
    is_type_name,
    kind_matches_endpoints,
    type_ordinal,
)
from rxweave.graph import Graph
from rxweave.jobs.build import QUARANTINE_NAME, REPORT_NAME, write_report
from rxweave.model import DISEASE, DRUG, INTERACTS, TREATS
from rxweave.operators.components import summarize_graph
from rxweave.sources import filesystem
from rxweave.sources.graph_csv import get_csv_dirs, load_graph, save_graph
from rxweave.sources.parquet import write_parquet
from rxweave.sources.store import GraphStore
from rxweave.workspace import materialize


def import_graph(graph: Graph, output_dir: str) -> DataFrame:
    """Validate and save an external graph, quarantine its invalid edges, and write a report.

    An edge is ``dangling`` if an endpoint has no vertex, ``kept`` if its kind matches its endpoint
    types, and ``wrong_kind`` otherwise. Returns each distinct edge with its ``outcome``, its
    number of ``copies`` and its endpoint codes.
    """
    csv_dirs = get_csv_dirs(output_dir)
    quarantine_dir = f"{output_dir}/{QUARANTINE_NAME}"
    filesystem.require_absent(
        graph.spark, *csv_dirs, quarantine_dir, f"{output_dir}/{REPORT_NAME}"
    )
    outcome = (
        F.when(F.isnull("src_type") | F.isnull("dst_type"), "dangling")
        .when(kind_matches_endpoints(), "kept")
        .otherwise("wrong_kind")
    )
    classified = materialize(graph.triplets("left").withColumn("outcome", outcome))
    is_valid = F.col("outcome") == "kept"
    edge_cols = ["src", "dst", "kind"]
    valid_graph = Graph(graph.vertices, classified.filter(is_valid).select(*edge_cols))
    summary, *_ = run_concurrently(
        graph.spark,
        lambda: materialize(summarize_graph(valid_graph)),
        lambda: save_graph(valid_graph, *csv_dirs),
        lambda: classified.filter(~is_valid)
        .select(*edge_cols, "outcome")
        .write.parquet(quarantine_dir),
    )
    write_report(summary, output_dir)
    code_aggs = [F.max(name).alias(name) for name in ("src_code", "dst_code")]
    return classified.groupBy(*edge_cols, "outcome").agg(
        F.count("*").alias("copies"), *code_aggs
    )


def export_store_tables(
    store: GraphStore, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the store's current ``nodes`` and ``relationships`` as two plain Parquet tables.

    Labels are sorted and relationships are deduplicated. The store is not modified. Returns both
    tables as written.
    """
    spark = store.spark
    paths = (f"{output_dir}/nodes", f"{output_dir}/relationships")
    filesystem.require_absent(spark, *paths)
    # Writers add nodes before relationships, so read relationships first to avoid dangling ones.
    relationships = store.relationships.read().distinct()
    labels = F.sort_array(F.array_distinct(F.array_compact("node_labels"))).alias(
        "node_labels"
    )
    nodes = store.nodes.read().select("node_id", "node_type", "code", labels)
    nodes, relationships = run_concurrently(
        spark,
        lambda: write_parquet(nodes, paths[0]),
        lambda: write_parquet(relationships, paths[1]),
    )
    return nodes, relationships


def restore_graph(store: GraphStore, output_dir: str) -> Graph:
    """Save the store as a graph and return the graph reloaded from the output directories.

    The store does not record edge kinds, so they are inferred from the endpoint types. Nodes that
    are neither diseases nor drugs, and relationships that match no kind, are quarantined.
    """
    csv_dirs = get_csv_dirs(output_dir)
    quarantine_dir = f"{output_dir}/{QUARANTINE_NAME}"
    filesystem.require_absent(store.spark, *csv_dirs, quarantine_dir)
    relationships = store.relationships.read().distinct()
    nodes = store.nodes.read()
    is_vertex = is_type_name("node_type")
    vertices = nodes.filter(is_vertex).select(
        "node_id", type_ordinal("node_type"), "code"
    )
    vertices = materialize(vertices.toDF("id", "type", "code"))
    src_type = F.col("src_type")
    kind_by_src_type = F.when(src_type == DISEASE, TREATS).when(
        src_type == DRUG, INTERACTS
    )
    kind = F.when(F.col("dst_type") == DRUG, kind_by_src_type).alias("kind")
    triplets = Graph(vertices, relationships.toDF("src", "dst")).triplets("left")
    edges = materialize(triplets.select("src", "dst", kind))
    invalid_relationships = (
        edges.filter(F.isnull("kind")).drop("kind").toDF(*relationships.columns)
    )
    run_concurrently(
        store.spark,
        lambda: save_graph(
            Graph(vertices, edges.filter(F.isnotnull("kind"))), *csv_dirs
        ),
        lambda: nodes.filter(~is_vertex).write.parquet(f"{quarantine_dir}/nodes"),
        lambda: invalid_relationships.write.parquet(f"{quarantine_dir}/relationships"),
    )
    return load_graph(store.spark, *csv_dirs)
