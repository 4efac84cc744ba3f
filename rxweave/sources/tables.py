"""Read the Parquet tables in a data directory with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.functions.codes import has_codes
from rxweave.graph import Graph
from rxweave.model import INTERACTS
from rxweave.operators.edges import filter_by_kind
from rxweave.session import apply_default_settings

_REPORT_DETAILS = (
    "origin string, note string, reported_at timestamp_ntz, received_at timestamp_ntz"
)

SCHEMAS = {
    "treatments": f"disease string, drug string, {_REPORT_DETAILS}",
    "interactions": f"drug1 string, drug2 string, {_REPORT_DETAILS}",
    "edge_list_lines": "file_name string, line_no bigint, line_text string",
    "saved_vertices": "vertex_id bigint, vertex_type int, code string",
    "saved_edges": "src_id bigint, dst_id bigint, attr int",
    "focus_ids": "vertex_id bigint",
    "panel_ids": "vertex_id bigint",
    "case_diseases": "case_id bigint, disease_id bigint",
    "store_nodes": "node_id bigint, node_type string, code string, node_labels array<string>",
    "store_relationships": "src_id bigint, dest_id bigint",
    "triplet_feed": (
        "src_id bigint, src_type string, src_code string, "
        "dest_id bigint, dest_type string, dest_code string, "
        "sent_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "pair_assays": (
        "assay_id bigint, drug1 string, drug2 string, interacts int, tested_at timestamp_ntz"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reader for tables stored under ``data_dir`` as ``<name>.parquet`` files or directories.

    The tables have hot keys, so creating an instance applies skew join defaults to the session.
    """

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        apply_default_settings(self.spark)

    def read(self, name: str) -> DataFrame:
        """Read a table with its original column names."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{name}.parquet"

    def raw_lists(self) -> tuple[DataFrame, DataFrame]:
        """Read the current treatment and interaction reports."""
        return self.read("treatments"), self.read("interactions")

    def store(self) -> tuple[DataFrame, DataFrame]:
        """Read the nodes and relationships of the graph store."""
        return self.read("store_nodes"), self.read("store_relationships")

    def saved_edges(self) -> DataFrame:
        """Read the saved release's edges as ``(src, dst, kind)``."""
        return self.read("saved_edges").toDF("src", "dst", "kind")

    def saved_interactions(self) -> DataFrame:
        """Read the saved release's drug-to-drug edges as ``(src, dst)``."""
        return filter_by_kind(self.saved_edges(), INTERACTS)

    def saved_graph(self) -> Graph:
        """Read the saved release as a graph."""
        return Graph(
            self.read("saved_vertices").toDF("id", "type", "code"), self.saved_edges()
        )

    def reported_interactions(self) -> DataFrame:
        """Read the interaction reports that have both drug codes, as ``(src, dst)``."""
        valid_reports = self.read("interactions").filter(has_codes("drug1", "drug2"))
        return valid_reports.select(
            F.col("drug1").alias("src"), F.col("drug2").alias("dst")
        )

    def focus(self) -> DataFrame:
        """Read the source vertex ids for scoring and path search."""
        return self.read("focus_ids").toDF("id")

    def panel(self) -> DataFrame:
        """Read the vertex ids of the fixed panel of common diseases."""
        return self.read("panel_ids").toDF("id")


def write_release(graph: Graph, data_dir: str) -> Graph:
    """Write a graph as the saved release in a new data directory and read it back."""
    tables = Tables(graph.spark, data_dir)
    vertices = graph.vertices.select("id", "type", "code").toDF(
        "vertex_id", "vertex_type", "code"
    )
    edges = graph.edges.select("src", "dst", "kind").toDF("src_id", "dst_id", "attr")
    vertices.write.parquet(tables.path("saved_vertices"))
    edges.write.parquet(tables.path("saved_edges"))
    return tables.saved_graph()
