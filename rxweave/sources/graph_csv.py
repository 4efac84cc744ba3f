"""Losslessly save and load a graph as two directories of CSV files with headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.concurrency import run_concurrently
from rxweave.errors import IncompleteSaveError
from rxweave.functions.vertices import validate_type_ordinal
from rxweave.graph import Graph
from rxweave.model import TYPE_NAMES
from rxweave.sources import filesystem
from rxweave.sources.delimited import Dialect, read_delimited

# Header names and data types of the vertex and edge files.
VERTEX_COLUMNS = {"id": "bigint", "type": "int", "code": "string"}
EDGE_COLUMNS = {"srcId": "bigint", "dstId": "bigint", "attr": "int"}


def get_csv_dirs(parent: str) -> tuple[str, str]:
    """Return the default vertex and edge directories under ``parent``."""
    return f"{parent}/vertices", f"{parent}/edges"


def save_graph(graph: Graph, vertices_path: str, edges_path: str) -> None:
    """Write vertices and edges as CSV, failing before any write if either path exists."""
    filesystem.require_absent(graph.spark, vertices_path, edges_path)
    vertices = graph.vertices.select("id", validate_type_ordinal("type"), "code").toDF(
        *VERTEX_COLUMNS
    )
    edges = graph.edges.select("src", "dst", "kind").toDF(*EDGE_COLUMNS)
    run_concurrently(
        graph.spark,
        lambda: _write(vertices, vertices_path),
        lambda: _write(edges, edges_path),
    )


def load_graph(
    spark: SparkSession,
    vertices_path: str,
    edges_path: str,
    backslash_escapes: bool | None = None,
) -> Graph:
    """Read a graph from two committed directories or single files, with columns in any order.

    Directories without a success marker, unknown vertex types and malformed ids raise errors.
    Unless ``backslash_escapes`` is set, directories are assumed to escape quotes with backslashes,
    as Spark does, and single files only by doubling them, as most other tools do.
    """
    vertices, edges = run_concurrently(
        spark,
        lambda: _read_csv(spark, vertices_path, VERTEX_COLUMNS, backslash_escapes),
        lambda: _read_csv(spark, edges_path, EDGE_COLUMNS, backslash_escapes),
    )
    invalid_row = vertices.filter(
        F.col("type").isNull() | ~F.col("type").isin(*TYPE_NAMES)
    ).first()
    if invalid_row:
        raise ValueError(
            f"Unknown vertex type: {invalid_row.type} (vertex {invalid_row.id})"
        )
    return Graph(vertices, edges.toDF("src", "dst", "kind"))


def _write(df: DataFrame, path: str) -> None:
    df.write.option(filesystem.MARK_SUCCESS_OPTION, True).csv(
        path,
        header=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_csv(
    spark: SparkSession,
    path: str,
    columns: dict[str, str],
    backslash_escapes: bool | None,
) -> DataFrame:
    is_dir = not filesystem.is_file(spark, path)
    if is_dir and not filesystem.exists(spark, f"{path}/{filesystem.SUCCESS_MARKER}"):
        raise IncompleteSaveError(f"No finished save at {path}")
    dialect = Dialect(",", is_dir if backslash_escapes is None else backslash_escapes)
    return read_delimited(spark, path, columns, dialect)
