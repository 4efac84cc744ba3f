"""Basic edge table transformations used by the graph algorithms.

Scoring counts parallel edges and respects their direction, whereas most graph metrics ignore
both, so each operator derives the view it needs instead of sharing one cleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by_kind(edges: DataFrame, kind: int) -> DataFrame:
    """Return ``(src, dst)`` for the edges of the given kind."""
    return edges.filter(F.col("kind") == kind).select("src", "dst")


def get_endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``id`` row for each endpoint of each edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def deduplicate_directed_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct directed edges, excluding self-loops."""
    return edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def deduplicate_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, normalized to ``src < dst`` and excluding self-loops."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge and its reverse in a single pass, preserving the other columns."""
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(F.inline(F.array(forward, backward)), *other_cols)


def build_neighbour_arcs(edges: DataFrame) -> DataFrame:
    """Return one arc from every vertex to each distinct neighbour, excluding self-loops."""
    return symmetrize_edges(deduplicate_undirected_edges(edges))


def count_neighbours(arcs: DataFrame) -> DataFrame:
    """Return the out-degree of each source vertex as ``(id, partners)``."""
    return arcs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("partners"))


def build_self_loops(vertices: DataFrame) -> DataFrame:
    """Return a self-loop for each ``id``, so that a vertex receives its own state as a message."""
    return vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"))


def with_self_loops(arcs: DataFrame) -> DataFrame:
    """Add one self-loop per distinct source to the ``(src, dst)`` arcs."""
    return arcs.union(
        build_self_loops(arcs.select(F.col("src").alias("id")).distinct())
    )
