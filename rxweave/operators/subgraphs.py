"""Subgraph extraction and edge sampling for visualization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.functions.hashing import uniform
from rxweave.graph import Graph, Seeds
from rxweave.model import DISEASE, DRUG
from rxweave.operators.ranking import top_k
from rxweave.operators.skew import lookup
from rxweave.workspace import materialize


def extract_focus_subgraph(graph: Graph, focus: Seeds) -> Graph:
    """Return the subgraph induced by the focus diseases and the drugs they have an edge to."""
    diseases = graph.among(focus, DISEASE)
    outgoing_edges = lookup(
        graph.edges, diseases.select(F.col("id").alias("src")), "src", "left_semi"
    )
    drugs = graph.among(outgoing_edges.select(F.col("dst").alias("id")), DRUG)
    return graph.induced(materialize(diseases.union(drugs)))


def sample_outgoing_edges(
    edges: DataFrame, per_vertex: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``(src, dst, out_pairs)``: a uniform sample of each vertex's distinct outgoing edges.

    The sample is deterministic for the same edges and seed.
    """
    pairs = edges.select("src", "dst").distinct()
    randomized_pairs = pairs.withColumn("draw", uniform("src", "dst", seed=seed))
    sampled_pairs = top_k(randomized_pairs, "src", ["draw", "dst"], per_vertex).select(
        "src", "dst"
    )
    return sampled_pairs.join(
        pairs.groupBy("src").agg(F.count("*").alias("out_pairs")), "src"
    )
