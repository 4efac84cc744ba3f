"""Vertex centrality measures: degree, PageRank and personalized PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxweave.graph import Graph
from rxweave.operators.edges import (
    deduplicate_directed_edges,
    build_neighbour_arcs,
    count_neighbours,
)
from rxweave.operators.iteration import Adjacency, repeat
from rxweave.operators.skew import lookup, join_endpoint_attributes
from rxweave.workspace import materialize

DAMPING_FACTOR = 0.85
WALK_STEPS = 20


def compute_degree_stats(graph: Graph) -> DataFrame:
    """Return ``(id, type, out_edges, in_edges, neighbours, hub_rank)`` for every vertex.

    The rank within each type is computed from a degree histogram to avoid sorting the vertices.
    There are at most about 2 * sqrt(edge count) distinct degrees.
    """
    neighbours = count_neighbours(build_neighbour_arcs(graph.edges)).toDF(
        "id", "neighbours"
    )
    degrees = materialize(
        graph.vertices.select("id", "type")
        .join(compute_directed_degrees(graph.edges), "id", "left")
        .join(neighbours, "id", "left")
        .fillna(0, ["out_edges", "in_edges", "neighbours"])
    )
    rank_window = Window.partitionBy("type").orderBy(F.desc("neighbours"))
    hub_rank = F.sum("count").over(rank_window) - F.col("count") + 1
    histogram = degrees.groupBy("type", "neighbours").count()
    ranks = histogram.select("type", "neighbours", hub_rank.alias("hub_rank"))
    return lookup(degrees, ranks, ["type", "neighbours"])


def compute_directed_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, out_edges, in_edges)`` for every edge endpoint."""
    return (
        edges.select(F.posexplode(F.array("src", "dst")).alias("end", "id"))
        .groupBy("id")
        .agg(
            F.count_if(F.col("end") == 0).alias("out_edges"),
            F.count_if(F.col("end") == 1).alias("in_edges"),
        )
    )


def pagerank(
    edges: DataFrame, steps: int = WALK_STEPS, damping: float = DAMPING_FACTOR
) -> DataFrame:
    """Return PageRank as ``(id, mass)``, computed over the deduplicated directed edges."""
    return compute_personalized_pagerank(
        deduplicate_directed_edges(edges), None, steps, damping
    )


def proximity(
    edges: DataFrame,
    seeds: DataFrame,
    steps: int = WALK_STEPS,
    damping: float = DAMPING_FACTOR,
) -> DataFrame:
    """Return undirected personalized PageRank as ``(id, mass)``, restarting at ``seeds``."""
    return compute_personalized_pagerank(
        build_neighbour_arcs(edges), seeds, steps, damping
    )


def compute_personalized_pagerank(
    arcs: DataFrame, seeds: DataFrame | None, steps: int, damping: float
) -> DataFrame:
    """Return ``(id, mass)`` for every arc endpoint after a fixed number of steps from ``seeds``.

    The walk follows a random outgoing arc with probability ``damping``. Otherwise, and always at a
    dangling vertex, it restarts at a random seed. If ``seeds`` is ``None``, every vertex is a seed.
    The result is empty if no seed is in the graph.
    """
    arcs = materialize(arcs)
    vertices = materialize(compute_directed_degrees(arcs).select("id", "out_edges"))
    seed_vertices = (
        vertices if seeds is None else vertices.join(seeds, "id", "left_semi")
    )
    seed_count = seed_vertices.count()
    initial_mass = seed_vertices.select(
        "id", F.lit(1 / max(seed_count, 1)).alias("mass")
    )
    if seed_count == 0:
        return initial_mass

    transitions, state = _add_restart_vertex(arcs, vertices, initial_mass, damping)
    with Adjacency(materialize(transitions)) as adjacency:

        def propagate_mass(masses: DataFrame) -> DataFrame:
            contributions = adjacency.follow(masses).groupBy(F.col("dst").alias("id"))
            return contributions.agg(
                F.sum(F.col("mass") * F.col("share")).alias("mass")
            )

        state = repeat(state, propagate_mass, steps)
    return vertices.select("id").join(state, "id", "left").fillna(0.0, "mass")


def _add_restart_vertex(
    arcs: DataFrame, vertices: DataFrame, initial_mass: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return ``(src, dst, share)`` transitions and the initial state, with a restart vertex added.

    This virtual vertex holds the mass that restarts in the next step and distributes it to the
    seeds. Each source vertex sends it the fraction of its contributions that will restart on
    arrival. A step then needs only one join and one sum, with no global aggregation between steps.
    """
    restart_id = F.lit(_find_unused_id(vertices)).cast("bigint")
    restart_prob = F.when(F.col("dst_out_edges") > 0, 1 - damping).otherwise(1.0)
    arc_transitions = join_endpoint_attributes(arcs, vertices).select(
        "src", "dst", (damping / F.col("src_out_edges")).alias("share"), "dst_out_edges"
    )
    from_restart = initial_mass.join(vertices, "id").select(
        restart_id, "id", "mass", "out_edges"
    )
    from_restart = from_restart.toDF(*arc_transitions.columns)
    transitions = arc_transitions.union(from_restart)
    restart_share = F.sum(F.col("share") * restart_prob)
    to_restart = transitions.groupBy("src").agg(restart_id, restart_share)
    return transitions.drop("dst_out_edges").union(to_restart), initial_mass.union(
        from_restart.agg(restart_id, restart_share)
    )


def _find_unused_id(vertices: DataFrame) -> int:
    candidates = vertices.select(F.zeroifnull(F.try_add("id", F.lit(1))).alias("id"))
    return candidates.join(vertices, "id", "left_anti").first().id
