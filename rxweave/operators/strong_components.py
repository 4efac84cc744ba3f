"""Strongly connected components of a directed graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.graph import Graph
from rxweave.operators.centrality import compute_directed_degrees
from rxweave.operators.components import (
    contract_edges,
    label_components,
    with_component,
)
from rxweave.operators.edges import deduplicate_directed_edges, get_endpoints
from rxweave.operators.iteration import MAX_STEPS
from rxweave.operators.messaging import (
    MessageRules,
    ActiveDirection,
    propagate_messages,
)
from rxweave.operators.ranking import with_dense_index
from rxweave.operators.skew import lookup, join_endpoint_attributes, with_group_size
from rxweave.workspace import materialize


def strongly_connected_components(
    edges: DataFrame, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return ``(id, component, size)`` per arc endpoint, labelling components by their lowest id.

    The search takes one superstep per hop, so the graph is contracted first. Vertices with
    reciprocal arcs are merged, as is each chain of vertices with in-degree and out-degree 1. A
    chain lies on a cycle either entirely or not at all.
    """
    arcs = materialize(deduplicate_directed_edges(edges))
    arcs_by_pair = arcs.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    reciprocal_groups = label_components(
        arcs_by_pair.count().filter(F.col("count") == 2)
    )
    contracted_arcs = materialize(contract_edges(arcs, reciprocal_groups).distinct())
    chain_vertices = (
        compute_directed_degrees(contracted_arcs)
        .filter("in_edges = 1 AND out_edges = 1")
        .select("id")
    )
    chains = label_components(
        materialize(
            join_endpoint_attributes(contracted_arcs, chain_vertices, "left_semi")
        )
    )
    pivots = materialize(
        _assign_pivots(materialize(contract_edges(contracted_arcs, chains)), max_steps)
    )

    members = with_component(get_endpoints(arcs).distinct(), reciprocal_groups, "knot")
    members = with_component(members, chains, "chain", of="knot")
    pivots_with_size = with_group_size(pivots, "pivot", "peers").withColumnRenamed(
        "id", "chain"
    )
    # A contracted vertex with no arcs is one component. A chain on no cycle is split up again.
    group_key = (
        F.when(F.col("peers") > 1, F.concat(F.lit("pivot "), "pivot"))
        .when(F.col("peers") == 1, F.col("knot").cast("string"))
        .otherwise(F.col("chain").cast("string"))
    )
    members = lookup(members, pivots_with_size, "chain", "left")
    members = materialize(members.select("id", group_key.alias("group")))
    components = members.groupBy("group").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    return lookup(members, components, "group").drop("group")


def _assign_pivots(arcs: DataFrame, max_steps: int) -> DataFrame:
    """Return ``(id, pivot)``, where ``pivot`` is a number unique to the vertex's component.

    Forward and backward propagation find each vertex's minimum-rank ancestor and descendant. If
    both are the same pivot, the vertex belongs to that pivot's component. Vertices with different
    rank pairs cannot share a cycle, so the arcs between them are removed and the search repeats on
    all remaining subgraphs in parallel. High-degree vertices are ranked first, so the first pass
    usually removes the giant component.
    """
    order = [F.least("out_edges", "in_edges").desc(), F.hash("id"), "id"]
    ranks = with_dense_index(compute_directed_degrees(arcs), order, "rank").select(
        "id", "rank"
    )
    pivots = [ranks]
    while not (arcs := materialize(_trim_sources_and_sinks(arcs))).isEmpty():
        min_ranks = _propagate_min_ranks(
            arcs, ranks.join(get_endpoints(arcs).distinct(), "id"), max_steps
        )
        in_pivot_component = F.col("upstream") == F.col("downstream")
        pivots.append(min_ranks.filter(in_pivot_component).select("id", "upstream"))
        subgraph_labels = min_ranks.filter(~in_pivot_component).select(
            "id", F.struct("upstream", "downstream").alias("piece")
        )
        internal_arcs = join_endpoint_attributes(arcs, subgraph_labels).filter(
            F.col("src_piece") == F.col("dst_piece")
        )
        arcs = materialize(internal_arcs.select("src", "dst"))
    return (
        reduce(DataFrame.union, pivots).groupBy("id").agg(F.min("rank").alias("pivot"))
    )


def _trim_sources_and_sinks(arcs: DataFrame) -> DataFrame:
    """Drop arcs incident to source or sink vertices, which cannot lie on a cycle."""
    internal_vertices = compute_directed_degrees(arcs).filter(
        F.least("out_edges", "in_edges") > 0
    )
    return join_endpoint_attributes(arcs, internal_vertices.select("id"), "left_semi")


def _propagate_min_ranks(
    arcs: DataFrame, ranks: DataFrame, max_steps: int
) -> DataFrame:
    """Return ``(id, upstream, downstream)``: each vertex's minimum ancestor and descendant ranks."""
    directions = {"upstream": F.col("forward"), "downstream": ~F.col("forward")}
    rules = MessageRules(
        send=F.struct(
            *[
                F.when(condition, F.col("source")[name]).alias(name)
                for name, condition in directions.items()
            ]
        ),
        merge=lambda message: F.struct(
            *[F.min(message[name]).alias(name) for name in directions]
        ),
        update={name: F.least(name, F.col("message")[name]) for name in directions},
        senders=ActiveDirection.SOURCE_CHANGED,
        reads_target=False,
    )
    bidirectional_arcs = arcs.withColumn("forward", F.lit(True)).union(
        arcs.select("dst", "src", F.lit(False))
    )
    initial_state = ranks.select(
        "id", *[F.col("rank").alias(name) for name in directions]
    )
    return propagate_messages(
        Graph(initial_state, bidirectional_arcs), rules, max_steps
    )
