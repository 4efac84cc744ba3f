"""Breadth-first search (BFS) and shortest-path metrics on undirected graphs.

Several hops are batched into one query plan and written together. Within a batch, self-loops carry
the visited vertices from hop to hop, and only the frontier is expanded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.errors import NotConvergedError
from rxweave.operators.edges import build_neighbour_arcs, with_self_loops
from rxweave.operators.iteration import MAX_STEPS, Adjacency
from rxweave.workspace import AppendOnlyTable, materialize

HOPS_PER_WRITE = 6

# Broadcast BFS levels up to this many rows, to filter out messages to other levels before a shuffle.
_MAX_BROADCAST_FRONTIER = 100_000


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, max_hops: int = MAX_STEPS
) -> DataFrame:
    """Return each reachable vertex's nearest origin as ``(id, origin, hops)``, lowest id on ties."""
    seeds = origins.select("id", F.col("id").alias("origin"))
    with Adjacency(_build_search_arcs(edges), also_on=["sends"]) as adjacency:
        return _breadth_first_search(
            adjacency, seeds, [], F.min("origin"), max_hops
        ).read()


def find_shortest_paths(
    edges: DataFrame, origins: DataFrame, max_hops: int = MAX_STEPS
) -> DataFrame:
    """Return ``(id, origin, previous, hops)`` for each origin and every other vertex it reaches.

    ``previous`` is the predecessor: the lowest-id neighbour one hop closer to the origin.
    """
    seeds = origins.select(
        "id", F.col("id").alias("origin"), F.col("id").alias("previous")
    )
    with Adjacency(_build_search_arcs(edges), also_on=["sends"]) as adjacency:
        visited = _breadth_first_search(
            adjacency, seeds, ["origin"], F.min("src"), max_hops
        )
    return visited.read().filter(F.col("hops") > 0)


def betweenness(
    edges: DataFrame, origins: DataFrame, max_hops: int = MAX_STEPS
) -> DataFrame:
    """Compute betweenness centrality over shortest paths from ``origins`` as ``(id, betweenness)``.

    A forward pass counts shortest paths and a backward pass accumulates dependencies (Brandes,
    "A faster algorithm for betweenness centrality", 2001).
    """
    arcs = _build_search_arcs(edges)
    dependencies = AppendOnlyTable()
    hops = F.col("hops")
    seeds = origins.select("id", F.col("id").alias("origin"), F.lit(1.0).alias("paths"))
    with Adjacency(arcs, also_on=["sends"]) as adjacency:
        visited = _breadth_first_search(
            adjacency, seeds, ["origin"], F.sum("paths"), max_hops
        )
        level_sizes = dict(visited.read().groupBy("hops").count().collect())
        depth = max(level_sizes, default=0)
        prev_batch, _ = dependencies.append(
            visited.read(0, 1).withColumn("share", F.lit(0.0)).limit(0)
        )
        for end_hop in reversed(
            range(HOPS_PER_WRITE, depth + HOPS_PER_WRITE, HOPS_PER_WRITE)
        ):
            part = end_hop // HOPS_PER_WRITE
            levels, state = visited.read(part, part + 1), prev_batch.filter(
                hops == end_hop + 1
            )
            for level in range(min(end_hop, depth), end_hop - HOPS_PER_WRITE, -1):
                use_broadcast = level_sizes[level] <= min(
                    _MAX_BROADCAST_FRONTIER, level_sizes.get(level + 1, 0) / 4
                )
                state = _accumulate_dependencies(
                    adjacency, state, levels.filter(hops == level), level, use_broadcast
                )
                state = state.filter(hops <= end_hop)
            prev_batch, _ = dependencies.append(state)
    zero_scores = arcs.filter(~F.col("sends")).select("src", F.lit(0.0))
    by_vertex = (
        dependencies.read().select("id", "share").union(zero_scores).groupBy("id")
    )
    return by_vertex.agg(F.sum("share").alias("betweenness"))


def _build_search_arcs(edges: DataFrame) -> DataFrame:
    """Build arcs keyed by ``sends``: all arcs for a frontier vertex, only the self-loop otherwise."""
    send_flags = F.array_distinct(F.array(F.lit(True), F.col("src") != F.col("dst")))
    return materialize(
        with_self_loops(build_neighbour_arcs(edges)).withColumn(
            "sends", F.explode(send_flags)
        )
    )


def _breadth_first_search(
    adjacency: Adjacency,
    seeds: DataFrame,
    search_keys: Sequence[str],
    value_agg: Column,
    max_hops: int,
) -> AppendOnlyTable:
    """Return every vertex reachable from ``seeds`` with its ``hops``, in one table part per write.

    ``search_keys`` distinguishes concurrent searches, and ``value_agg`` aggregates the last column
    of ``seeds``. In an undirected graph a hop can only revisit the last two levels, so earlier
    levels are never read again.
    """
    value_col = seeds.columns[-1]
    hops = F.col("hops")
    visited = AppendOnlyTable()
    last_batch, _ = visited.append(seeds.distinct().withColumn("hops", F.lit(0)))
    for start_hop in range(0, max_hops + 1, HOPS_PER_WRITE):
        end_hop = min(start_hop + HOPS_PER_WRITE, max_hops + 1)
        state = last_batch.filter(hops >= start_hop - 1).withColumn(
            "sends", hops == start_hop
        )
        for level in range(start_hop, end_hop):
            state = state.filter(hops >= min(level - 1, start_hop + 1))
            messages = adjacency.follow(state).groupBy(
                F.col("dst").alias("id"), *search_keys
            )
            state = messages.agg(
                F.coalesce(_self_loop_value(value_col), value_agg).alias(value_col),
                F.coalesce(_self_loop_value("hops"), F.max(hops) + 1).alias("hops"),
                F.isnull(_self_loop_value("hops")).alias("sends"),
            )
        discovered = state.filter(hops > start_hop).drop("sends")
        last_batch, frontier_size = visited.append(discovered, counted=hops == end_hop)
        if not frontier_size:
            return visited
    raise NotConvergedError(f"Some vertices lie more than {max_hops} hops away")


def _accumulate_dependencies(
    adjacency: Adjacency,
    state: DataFrame,
    receivers: DataFrame,
    level: int,
    use_broadcast: bool,
) -> DataFrame:
    """Add the ``receivers`` at ``level`` to the state, with dependencies from ``level + 1``.

    Vertices at deeper levels are kept only if their dependency (``share``) is positive.
    """
    is_self_loop = F.col("src") == F.col("dst")
    keys = ["id", "origin"]
    sent = adjacency.follow(state.withColumn("sends", F.col("hops") == level + 1))
    messages = sent.filter(~is_self_loop | (F.col("share") > 0)).select(
        F.col("dst").alias("id"),
        "origin",
        F.when(is_self_loop, F.col("hops")).alias("hops"),
        F.when(is_self_loop, F.col("share"))
        .otherwise(F.expr("(1 + share) / paths"))
        .alias("share"),
    )
    if use_broadcast:
        messages = messages.join(
            F.broadcast(receivers.select(*keys, "paths")), keys, "left"
        )
        messages = messages.filter(F.isnotnull("hops") | F.isnotnull("paths")).drop(
            "paths"
        )
    existing_dependency = F.max(F.when(F.isnotnull("hops"), F.col("share")))
    dependency = F.coalesce(
        existing_dependency, F.max("paths") * F.zeroifnull(F.sum("share"))
    )
    return (
        messages.unionByName(receivers, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max("paths").alias("paths"),
            F.max("hops").alias("hops"),
            dependency.alias("share"),
        )
        .filter(F.isnotnull("hops"))
    )


def _self_loop_value(column: str) -> Column:
    """Return the value in a vertex's self-loop message, or null if the vertex was unvisited."""
    return F.max(F.when(F.col("src") == F.col("dst"), F.col(column)))
