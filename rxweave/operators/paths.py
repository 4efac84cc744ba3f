"""Enumeration and counting of short paths from a set of start vertices.

Paths traverse *relationships*, the distinct ordered pairs among the edges. A path may revisit a
vertex but never a relationship. Reciprocal relationships yield separate paths, and a self-loop is
traversed in one direction only. A *move* is a relationship traversed in a specific direction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.graph import Graph, Seeds
from rxweave.model import DRUG
from rxweave.operators.skew import skew_join, lookup
from rxweave.workspace import materialize


class Direction(Enum):
    """The direction in which a hop may traverse a relationship."""

    OUT = "out"
    IN = "in"
    BOTH = "both"


@dataclass(frozen=True)
class Hop:
    """The direction, allowed edge kinds and allowed destination vertex types of one hop.

    ``None`` allows every kind or type.
    """

    direction: Direction = Direction.BOTH
    kinds: tuple[int, ...] | None = None
    types: tuple[int | str, ...] | None = (DRUG,)


DRUG_HOP = Hop()

_MAX_COUNTED_HOPS = 3


def expand_paths(
    graph: Graph,
    seeds: Seeds,
    hops: Sequence[Hop] = (DRUG_HOP, DRUG_HOP),
    min_hops: int | None = None,
) -> DataFrame:
    """Return a ``(hops, nodes)`` row per path matching at least the first ``min_hops`` of ``hops``.

    By default a path must match every hop. ``nodes`` lists its vertex ids in traversal order.
    """
    min_hops = len(hops) if min_hops is None else min_hops
    if not 1 <= min_hops <= len(hops):
        raise ValueError(f"min_hops must lie between 1 and {len(hops)}")
    moves_by_hop = {
        hop: materialize(get_allowed_moves(graph, hop)) for hop in set(hops)
    }
    start_ids = graph.among(seeds).select(F.col("id").alias("src"))
    paths = lookup(moves_by_hop[hops[0]], start_ids, "src", "left_semi").select(
        F.array("src", "dst").alias("nodes"), F.array("relationship").alias("used")
    )
    paths_by_length = []
    for hop in hops[1:]:
        paths = materialize(paths)
        paths_by_length.append(paths)
        paths = (
            skew_join(
                paths.withColumn("src", F.element_at("nodes", -1)),
                moves_by_hop[hop],
                "src",
            )
            .filter(~F.array_contains("used", F.col("relationship")))
            .select(
                F.array_append("nodes", F.col("dst")).alias("nodes"),
                F.array_append("used", F.col("relationship")).alias("used"),
            )
        )
    matching_paths = reduce(DataFrame.union, [*paths_by_length, paths][min_hops - 1 :])
    return matching_paths.select((F.size("nodes") - 1).alias("hops"), "nodes")


def explode_path_vertices(paths: DataFrame) -> DataFrame:
    """Explode each path into one ``id`` row per vertex occurrence."""
    return paths.select(F.explode("nodes").alias("id"))


def get_allowed_moves(graph: Graph, hop: Hop = DRUG_HOP) -> DataFrame:
    """Return ``(src, dst, relationship)`` for every move that ``hop`` allows."""
    edges = (
        graph.edges
        if hop.kinds is None
        else graph.edges.filter(F.col("kind").isin(*hop.kinds))
    )
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    orientations = {
        Direction.OUT: F.array(forward),
        Direction.IN: F.array(backward),
        Direction.BOTH: F.array_distinct(F.array(forward, backward)),
    }[hop.direction]
    relationships = edges.select("src", "dst").distinct()
    moves = relationships.select(F.inline(orientations), forward.alias("relationship"))
    targets = graph.vertices
    if hop.types is not None:
        targets = targets.filter(F.col("type").isin(*hop.types))
    return lookup(moves, targets.select(F.col("id").alias("dst")), "dst", "left_semi")


def count_drug_paths(graph: Graph, seeds: Seeds) -> DataFrame:
    """Return ``(id, hops, paths)`` with exact counts of 1- to 3-hop drug paths from each seed.

    Paths are not enumerated. The count for each length is the sum of the neighbours' counts for
    the previous length, minus the walks that would reuse the first relationship.
    """
    moves, out_degrees = _get_drug_moves(graph)
    # A walk can only return to a drug, so subtract the backtracking move only for drug sources.
    backtrack = F.col("from_drug").cast("int")
    moves_with_degrees = lookup(
        moves, out_degrees.withColumnRenamed("id", "dst"), "dst", "left"
    ).fillna(0)
    # Walks that reuse the first relationship on hop 3, after a self-loop or reciprocal relationship.
    retraced = F.when(
        F.col("src") != F.col("dst"), F.col("loops") + F.col("ways") - 1
    ).otherwise(0)
    short_path_counts = materialize(
        moves_with_degrees.groupBy(F.col("src").alias("id")).agg(
            F.sum("ways").alias("one"),
            F.sum(F.col("ways") * (F.col("choices") - backtrack)).alias("two"),
            (
                F.max(backtrack) * F.sum("ways") * (F.sum("ways") - 1)
                + F.sum(backtrack * F.col("ways") * retraced)
            ).alias("repeating"),
        )
    )
    start_ids = graph.among(seeds).select("id")
    first_moves = lookup(moves, start_ids.toDF("src"), "src", "left_semi")
    walk_counts = (
        lookup(
            first_moves,
            short_path_counts.select(F.col("id").alias("dst"), "two"),
            "dst",
        )
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum(F.col("ways") * F.col("two")).alias("walks"))
    )
    counts = (
        start_ids.join(short_path_counts, "id", "left")
        .join(walk_counts, "id", "left")
        .fillna(0)
    )
    counts_by_length = F.array("one", "two", F.col("walks") - F.col("repeating"))
    return counts.select(
        "id", F.posexplode(counts_by_length).alias("hops", "paths")
    ).withColumn("hops", F.col("hops") + 1)


def count_positions(
    graph: Graph,
    seeds: Seeds,
    hop: Hop = DRUG_HOP,
    min_hops: int = 2,
    max_hops: int = 2,
) -> DataFrame:
    """Count each vertex's occurrences on paths of ``min_hops`` to ``max_hops`` hops.

    Returns ``(id, positions)``, omitting vertices that never occur. This is equivalent to counting
    the rows of :func:`explode_path_vertices` by ``id``. Up to three hops, the cost is linear in the
    number of edges: non-backtracking walks are counted per move, and the few that reuse a
    relationship are subtracted. Longer paths have no such formula and are enumerated.
    """
    if not 1 <= min_hops <= max_hops:
        raise ValueError(f"min_hops must lie between 1 and {max_hops}")
    if max_hops > _MAX_COUNTED_HOPS:
        path_vertices = explode_path_vertices(
            expand_paths(graph, seeds, [hop] * max_hops, min_hops)
        )
        return path_vertices.groupBy("id").agg(F.count("*").alias("positions"))

    moves = materialize(get_allowed_moves(graph, hop))
    first_moves = lookup(
        moves, graph.among(seeds).select("id").toDF("src"), "src", "left_semi"
    )
    prefix_counts = [first_moves.withColumn("walks", F.lit(1).cast("bigint"))]
    for _ in range(1, max_hops):
        prefix_counts[-1] = materialize(prefix_counts[-1])
        prefix_counts.append(
            _sum_adjacent_moves(moves, prefix_counts[-1], "src", "walks").filter(
                F.col("walks") > 0
            )
        )

    # Backward pass: starting from the last hop, count the suffixes that can complete each walk.
    base_count = F.lit(1).alias("endings")
    level = prefix_counts[-1].select("*", base_count)
    suffix_counts = moves.select("*", base_count)
    counts = []
    for depth in range(max_hops, 0, -1):
        if depth < max_hops:
            level = _sum_adjacent_moves(
                prefix_counts[depth - 1], suffix_counts, "dst", "endings"
            )
            level = suffix_counts = level.withColumn(
                "endings", F.col("endings") + int(depth >= min_hops)
            )
        endpoints = F.explode(F.array("src", "dst")) if depth == 1 else F.col("dst")
        counts.append(level.select(endpoints, F.col("walks") * F.col("endings")))
    if max_hops == _MAX_COUNTED_HOPS:
        counts.append(
            explode_path_vertices(
                _find_retracing_walks(prefix_counts[0], moves)
            ).withColumn("less", F.lit(-1))
        )
    grouped = reduce(DataFrame.union, counts).toDF("id", "positions").groupBy("id")
    return grouped.agg(F.sum("positions").alias("positions")).filter(
        F.col("positions") > 0
    )


def _sum_adjacent_moves(
    moves: DataFrame, weighted_moves: DataFrame, endpoint: str, weight_col: str
) -> DataFrame:
    """For each move, sum the weights of moves adjacent at ``endpoint`` on other relationships."""
    opposite_endpoint = F.col("dst" if endpoint == "src" else "src").alias(endpoint)
    adjacent = weighted_moves.select(
        opposite_endpoint, "relationship", F.col(weight_col).alias("same")
    )
    totals = adjacent.groupBy(endpoint).agg(F.sum("same").alias("total"))
    joined = lookup(
        lookup(moves, totals, endpoint, "left"),
        adjacent,
        [endpoint, "relationship"],
        "left",
    )
    return joined.select(
        *moves.columns, (F.zeroifnull("total") - F.zeroifnull("same")).alias(weight_col)
    )


def _find_retracing_walks(first_moves: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the ``nodes`` of non-backtracking 3-hop walks that reuse their first relationship."""
    first_and_last = first_moves.join(
        moves.toDF("third", "last", "relationship"), "relationship"
    )
    walks = first_and_last.join(moves.toDF("dst", "third", "between"), ["dst", "third"])
    non_backtracking = walks.filter(F.col("between") != F.col("relationship"))
    return non_backtracking.select(
        F.array("src", "dst", "third", "last").alias("nodes")
    )


def _get_drug_moves(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Return moves to drugs ``(src, dst, ways, from_drug)`` and out-degrees ``(id, choices, loops)``."""
    move_counts = (
        get_allowed_moves(graph).groupBy("src", "dst").agg(F.count("*").alias("ways"))
    )
    is_drug = F.col("type").eqNullSafe(DRUG).alias("from_drug")
    sources = graph.vertices.select(F.col("id").alias("src"), is_drug)
    moves = materialize(lookup(move_counts, sources, "src"))
    out_degrees = moves.groupBy(F.col("src").alias("id")).agg(
        F.sum("ways").alias("choices"),
        F.count_if(F.col("src") == F.col("dst")).alias("loops"),
    )
    return moves, out_degrees
