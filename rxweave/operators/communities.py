"""Community detection by label propagation or modularity optimization."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from rxweave.errors import NotConvergedError
from rxweave.functions.hashing import uniform
from rxweave.operators.edges import build_neighbour_arcs, with_self_loops
from rxweave.operators.iteration import MAX_STEPS, Adjacency, BucketedCounters, repeat
from rxweave.operators.skew import lookup, min_task_rows
from rxweave.workspace import IterationStateTable, materialize

LABEL_PROPAGATION_STEPS = 10

# Modularity changes below this threshold can be caused by floating-point summation order alone.
_FLOAT_TOLERANCE = 1e-12

# Up to this many proposed moves, the set of affected communities is small enough to broadcast.
_MAX_BROADCAST_MOVES = 250_000

# A vertex is sharded if its degree exceeds a bucket's total weight divided by this value.
_SHARDS_PER_BUCKET = 4

# A community's volume is broadcast if it exceeds the total weight divided by this value.
_MAX_LARGE_COMMUNITIES = 2000


def propagate_labels(
    edges: DataFrame, steps: int = LABEL_PROPAGATION_STEPS
) -> DataFrame:
    """Return ``(id, community)`` after a fixed number of synchronous label propagation steps.

    Each vertex starts with its id as its label and adopts the most frequent label among itself and
    its neighbours. Ties go to the highest label.
    """
    arcs = materialize(with_self_loops(build_neighbour_arcs(edges)))
    with Adjacency(arcs) as adjacency:

        def update_labels(labels: DataFrame) -> DataFrame:
            votes = (
                adjacency.follow(labels)
                .groupBy(F.col("dst").alias("id"), "community")
                .count()
            )
            top_label = F.max(F.struct("count", "community"))["community"]
            return votes.groupBy("id").agg(top_label.alias("community"))

        initial_labels = arcs.filter(F.col("src") == F.col("dst")).toDF(
            "id", "community"
        )
        return repeat(initial_labels, update_labels, steps)


@dataclass(frozen=True)
class CommunityPartition:
    """The ``(id, community)`` assignments of all vertices and the resulting modularity."""

    members: DataFrame
    modularity: float


@dataclass(frozen=True)
class _LouvainLevel(CommunityPartition):
    """A partition plus the next level's arcs, with each community contracted to one vertex."""

    contracted: DataFrame


def build_louvain_hierarchy(
    edges: DataFrame, max_sweeps: int = MAX_STEPS
) -> list[CommunityPartition]:
    """Return nested partitions of the non-isolated vertices, from finest to coarsest.

    Implements the Louvain method (Blondel et al., 2008) with synchronous vertex moves. Each level
    runs sweeps until modularity stops improving, then contracts each community to one vertex of the
    next level. Stops when a level yields no improvement. Raises :class:`NotConvergedError` if a
    level needs more than ``max_sweeps`` sweeps.
    """
    arcs = _with_degrees(
        build_neighbour_arcs(edges).withColumn("weight", F.lit(1).cast("bigint"))
    )
    total_weight = float(arcs.agg(F.sum("weight")).first()[0] or 1)
    level = _run_local_moving(arcs, total_weight, max_sweeps)
    levels = [CommunityPartition(level.members, level.modularity)]
    while True:
        level = _run_local_moving(level.contracted, total_weight, max_sweeps)
        if level.modularity <= levels[-1].modularity + _FLOAT_TOLERANCE:
            return levels
        prev_members = levels[-1].members.toDF("id", "part")
        members = lookup(
            prev_members, level.members.toDF("part", "community"), "part"
        ).drop("part")
        levels.append(CommunityPartition(materialize(members), level.modularity))


def relabel_communities(members: DataFrame, *group_cols: str) -> DataFrame:
    """Label each community with its lowest vertex id and add its ``size``, per ``group_cols``."""
    keys = [*group_cols, "community"]
    stats = members.groupBy(*keys).agg(
        F.min("id").alias("lowest"), F.count("*").alias("size")
    )
    return (
        lookup(members, stats, keys)
        .withColumn("community", F.col("lowest"))
        .drop("lowest")
    )


def _with_degrees(arcs: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Add the weighted degree of ``dst`` to symmetric weighted arcs, computing it if not provided.

    Every vertex gets a zero-weight self-loop; its internal weight counts only towards its degree.
    """
    degrees = arcs.groupBy("dst").sum("weight") if degrees is None else degrees
    # Match the lookup's null filter so that both uses of the degrees share one shuffle.
    degrees = degrees.toDF("dst", "dst_degree").dropna(subset="dst")
    self_loops = degrees.withColumns({"src": F.col("dst"), "weight": F.lit(0)})
    return materialize(
        lookup(arcs.filter("src != dst"), degrees, "dst").unionByName(self_loops)
    )


def _run_local_moving(
    arcs: DataFrame, total_weight: float, max_sweeps: int
) -> _LouvainLevel:
    """Move vertices to their highest-gain communities until modularity stops improving.

    Vertices that choose each other's community would oscillate, so a move to a smaller community
    is applied with half the probability. Concurrent moves can still fail to improve modularity.
    Such a sweep is rolled back and ends the level, unless it was the first, which is retried with
    fewer moves.

    Per-vertex counters track ``pull``, the total arc weight from each community. They are
    initialized after the first moves, since before that they would only duplicate the arcs. From
    then on, only vertices that move send messages.
    """
    current = F.col("current")
    best = F.col("best")
    is_self_loop = F.col("src") == F.col("dst")
    vertices = (
        arcs.filter(is_self_loop).select("src", "dst_degree").toDF("id", "degree")
    )
    internal_weight = F.when(is_self_loop, F.col("dst_degree")).otherwise(
        -F.col("weight")
    )
    self_loop_weight = arcs.agg(F.sum(internal_weight)).first()[0] or 0
    singletons = vertices.toDF("community", "volume").withColumn(
        "inside", F.lit(0).cast("bigint")
    )
    stats_tables = [IterationStateTable(), IterationStateTable()]
    proposal_table = IterationStateTable()
    modularities = []
    move_rate = 1.0
    communities = None
    affected = None
    moves = None
    adjacency = Adjacency(arcs)
    shard_weight = total_weight / (_SHARDS_PER_BUCKET * adjacency.partitions)
    shards = F.ceil(
        F.col("degree") / max(shard_weight, min_task_rows(arcs.sparkSession))
    )
    bucket_cols = ["id", "shard"]
    keys = ["degree", "community"]
    with adjacency, BucketedCounters(
        bucket_cols, keys, ["pull", "own"], adjacency.partitions
    ) as counters:

        def apply_moves(
            batch: DataFrame, source: str | Column, target: str | Column
        ) -> None:
            messages = _build_move_messages(
                adjacency, batch.select("id", source, target), shards
            )
            counters.add(messages, partial(_compute_weight_deltas, shards=shards))

        for sweep in range(max_sweeps):
            stats = (
                _update_community_stats(counters, communities, affected)
                if sweep
                else singletons
            )
            stats, totals = _materialize_community_stats(
                stats, stats_tables[len(modularities) % 2]
            )
            excess_weight = (
                self_loop_weight + totals["inside"] - totals["squares"] / total_weight
            )
            if (
                not modularities
                or excess_weight / total_weight > modularities[-1] + _FLOAT_TOLERANCE
            ):
                modularities.append(excess_weight / total_weight)
                if sweep:
                    candidates = _get_move_candidates(
                        counters, stats, affected, shards, total_weight
                    )
                else:
                    candidates = _get_initial_candidates(adjacency, vertices)
                proposals, proposal_count = _propose_moves(
                    candidates, total_weight, proposal_table
                )
                communities, affected, converged = stats, None, not proposal_count
                if adjacency.partitions > 1 and proposal_count <= _MAX_BROADCAST_MOVES:
                    affected_id = F.explode(
                        F.array(current["community"], best["community"])
                    )
                    affected = F.broadcast(
                        proposals.select(affected_id.alias("stirred")).distinct()
                    )
            elif move_count := moves.count():
                apply_moves(moves, "best.community", "current.community")
                move_rate, converged = (
                    move_rate / 2,
                    len(modularities) > 1 or move_count == 1,
                )
            if converged and len(modularities) == 1:
                return _LouvainLevel(
                    vertices.selectExpr("id", "id AS community"), modularities[0], arcs
                )
            if converged:
                members = counters.read(
                    lambda deltas: deltas.filter("own != 0")
                ).filter("own = 1")
                members = materialize(members.select("id", "community"))
                return _LouvainLevel(
                    members,
                    modularities[-1],
                    _contract_communities(counters, members, communities),
                )
            move_probability = F.when(best > current, move_rate).otherwise(
                move_rate / 2
            )
            # A string seed is not inlined in the generated code, so every sweep can reuse that code.
            moves = proposals.filter(uniform("id", seed=str(sweep)) < move_probability)
            if sweep:
                apply_moves(moves, "current.community", "best.community")
            else:
                initial_moves = vertices.join(moves.hint("merge"), "id", "left")
                apply_moves(
                    initial_moves, F.lit(None), F.coalesce("best.community", "id")
                )
    raise NotConvergedError(f"Modularity was still rising after {max_sweeps} sweeps")


def _build_move_messages(
    adjacency: Adjacency, moves: DataFrame, shards: Column
) -> DataFrame:
    """Build one message per arc for each ``(id, old, new)`` move; ``old`` is initially null.

    A hub's counters are split by community into ``shards``, so a message can go to two shards.
    """
    is_self_loop = F.col("src") == F.col("dst")
    old_shard = _shard(F.coalesce("old", "new"), shards)
    new_shard = _shard("new", shards)
    shard = F.explode(
        F.when(old_shard == new_shard, F.array(new_shard)).otherwise(
            F.array(old_shard, new_shard)
        )
    )
    messages = adjacency.follow(moves.toDF("id", "old", "new"))
    messages = messages.select(
        "dst", "dst_degree", "old", "new", "weight", is_self_loop.cast("int")
    )
    return messages.toDF("id", "degree", "old", "new", "weight", "own").withColumn(
        "shard", shard
    )


def _compute_weight_deltas(heard: DataFrame, shards: Column) -> DataFrame:
    """Convert the move messages in ``heard`` to counter deltas for the old and new communities."""
    signed_community = F.explode(F.create_map(F.lit(-1), "old", F.lit(1), "new")).alias(
        "sign", "community"
    )
    in_shard = F.isnotnull("community") & (
        _shard("community", shards) == F.col("shard")
    )
    deltas = {
        "pull": F.col("sign") * F.col("weight"),
        "own": F.col("sign") * F.col("own"),
    }
    return heard.select("*", signed_community).filter(in_shard).withColumns(deltas)


def _shard(community: str | Column, shards: Column) -> Column:
    return F.pmod(F.hash(community), shards)


def _update_community_stats(
    counters: BucketedCounters, prev_stats: DataFrame, affected: DataFrame | None
) -> DataFrame:
    """Compute each community's ``volume`` and internal arc weight (``inside``).

    If ``affected`` is given, recompute only those communities and reuse ``prev_stats`` for the rest.
    """
    is_affected = F.col("community") == F.col("stirred")
    sums = [F.sum("degree").alias("volume"), F.sum("pull").alias("inside")]
    if affected is None:
        return counters.read().filter("own = 1").groupBy("community").agg(*sums)
    affected_counters = counters.read(
        lambda deltas: deltas.join(affected, is_affected, "left_semi")
    )
    updated_stats = affected_counters.filter("own = 1").groupBy("community").agg(*sums)
    return updated_stats.union(prev_stats.join(affected, is_affected, "left_anti"))


def _materialize_community_stats(
    communities: DataFrame, table: IterationStateTable
) -> tuple[DataFrame, dict]:
    """Materialize the community statistics and return them with their observed totals."""
    observation = Observation()
    observed = communities.observe(
        observation,
        F.zeroifnull(F.sum("inside")).alias("inside"),
        F.zeroifnull(F.sum(F.pow("volume", 2))).alias("squares"),
    )
    return table.advance(observed), observation.get


def _get_initial_candidates(adjacency: Adjacency, vertices: DataFrame) -> DataFrame:
    """Derive candidate moves for singleton communities from the arcs, keeping their partitioning."""
    return adjacency.follow(vertices).select(
        F.col("src").alias("id"),
        "degree",
        F.col("dst").alias("community"),
        F.col("weight").alias("pull"),
        (F.col("src") == F.col("dst")).alias("own"),
        F.col("dst_degree").alias("volume"),
    )


def _get_move_candidates(
    counters: BucketedCounters,
    communities: DataFrame,
    affected: DataFrame | None,
    shards: Column,
    total_weight: float,
) -> DataFrame:
    """Return the counters needed to find every vertex's best move, joined with community volumes.

    Each gain is bounded using the exact volumes of large communities and a volume limit for the
    rest. A candidate is pruned if its upper bound is below another's lower bound. A vertex adjacent
    to no ``affected`` community can be skipped: it had no better move and its gains are unchanged.
    """

    def filter_affected(deltas: DataFrame) -> DataFrame:
        flagged = deltas.join(affected, F.col("community") == F.col("stirred"), "left")
        return flagged.filter(F.isnotnull("stirred") | (shards > 1))

    volume_threshold = total_weight / _MAX_LARGE_COMMUNITIES
    volumes = communities.drop("inside")
    large_volumes = F.broadcast(volumes.filter(F.col("volume") > volume_threshold))
    candidates = (
        counters.read() if affected is None else counters.around(filter_affected)
    )
    candidates = candidates.withColumn("own", F.col("own") == 1).join(
        large_volumes, "community", "left"
    )
    is_current = F.col("own")
    window = Window.partitionBy("id", "shard")
    max_gain = _modularity_gain(total_weight)
    min_gain = _modularity_gain(total_weight, unknown_volume=volume_threshold)
    max_move_gain = F.when(
        is_current, F.max(F.when(~is_current, max_gain)).over(window)
    ).otherwise(max_gain)
    is_viable = (max_move_gain >= F.max(min_gain).over(window)) | is_current & (
        shards > 1
    )
    candidates = (
        candidates.withColumn("open", is_viable).filter("open").drop("open", "shard")
    )
    # Use a sort-merge join, since a broadcast would collect all volumes again in every sweep.
    return lookup(candidates.drop("volume"), volumes.hint("merge"), "community")


def _modularity_gain(total_weight: float, unknown_volume: float = 0.0) -> Column:
    """Return the modularity gain of assigning a vertex to a community, up to a constant factor."""
    others_volume = F.col("volume") - F.when(F.col("own"), F.col("degree")).otherwise(0)
    others_volume = F.coalesce(others_volume, F.lit(unknown_volume))
    return F.col("pull") * total_weight - F.col("degree") * others_volume


def _propose_moves(
    candidates: DataFrame, total_weight: float, table: IterationStateTable
) -> tuple[DataFrame, int]:
    """Materialize and count the vertices whose ``best`` community is not their ``current`` one.

    Both columns are ``(volume, community)`` structs.
    """
    best = F.max(F.struct(_modularity_gain(total_weight), "own", "community", "volume"))
    best_moves = candidates.groupBy("id").agg(
        F.struct(*[best[name].alias(name) for name in ("volume", "community")]).alias(
            "best"
        ),
        F.max(F.when(F.col("own"), F.struct("volume", "community"))).alias("current"),
    )
    observation = Observation()
    proposals = best_moves.filter("best != current").observe(
        observation, F.count("*").alias("rows")
    )
    return table.advance(proposals), observation.get["rows"]


def _contract_communities(
    counters: BucketedCounters, members: DataFrame, communities: DataFrame
) -> DataFrame:
    """Build the arcs between communities by summing their members' external arc weights."""
    external_weights = (
        counters.read()
        .filter("own = 0")
        .select("id", F.col("community").alias("src"), "pull")
    )
    by_pair = lookup(external_weights, members.toDF("id", "dst"), "id").groupBy(
        "src", "dst"
    )
    return _with_degrees(
        by_pair.agg(F.sum("pull").alias("weight")), communities.drop("inside")
    )
