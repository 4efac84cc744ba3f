"""Exact top-k destinations of three-step walks, without enumerating every walk.

Summed walk weights are a product of three sparse matrices, of which only the top k entries per row
are needed. The middle matrix is multiplied into the outer two. Each hub's destinations are then
scanned by descending weight until no remaining one can enter the top k, and the scan is shared by
all rows with the same hub profile.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.concurrency import run_concurrently
from rxweave.functions.hashing import set_signature
from rxweave.operators.ranking import rank_within, top_k
from rxweave.operators.skew import (
    Salting,
    Workload,
    repeat_rows,
    skew_join,
    get_hub_threshold,
    lookup,
    with_group_size,
)
from rxweave.workspace import materialize

# Multiplier applied to the hub scan depth while a source's top k is still unconfirmed.
_DEPTH_GROWTH_FACTOR = 4

# Maximum number of walks that one task can aggregate and rank in memory.
_MAX_WALKS_PER_TASK = 2_000_000


def find_top_walk_destinations(
    steps: tuple[DataFrame, DataFrame, DataFrame], excluded: DataFrame, k: int
) -> DataFrame:
    """Return ``(src, dst, weight, rank_no)`` for each source's top ``k`` destinations by weight.

    Each of the ``steps`` must have distinct ``(src, dst)`` with a positive integer ``weight``; a
    walk's weight is the product of its step weights. The distinct ``(src, dst)`` pairs in
    ``excluded`` are filtered out, and ties are broken by lowest destination id. All inputs should
    be cheap to read or materialized.
    """
    inbound, outbound = _merge_middle_step(*steps)
    into_hubs = materialize(_find_steps_into_hubs(inbound, outbound))
    if into_hubs.isEmpty():
        return _rank_all_walks(inbound, outbound, excluded, k)
    into_non_hubs = materialize(inbound.join(into_hubs, ["src", "dst"], "left_anti"))
    hubs = into_hubs.select(F.col("dst").alias("src")).distinct()
    hub_outbound = rank_within(
        lookup(outbound, hubs, "src", "left_semi"),
        "src",
        [F.desc("weight"), "dst"],
        "rank",
    ).select(
        F.col("src").alias("hub"), "dst", F.col("weight").alias("from_hub"), _place()
    )
    hub_inbound = into_hubs.toDF("src", "hub", "into_hub", "width")
    weights = _add_hub_walks(
        _compose_steps(into_non_hubs, outbound), hub_inbound, hub_outbound, excluded, k
    )
    allowed = weights.join(excluded, ["src", "dst"], "left_anti")
    return top_k(allowed, "src", [F.desc("weight"), "dst"], k)


def build_unit_weight_steps(
    pairs: DataFrame, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Convert two columns to ``(src, dst, weight)`` steps with weight 1."""
    return pairs.select(src, dst, F.lit(1).cast("bigint")).toDF("src", "dst", "weight")


def _join_steps(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one ``(src, dst, weight)`` row per two-step walk."""
    joined = skew_join(
        first.toDF("src", "via", "w1"), second.toDF("via", "dst", "w2"), "via"
    )
    return joined.select("src", "dst", (F.col("w1") * F.col("w2")).alias("weight"))


def _compose_steps(first: DataFrame, second: DataFrame) -> DataFrame:
    """Sum two-step walk weights per ``(src, dst)``, i.e. compute the sparse matrix product."""
    return (
        _join_steps(first, second)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def _rank_all_walks(
    inbound: DataFrame, outbound: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Aggregate, filter and rank destinations with a single shuffle of the walks by source.

    Skewed sources are sharded by destination, and the per-shard top ``k`` results are merged.
    """
    with_fan_out = lookup(
        inbound, outbound.groupBy("src").count().toDF("dst", "ways_out"), "dst"
    )
    walk_counts = (
        with_fan_out.dropna(subset="src")
        .groupBy("src")
        .agg(F.sum("ways_out").alias("walks"))
    )
    workload = Workload.measure(walk_counts, F.col("walks"))
    order = [F.desc("weight"), "dst"]
    exclusions = (
        excluded.select("src", "dst").dropna().withColumn("weight", F.lit(None))
    )
    walks = _join_steps(inbound, outbound).union(exclusions)
    keys = ["src"]
    if workload.pieces:
        walks = walks.withColumn("shard", Salting.of("src", workload).shard_by("dst"))
        keys.append("shard")
    allowed = (
        walks.repartition(
            max(workload.partitions, math.ceil(workload.total / _MAX_WALKS_PER_TASK)),
            *keys,
        )
        .groupBy(*keys, "dst")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_or(F.isnull("weight")).alias("banned"),
        )
        .filter(~F.col("banned"))
    )
    if workload.pieces:
        allowed = top_k(allowed, keys, order, k)
    return top_k(allowed.select("src", "dst", "weight"), "src", order, k)


def _merge_middle_step(
    first: DataFrame, middle: DataFrame, last: DataFrame
) -> list[DataFrame]:
    """Reduce three steps to an equivalent inbound and outbound step that join on junction ids.

    Each middle edge is merged with its incoming or its outgoing edges, whichever are fewer.
    """
    with_degrees = lookup(
        middle, first.groupBy("dst").count().toDF("src", "ways_in"), "src"
    )
    with_degrees = lookup(
        with_degrees, last.groupBy("src").count().toDF("dst", "ways_out"), "dst"
    )
    with_degrees = materialize(with_degrees)
    merge_with_first = F.col("ways_in") <= F.col("ways_out")

    def build_inbound() -> DataFrame:
        first_two = _compose_steps(
            first, with_degrees.filter(merge_with_first).select(*middle.columns)
        )
        return materialize(
            _tag_junction(first, "dst", 1).union(_tag_junction(first_two, "dst", 2))
        )

    def build_outbound() -> DataFrame:
        last_two = _compose_steps(
            with_degrees.filter(~merge_with_first).select(*middle.columns), last
        )
        return materialize(
            _tag_junction(last_two, "src", 1).union(_tag_junction(last, "src", 2))
        )

    return run_concurrently(first.sparkSession, build_inbound, build_outbound)


def _tag_junction(steps: DataFrame, endpoint: str, after_step: int) -> DataFrame:
    """Prefix an endpoint id with its position in the walk, as one id may occur at both positions."""
    return steps.withColumn(endpoint, F.concat_ws(":", F.lit(after_step), endpoint))


def _find_steps_into_hubs(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Return steps into hubs (junctions with enough walks to fill a task), with hub out-degree."""
    threshold = get_hub_threshold(inbound.sparkSession)
    out_degrees = outbound.groupBy("src").count().toDF("dst", "ways_out")
    high_fan_out = lookup(
        inbound, out_degrees.filter(F.col("ways_out") > threshold), "dst"
    )
    walk_count = F.col("ways_in").cast("double") * F.col("ways_out")
    return (
        with_group_size(high_fan_out, "dst", "ways_in")
        .filter(walk_count > threshold**2)
        .drop("ways_in")
    )


def _add_hub_walks(
    weights: DataFrame,
    hub_inbound: DataFrame,
    hub_outbound: DataFrame,
    excluded: DataFrame,
    k: int,
) -> DataFrame:
    """Add the walks through hubs to ``weights`` for every top-``k`` candidate destination.

    A source's profile is its weight into each hub. A destination reached only through hubs is a
    candidate only if it is in the profile's top ``k + n``, where the source has ``n`` exclusions.
    """
    # With a single hub, the inbound weight does not affect the ranking of destinations.
    profile = F.when(F.count("*") == 1, set_signature("hub"))
    profile = profile.otherwise(set_signature("hub", "into_hub")).alias("profile")
    sources = (
        hub_inbound.groupBy("src")
        .agg(profile)
        .join(excluded.groupBy("src").count(), "src", "left")
    )
    sources = materialize(
        sources.select("src", "profile", (k + F.zeroifnull("count")).alias("need"))
    )
    representatives = sources.groupBy("profile").agg(
        F.min("src").alias("src"), F.max("need").alias("need")
    )

    top_destinations = _find_top_hub_destinations(
        materialize(representatives.drop("profile")), hub_inbound, hub_outbound
    )
    ranked = rank_within(top_destinations, "src", [F.desc("weight"), "dst"], "rank")
    top_by_profile = lookup(ranked, representatives, "src").select(
        "profile", _place(), "dst"
    )
    top_by_source = lookup(
        repeat_rows(sources, F.col("need"), "place"),
        top_by_profile,
        ["profile", "place"],
    )
    candidates = materialize(
        weights.join(top_by_source.select("src", "dst"), ["src", "dst"], "full")
    )
    all_weights = _sum_hub_walk_weights(
        candidates, hub_inbound, hub_outbound
    ).unionByName(candidates)
    return all_weights.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _find_top_hub_destinations(
    sources: DataFrame, hub_inbound: DataFrame, hub_outbound: DataFrame
) -> DataFrame:
    """Return ``(src, dst, weight)`` for at least each source's top ``need`` destinations via hubs.

    Uses the threshold algorithm (Fagin, Lotem and Naor, "Optimal aggregation algorithms for
    middleware", 2001). An unscanned destination's weight is bounded by the sum over each hub's next
    unscanned entry, and can equal that bound only if its id is at least the largest of their ids.
    Destinations that rank ahead of this threshold are confirmed.
    """
    weight, bound = F.col("weight"), F.col("bound")
    is_confirmed = (
        F.isnull(bound) | (weight > bound) | (weight == bound) & F.expr("dst <= tie")
    )
    results = []
    sources = sources.withColumn("depth", 2 * F.col("need"))
    while True:
        active_steps = lookup(hub_inbound, sources, "src")
        positions = repeat_rows(active_steps, F.least("depth", "width"), "place")
        scanned = (
            lookup(positions, hub_outbound, ["hub", "place"])
            .select("src", "dst")
            .distinct()
        )
        next_entries = lookup(
            active_steps.withColumnRenamed("depth", "place"),
            hub_outbound,
            ["hub", "place"],
        )
        bounds = next_entries.groupBy("src").agg(
            _walk_weight("bound"), F.max("dst").alias("tie")
        )
        scored = _sum_hub_walk_weights(materialize(scanned), hub_inbound, hub_outbound)
        confirmed = materialize(
            lookup(scored, bounds, "src", "left").filter(is_confirmed)
        )

        with_counts = sources.join(confirmed.groupBy("src").count(), "src", "left")
        incomplete = with_counts.filter(F.zeroifnull("count") < F.col("need")).drop(
            "count"
        )
        next_sources = incomplete.withColumn(
            "depth", F.col("depth") * _DEPTH_GROWTH_FACTOR
        )
        sources = materialize(next_sources.join(bounds, "src", "left_semi"))
        results.append(
            lookup(confirmed, sources, "src", "left_anti").select(
                "src", "dst", "weight"
            )
        )
        if sources.isEmpty():
            return reduce(DataFrame.union, results)


def _sum_hub_walk_weights(
    pairs: DataFrame, hub_inbound: DataFrame, hub_outbound: DataFrame
) -> DataFrame:
    """Sum the weights of walks through hubs for each ``(src, dst)`` pair that has any."""
    pair_hubs = skew_join(pairs.select("src", "dst"), hub_inbound, "src")
    return (
        lookup(pair_hubs, hub_outbound, ["hub", "dst"])
        .groupBy("src", "dst")
        .agg(_walk_weight("weight"))
    )


def _walk_weight(name: str) -> Column:
    return F.sum(F.col("into_hub") * F.col("from_hub")).alias(name)


def _place() -> Column:
    return (F.col("rank") - 1).alias("place")
