"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from rxweave.functions import registers
from rxweave.functions.codes import has_codes
from rxweave.functions.times import month_start
from rxweave.operators.edges import (
    build_neighbour_arcs,
    count_neighbours,
    with_self_loops,
)
from rxweave.operators.iteration import Adjacency, repeat
from rxweave.operators.ranking import with_dense_index
from rxweave.operators.skew import lookup
from rxweave.workspace import IterationStateTable, materialize

# HyperLogLog sizes as powers of two: 16 KB for a standard error of 0.8%, and 2 KB for 2.3%.
MONTH_SKETCH_BITS = 14
BALL_SKETCH_BITS = 11

# Number of intermediate groups used to merge per-task frequent-item sketches before the final merge.
_MERGE_GROUPS = 64

# Number of highest-degree vertices whose ball sketches are sent to every task instead of shuffled.
SHARED_HUBS = 4

_MASK_BITS = 63


def monthly_summaries(interactions: DataFrame) -> DataFrame:
    """Return the report count and HLL sketches of drugs and drug pairs per month received."""
    drug1_sketch, drug2_sketch, pair_sketch = (
        F.hll_sketch_agg(F.xxhash64(*columns), MONTH_SKETCH_BITS)
        for columns in (["drug1"], ["drug2"], ["drug1", "drug2"])
    )
    return (
        interactions.filter(has_codes("drug1", "drug2"))
        .groupBy(month_start("received_at").alias("month_start"))
        .agg(
            F.count("*").alias("reports"),
            F.hll_union(drug1_sketch, drug2_sketch).alias("drugs"),
            pair_sketch.alias("pairs"),
        )
    )


def compute_cumulative_totals(summaries: DataFrame) -> DataFrame:
    """Compute cumulative month-end totals from summaries with one row per month."""
    cumulative_window = Window.orderBy("month_start")
    return summaries.select(
        "month_start",
        F.sum("reports").over(cumulative_window).alias("reports"),
        F.hll_sketch_estimate(F.hll_union_agg("drugs").over(cumulative_window)).alias(
            "drugs"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("pairs").over(cumulative_window)).alias(
            "pairs"
        ),
    )


def find_heavy_hitters(items: DataFrame, one_in: int = 500) -> DataFrame:
    """Return ``(item, count, total)`` for the most frequent values of the ``item`` column.

    A single pass finds every item with a relative frequency of at least ``1 / one_in``, and none
    below half of that. A sketch with n counters has an error of at most 3.5 / n of the row count,
    and is sized to keep that error below the margin between the cutoff and either bound.
    """
    num_counters = 20 * one_in
    bucketed_items = items.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = bucketed_items.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(item, {num_counters})").alias("summary"),
        F.count("*").alias("rows"),
    )
    # Combining zero sketches fails, so group by a constant to produce no groups on empty input.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(summary, {num_counters})").alias("summary"),
        F.sum("rows").alias("total"),
    )
    top_items = F.expr(f"approx_top_k_estimate(summary, {2 * one_in})")
    min_count = 0.75 * F.col("total") / one_in
    return merged.select(F.inline(top_items), "total").filter(
        F.col("count") >= min_count
    )


def estimate_two_hop_reach(edges: DataFrame) -> DataFrame:
    """Return ``(id, partners, reach)``; ``reach`` estimates the other vertices within two hops.

    A hub sends each neighbour a single sketch instead of its full adjacency list.
    """
    arcs = materialize(with_self_loops(build_neighbour_arcs(edges)))
    degree = F.count("*") - 1
    estimate = F.hll_sketch_estimate(F.hll_union_agg("ball")) - 1
    return (
        lookup(
            arcs, _build_one_hop_sketches(arcs).withColumnRenamed("id", "src"), "src"
        )
        .groupBy(F.col("dst").alias("id"))
        .agg(degree.alias("partners"), F.greatest(estimate, degree).alias("reach"))
    )


def estimate_neighbourhood_function(
    edges: DataFrame, max_hops: int = 8, shared_hubs: int = SHARED_HUBS
) -> DataFrame:
    """Return ``(hops, pairs)``: the estimated number of ordered vertex pairs within each distance.

    Each vertex keeps a sketch of its ball and merges its neighbours' sketches at every hop (Boldi,
    Rosa and Vigna, "HyperANF", 2011). The one-hop count is exact.

    A ball of radius r at distance d from a hub contains the hub's ball of radius r - d, so only
    registers that exceed those of the hubs are shuffled and stored. The estimates do not depend on
    ``shared_hubs``.
    """
    arcs = with_self_loops(build_neighbour_arcs(edges))
    if dict(arcs.dtypes)["src"] != "bigint":
        arcs = arcs.withColumns(
            {endpoint: F.xxhash64(endpoint) for endpoint in arcs.columns}
        )
    arcs = materialize(arcs)
    degrees = materialize(count_neighbours(arcs))
    num_vertices, one_hop_pairs = degrees.agg(
        F.count("*"), F.sum(F.col("partners") - 1)
    ).first()
    sorted_degrees = degrees.orderBy(F.desc("partners"), "id")
    hubs = [
        row.id
        for row in sorted_degrees.take(min(shared_hubs, _MASK_BITS // max(max_hops, 1)))
    ]
    distance_masks = _compute_hub_distance_masks(
        arcs, degrees.select("id"), hubs, max_hops
    )

    exact = num_vertices <= registers.REGISTERS
    is_hub = F.col("id").isin(hubs)
    sketches = _init_ball_sketches(degrees.select("id"), exact)
    state_table = IterationStateTable()
    pair_counts = [one_hop_pairs or 0]
    hub_sketches = {}
    hub_masks = dict(distance_masks.filter(is_hub).collect())
    with Adjacency(
        materialize(lookup(arcs, distance_masks.toDF("dst", "near"), "dst"))
    ) as adjacency:
        for hops in range(1, max_hops + 1):
            shared = {
                distance * len(hubs)
                + hub_index: hub_sketches[hub, hops - max(distance, 1)]
                for distance in range(hops if hub_sketches else 0)
                for hub_index, hub in enumerate(hubs)
            }
            observation, total_pairs = Observation(), F.sum(
                (F.col("size") - 1).cast("decimal(28, 3)")
            )
            expanded = _expand_ball_sketches(adjacency, sketches, hops, shared, exact)
            expanded = expanded.observe(
                observation, F.zeroifnull(total_pairs).cast("bigint").alias("pairs")
            )
            sketches = state_table.advance(expanded.select("id", "ball"))
            for hub, sketch in sketches.filter(is_hub).collect():
                hub_sketches[hub, hops] = registers.ranks_of(
                    shared, hub_masks[hub], sketch
                )
            if hops > 1:
                pair_counts.append(max(pair_counts[-1], observation.get["pairs"]))
    return edges.sparkSession.createDataFrame(
        list(enumerate(pair_counts, 1)), "hops int, pairs bigint"
    )


def _compute_hub_distance_masks(
    arcs: DataFrame, vertices: DataFrame, hubs: list[int], max_hops: int
) -> DataFrame:
    """Return ``(id, near)``; bit ``d * len(hubs) + n`` is set if hub n is within d < max_hops hops."""
    initial_mask = F.lit(0).cast("bigint")
    is_self_loop = F.col("src") == F.col("dst")
    for hub_index, hub in enumerate(hubs):
        hub_mask = sum(
            1 << distance * len(hubs) + hub_index for distance in range(max_hops)
        )
        initial_mask = F.when(F.col("id") == hub, hub_mask).otherwise(initial_mask)
    next_hop_mask = F.shiftleft("near", len(hubs)).bitwiseAND(
        (1 << len(hubs) * max_hops) - 1
    )
    merged_mask = F.bit_or(F.when(is_self_loop, F.col("near")).otherwise(next_hop_mask))
    has_changed = merged_mask != F.max(F.when(is_self_loop, F.col("near")))
    with Adjacency(arcs) as adjacency:

        def propagate_masks(state: DataFrame) -> DataFrame:
            messages = adjacency.follow(state.hint("merge")).filter(
                is_self_loop | F.col("sends")
            )
            return (
                messages.groupBy("dst")
                .agg(merged_mask, has_changed)
                .toDF(*state.columns)
            )

        initial_state = vertices.withColumns(
            {"near": initial_mask, "sends": initial_mask != 0}
        )
        return repeat(initial_state, propagate_masks, max_hops - 1, stride=8).drop(
            "sends"
        )


def _init_ball_sketches(vertices: DataFrame, exact: bool) -> DataFrame:
    """Return ``(id, ball)`` singleton sketches; with ``exact``, each vertex gets its own register."""
    id_hash = F.xxhash64("id")
    if exact:
        vertices = with_dense_index(vertices, ["id"], "register")
    else:
        vertices = vertices.withColumn(
            "register", id_hash.bitwiseAND(registers.REGISTERS - 1)
        )
    bits = F.shiftrightunsigned(id_hash, registers.REGISTER_BITS)
    bits = bits.bitwiseOR(1 << registers.MAX_RANK - 1)
    entry = F.shiftleft("register", registers.RANK_BITS) + F.bit_count(
        bits.bitwiseXOR(bits - 1)
    )
    return vertices.select("id", F.unhex(F.lpad(F.hex(entry), 4, "0")).alias("ball"))


def _expand_ball_sketches(
    adjacency: Adjacency,
    sketches: DataFrame,
    hops: int,
    shared: registers.SharedSketches,
    exact: bool,
) -> DataFrame:
    """Expand the sketches by one hop to radius ``hops``, returning ``(id, near, ball, size)``."""
    is_self_loop = F.col("src") == F.col("dst")
    # Force a sort-merge join: converging sketches compress into files that look broadcastable.
    messages = adjacency.follow(sketches.hint("merge")).filter(
        is_self_loop | (F.length("ball") > 0)
    )
    # After the first hop, a vertex's own sketch is already covered by its neighbours' sketches.
    sketch = F.when(is_self_loop & F.lit(hops > 1), F.lit(b"")).otherwise(F.col("ball"))
    finalize = partial(registers.finish, shared=shared, exact=exact)
    return (
        messages.select(F.col("dst").alias("id"), "near", sketch.alias("ball"))
        .mapInArrow(partial(registers.combine, shared=shared), registers.SCHEMA)
        .repartition(adjacency.partitions, "id")
        .sortWithinPartitions("id")
        .mapInArrow(finalize, f"{registers.SCHEMA}, size double")
    )


def _build_one_hop_sketches(arcs: DataFrame) -> DataFrame:
    sketch = F.hll_sketch_agg("src", BALL_SKETCH_BITS)
    return arcs.groupBy(F.col("dst").alias("id")).agg(sketch.alias("ball"))
