"""Utilities for iterative graph algorithms: pre-partitioned edges and lineage-truncating loops."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.errors import NotConvergedError
from rxweave.operators.edges import build_self_loops
from rxweave.operators.skew import Salting, Workload, lookup, get_shuffle_partitions
from rxweave.workspace import (
    BucketedTable,
    AppendOnlyTable,
    IterationStateTable,
    materialize,
)

Step = Callable[[DataFrame], DataFrame]
Gather = Callable[[DataFrame, Sequence[str]], DataFrame]

MAX_STEPS = 10_000

# Below this many arcs, rereading them at each step is cheaper than repartitioning and caching.
MIN_CACHED_ARCS = 500_000

# A vertex state table compacts its small parts once it has more parts than this.
_MAX_STATE_PARTS = 8

# Counters are compacted after at most this many appends, since each adds one file per bucket.
_MAX_COUNTER_PARTS = 12

# Broadcast vertex updates if at most this many counters changed; each yields at most one update.
_MAX_BROADCAST_UPDATES = 100_000


class Adjacency:
    """Arcs ``(src, dst, ...)`` partitioned by source and cached for the duration of a loop.

    Each step then shuffles vertex state but never the arcs. A hub's arcs are split into shards
    and its state is replicated to each. Pass materialized arcs: they are read twice, and are used
    to recompute partitions after executor loss. ``also_on`` lists additional join keys between the
    state and the arcs.
    """

    def __init__(self, arcs: DataFrame, also_on: Sequence[str] = ()) -> None:
        workload = Workload.measure(arcs.groupBy("src").count(), F.col("count"))
        self._hubs = Salting.of("src", workload)
        self._keys = ["src", *also_on]
        partitions = workload.partitions
        if self._hubs.shards:
            # Shards are distributed unevenly; multiple partitions per core reduce the impact.
            partitions = min(2 * partitions, get_shuffle_partitions(arcs.sparkSession))
            arcs = self._hubs.split(arcs, "_shard")
            self._keys.append("_shard")
        self._cached = bool(self._hubs.shards) or workload.total >= MIN_CACHED_ARCS
        if self._cached:
            arcs = arcs.repartition(partitions, *self._keys).sortWithinPartitions(
                *self._keys
            )
        self._arcs = arcs
        self.partitions = partitions

    def __enter__(self) -> Adjacency:
        if self._cached:
            self._arcs.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._cached:
            self._arcs.unpersist()

    def follow(self, state: DataFrame, gather: Gather | None = None) -> DataFrame:
        """Join each arc to the ``state`` rows whose ``id`` matches its source.

        ``gather`` optionally pre-aggregates the state by the join keys, sharing the join's shuffle.
        """
        src_state = state.withColumnRenamed("id", "src")
        if self._hubs.shards:
            src_state = self._hubs.replicate(src_state, "_shard")
        if gather:
            src_state = gather(src_state, self._keys)
        return self._arcs.join(src_state, self._keys).drop("_shard")


def repeat(state: DataFrame, step: Step, steps: int, stride: int = 5) -> DataFrame:
    """Apply ``step`` a fixed number of times, checkpointing every ``stride`` steps and at the end."""
    table = IterationStateTable()
    for iteration in range(1, steps + 1):
        state = step(state)
        if iteration % stride == 0 or iteration == steps:
            state = table.advance(state)
    return state


class VertexStateTable:
    """Iteration state keyed by vertex ``id``, to which each step appends only its updates.

    ``combine`` reduces a vertex's rows to its current state. The full state is rewritten only once
    the updates have grown to its size, so write amplification is bounded by a constant.
    """

    def __init__(self, combine: Step) -> None:
        self._combine = combine
        self._table = AppendOnlyTable()
        self._sizes: list[int] = []

    def add(self, updates: DataFrame) -> tuple[DataFrame, int]:
        """Append updates and return them with their row count. Invalidates all earlier reads."""
        stored, count = self._table.append(updates)
        if len(self._sizes) >= _MAX_STATE_PARTS:
            start = int(sum(self._sizes[1:]) < self._sizes[0])
            end = len(self._sizes)
            compacted = self._combine(self._table.read(start, end))
            self._sizes[start:] = [self._table.replace(start, end, compacted)]
        self._sizes.append(count)
        return stored, count

    def read(
        self, vertices: DataFrame | None = None, how: str = "left_semi"
    ) -> DataFrame:
        """Return the current state, optionally restricted to ``vertices``.

        The filter is applied before rows are combined, so excluded vertices cost at most a scan.
        """
        state = self._table.read()
        if vertices is not None:
            state = lookup(state, vertices, "id", how)
        return self._combine(state) if len(self._sizes) > 1 else state


class BucketedCounters:
    """Running sums of ``counts`` by ``bucket_cols`` and ``keys``, kept for the duration of a loop.

    Each delta is shuffled once, into its bucket. Reading the sums and grouping them by
    ``bucket_cols`` requires no shuffle. Rows whose sums are all zero are dropped.
    """

    def __init__(
        self,
        bucket_cols: list[str],
        keys: Sequence[str],
        counts: Sequence[str],
        buckets: int,
    ) -> None:
        self._owner = bucket_cols
        self._keys = [*bucket_cols, *keys]
        self._counts = counts
        self._buckets = buckets
        self._tables: list[BucketedTable] = []
        self._sizes: list[int] = []
        self._additions = 0

    def __enter__(self) -> BucketedCounters:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in self._tables:
            table.drop()

    def add(self, deltas: DataFrame, expand: Step = lambda df: df) -> int:
        """Append deltas and return the number of changed counters. Invalidates all earlier reads.

        One row can encode several deltas for a bucket key; ``expand`` unpacks it after the shuffle.
        """
        self._additions += 1
        partitioned = expand(deltas.repartition(self._buckets, *self._owner))
        net_deltas = self._add_up(
            partitioned.withColumn("_addition", F.lit(self._additions))
        )
        table = self._tables[0] if self._tables else self._new_table(net_deltas)
        count = table.append(net_deltas)
        self._sizes.append(count)
        if (
            len(self._sizes) > _MAX_COUNTER_PARTS
            or sum(self._sizes[1:]) > self._sizes[0]
        ):
            self._sizes = [
                self._new_table(net_deltas).append(self._add_up(table.read()))
            ]
            self._tables.pop(0).drop()
        return count

    def read(self, filter_fn: Step = lambda df: df) -> DataFrame:
        """Sum the stored deltas, optionally filtering them with ``filter_fn`` first."""
        return self._add_up(filter_fn(self._tables[0].read())).drop("_addition")

    def around(self, filter_fn: Step) -> DataFrame:
        """Return all counters for the bucket keys that have a delta matching ``filter_fn``."""
        matched_keys = (
            filter_fn(self._tables[0].read()).select(*self._owner).hint("shuffle_hash")
        )
        return self.read(
            lambda deltas: deltas.join(matched_keys, self._owner, "left_semi")
        )

    def around_latest(self) -> DataFrame:
        """Return all counters for the bucket keys with a stored change from the latest append."""
        return self.around(
            lambda deltas: deltas.filter(F.col("_addition") == self._additions)
        )

    def _new_table(self, template: DataFrame) -> BucketedTable:
        self._tables.append(BucketedTable(template, self._owner, self._buckets))
        return self._tables[-1]

    def _add_up(self, deltas: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self._counts]
        totals = deltas.groupBy(*self._keys).agg(
            *sums, F.max("_addition").alias("_addition")
        )
        return totals.filter(" OR ".join(f"{name} != 0" for name in self._counts))


def settle(
    arcs: DataFrame,
    start: DataFrame,
    update_expr: Column,
    prepare: Step = lambda df: df,
    max_steps: int = MAX_STEPS,
    falling: bool = False,
) -> DataFrame:
    """Iteratively update the ``(id, value)`` rows of ``start`` until they reach a fixed point.

    Each vertex keeps a histogram ``(id, value, neighbours)`` of its in-neighbours' values. After
    ``prepare`` transforms those rows, the aggregate ``update_expr`` computes its next value. Only
    changed vertices send messages and only their receivers are recomputed; other arcs are skipped.

    Set ``falling`` if values never increase and ``update_expr`` treats all values at or above a
    vertex's initial value as equal. Messages for changes within that range are then suppressed,
    which covers nearly all of a hub's changes.
    """
    arcs = arcs.select("src", "dst").union(build_self_loops(start))
    is_self_loop, sign, new, old = (
        F.col("src") == F.col("dst"),
        F.col("sign"),
        F.col("new"),
        F.col("old"),
    )
    if falling:
        arcs = lookup(arcs, start.toDF("dst", "ceiling"), "dst")
        upper_bound = F.col("ceiling")
        new, old = (
            F.when(value > upper_bound, upper_bound).otherwise(value)
            for value in (new, old)
        )
    signed_value = F.explode(F.create_map(F.lit(1), new, F.lit(-1), old)).alias(
        "sign", "value"
    )
    updates = start.select("id", F.col("value").alias("new"), F.lit(None).alias("old"))
    adjacency = Adjacency(materialize(arcs))
    counters = BucketedCounters(
        ["id"], ["value"], ["neighbours", "own"], adjacency.partitions
    )
    with adjacency, counters:
        for _ in range(max_steps + 1):
            messages = (
                adjacency.follow(updates)
                .filter(~new.eqNullSafe(old))
                .select("src", "dst", signed_value)
            )
            deltas = messages.dropna(subset="value").groupBy(
                F.col("dst").alias("id"), "value"
            )
            deltas = deltas.agg(
                F.sum(F.when(is_self_loop, 0).otherwise(sign)).alias("neighbours"),
                F.sum(F.when(is_self_loop, sign).otherwise(0)).alias("own"),
            )
            changed_count = counters.add(deltas)
            if not changed_count:
                return materialize(
                    counters.read().filter(F.col("own") == 1).select("id", "value")
                )
            recomputed = prepare(counters.around_latest()).groupBy("id")
            recomputed = recomputed.agg(
                update_expr.alias("new"), F.max_by("value", "own").alias("old")
            )
            updates = recomputed.filter("new != old")
            updates = (
                F.broadcast(updates)
                if changed_count <= _MAX_BROADCAST_UPDATES
                else updates
            )
    raise NotConvergedError(f"The state was still changing after {max_steps} steps")
