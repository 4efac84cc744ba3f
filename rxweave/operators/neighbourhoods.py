"""Neighbourhood aggregation of wide state, such as vectors, without shuffling a copy per arc."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rxweave.operators.edges import count_neighbours, build_self_loops
from rxweave.operators.skew import Workload, get_hub_threshold, lookup, min_task_rows
from rxweave.session import with_settings
from rxweave.workspace import BucketedTable, materialize, materialize_for_session

# Allows tables partitioned by "home" to be joined on "home" and vertex id without a shuffle.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}
_SENDER_KEY = ["home", "src"]

# Use many more buckets than partitions so that hash partitioning stays balanced.
_BUCKETS_PER_PARTITION = 32

# Another iteration would cost about as much as it saves.
_LABEL_PROPAGATION_STEPS = 2


def aggregate_neighbour_states(
    arcs: DataFrame, steps: Sequence[Callable[[GroupedData], DataFrame]]
) -> DataFrame:
    """Return each vertex's state after applying ``steps`` to the initial ``(id, partners)``.

    For each ``id``, a step aggregates the states of the vertex and its neighbours, identified by
    ``src``, and keeps the grouping columns. ``arcs`` must be symmetric, distinct and materialized.

    Densely connected vertices share a bucket (``home``) that holds their state and incoming arcs.
    A state is shuffled only to the other buckets that need it, once per bucket. Arcs into a hub
    stay in the sender's bucket instead, so the hub receives partial aggregates. Bucket assignment
    does not affect the result.
    """
    caller_session = arcs.sparkSession
    vertices = materialize_for_session(
        with_settings(caller_session, _COPARTITIONED_JOIN_SETTINGS),
        count_neighbours(arcs),
    )
    workload = Workload.measure(vertices, F.col("partners"))
    # Spark does not treat a single partition as hash-partitioned and would shuffle it on every join.
    workload = replace(workload, partitions=max(workload.partitions, 2))
    tasks = workload.partitions
    to_hub = _is_hub("id", workload)
    with ExitStack() as cache_stack, ExitStack() as table_stack:
        state, inbound, routes = _partition_graph(arcs, vertices, workload, cache_stack)
        for step in steps:
            with table_stack.pop_all():
                table = BucketedTable(state, ["home"], tasks)
                table_stack.callback(table.drop)
                table.append(state)
            local_state = table.read().withColumnRenamed("id", "src")
            state = step(
                _join_sender_state(
                    local_state, inbound.filter(~to_hub), routes, tasks
                ).groupBy("home", "id")
            )
            if workload.pieces:
                hub_messages = inbound.filter(to_hub).join(local_state, _SENDER_KEY)
                state = state.union(
                    step(
                        hub_messages.groupBy(
                            _hash_bucket(workload, "id").alias("home"), "id"
                        )
                    )
                )
        return materialize_for_session(caller_session, state.drop("home"))


def _join_sender_state(
    local_state: DataFrame, inbound: DataFrame, routes: DataFrame, tasks: int
) -> DataFrame:
    """Join each arc with its sender's state, either local or replicated from another bucket."""
    state_cols = local_state.drop(*_SENDER_KEY).columns
    replicas = routes.join(local_state, _SENDER_KEY).select(
        "target", "src", *state_cols
    )
    replicas = replicas.toDF(
        *_SENDER_KEY, *[f"_sent_{name}" for name in state_cols]
    ).repartition(tasks, "home")
    joined = inbound.join(local_state, _SENDER_KEY, "left").join(
        replicas.hint("merge"), _SENDER_KEY, "left"
    )
    state_exprs = [F.coalesce(name, f"_sent_{name}").alias(name) for name in state_cols]
    return joined.select(*inbound.columns, *state_exprs)


def _partition_graph(
    arcs: DataFrame, vertices: DataFrame, workload: Workload, cache_stack: ExitStack
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the vertices, the arcs from ``src`` to ``id``, and the routing table.

    The routing table lists the ``target`` buckets that need each ``src``. All three DataFrames are
    partitioned by ``home``. The last two stay cached until ``cache_stack`` is closed.
    """
    tasks = workload.partitions
    arcs = build_self_loops(vertices).union(arcs).toDF("src", "id")
    oriented_arcs = _reverse_marked_arcs(
        arcs.withColumn("turned", _is_hub("id", workload))
    )
    with _cached(oriented_arcs, tasks, "id") as adjacency:
        assignments = materialize(
            vertices.join(_assign_buckets(adjacency, workload), "id")
        )
        bucketed_arcs = _reverse_marked_arcs(
            adjacency.join(assignments.drop("partners"), "id")
        ).drop("turned")
        inbound = cache_stack.enter_context(_cached(bucketed_arcs, tasks, *_SENDER_KEY))
    required_senders = inbound.select(*_SENDER_KEY).distinct().toDF("target", "src")
    routes = required_senders.join(
        assignments.select(F.col("id").alias("src"), "home"), "src"
    )
    routes = cache_stack.enter_context(
        _cached(routes.filter("target != home"), tasks, *_SENDER_KEY)
    )
    return assignments.repartition(tasks, "home"), inbound, routes


def _assign_buckets(adjacency: DataFrame, workload: Workload) -> DataFrame:
    """Return ``(id, home)`` from a short label propagation, splitting oversized communities.

    High-degree vertices vote only for themselves, to keep their labels from flooding the graph.
    """
    spark = adjacency.sparkSession
    is_self_loop = F.col("src") == F.col("id")
    adjacency = adjacency.filter(is_self_loop | ~_is_hub("src", workload))
    labels = adjacency.groupBy("id").agg(
        F.max(F.hash("src")).alias("label"), F.count("*").alias("n")
    )
    top_label = F.max_by("label", F.shiftleft("count", 32) + F.col("label")).alias(
        "label"
    )
    for _ in range(_LABEL_PROPAGATION_STEPS):
        votes = adjacency.join(labels, "id").filter(
            is_self_loop | (F.col("n") <= get_hub_threshold(spark))
        )
        votes = votes.select(F.col("src").alias("id"), "label").repartition(
            workload.partitions, "id"
        )
        labels = votes.groupBy("id", "label").count()
        labels = labels.groupBy("id").agg(top_label, F.sum("count").alias("n"))
    labels = materialize(labels)
    salt_counts = labels.groupBy("label").agg(
        F.ceil(F.sum("n") / min_task_rows(spark)).alias("pieces")
    )
    salted_bucket = _hash_bucket(workload, "label", F.pmod(F.xxhash64("id"), "pieces"))
    bucket = F.when(_is_hub("id", workload), _hash_bucket(workload, "id")).otherwise(
        salted_bucket
    )
    return (
        lookup(labels, salt_counts, "label")
        .select("id", bucket.alias("home"))
        .hint("merge")
    )


@contextmanager
def _cached(rows: DataFrame, tasks: int, *keys: str) -> Iterator[DataFrame]:
    """Cache ``rows``, partitioned by the first key and sorted for sort-merge joins on all keys."""
    rows = rows.repartition(tasks, keys[0]).sortWithinPartitions(*keys).persist()
    try:
        # The planner only uses a cache's partitioning and sort order once it is populated.
        rows.count()
        yield rows.hint("merge")
    finally:
        rows.unpersist()


def _reverse_marked_arcs(arcs: DataFrame) -> DataFrame:
    """Swap the endpoints of arcs whose ``turned`` flag is set."""
    opposite_cols = {"src": "id", "id": "src"}
    swapped = {
        a: F.when(F.col("turned"), F.col(b)).otherwise(F.col(a))
        for a, b in opposite_cols.items()
    }
    return arcs.withColumns(swapped)


def _hash_bucket(workload: Workload, *columns: str | Column) -> Column:
    return F.pmod(F.hash(*columns), _BUCKETS_PER_PARTITION * workload.partitions)


def _is_hub(column: str, workload: Workload) -> Column:
    return F.col(column).isin([hub.id for hub in workload.pieces])
