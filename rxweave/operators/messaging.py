"""Pregel-style iterative message passing, with rules defined as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.concurrency import run_concurrently
from rxweave.errors import NotConvergedError
from rxweave.graph import Graph
from rxweave.operators.iteration import MAX_STEPS, Adjacency, VertexStateTable
from rxweave.operators.skew import salted_lookup
from rxweave.workspace import materialize

# Messages are materialized before being applied when the active vertex fraction is below this.
_SPARSE_ACTIVE_FRACTION = 0.05


class ActiveDirection(Enum):
    """Which edges are active after the first superstep. All edges are active in the first."""

    ALL = "every edge"
    EITHER_END_REACHED = "edges with an end that received a message in the step before"
    SOURCE_CHANGED = "edges whose source changed its state in the step before"


@dataclass(frozen=True)
class MessageRules:
    """Rules for sending, aggregating and applying messages.

    Attributes:
        send: The message for an edge's destination, or null to send nothing. Can reference the
            edge columns and the ``source`` and ``target`` structs, which hold the endpoint state.
        merge: An aggregate function, such as ``F.sum``, that combines a vertex's messages.
        update: New values for state columns, computed from the vertex columns and ``message``.
            Applied only to vertices that received a message.
        senders: Which edges ``send`` is evaluated on.
        initial_message: If set, applied to every vertex before the first superstep.
        reads_target: Set to false if ``send`` does not read ``target``, to save a join per step.
    """

    send: Column
    merge: Callable[[Column], Column]
    update: Mapping[str, Column]
    senders: ActiveDirection = ActiveDirection.EITHER_END_REACHED
    initial_message: Column | None = None
    reads_target: bool = True


def propagate_messages(
    graph: Graph,
    rules: MessageRules,
    max_steps: int = MAX_STEPS,
    must_converge: bool = True,
) -> DataFrame:
    """Run message passing with the vertex columns as state and return the final vertices.

    Iteration stops when no active edges remain or after ``max_steps``. The latter raises
    ``NotConvergedError`` unless ``must_converge`` is false. Dangling edges send no messages. Each
    superstep updates and writes only the vertices that receive a message.
    """
    state = graph.vertices.withColumn("_step", F.lit(0))
    if rules.initial_message is not None:
        state = state.withColumn("message", rules.initial_message)
        state = state.withColumns(dict(rules.update)).drop("message")
    state_table = VertexStateTable(_get_latest_state)
    edges, (active_vertices, vertex_count) = run_concurrently(
        graph.spark,
        lambda: materialize(graph.edges),
        lambda: state_table.add(_widen_state_types(state, graph.edges, rules)),
    )
    active_count = vertex_count
    with Adjacency(edges) as adjacency:
        for step in range(max_steps):
            messages = _aggregate_messages(
                _get_active_triplets(
                    adjacency, edges, state_table, active_vertices, step, rules
                ),
                rules,
            )
            if active_count < _SPARSE_ACTIVE_FRACTION * vertex_count:
                # Materializing gives Spark size statistics, so the join can avoid shuffling the state.
                messages = materialize(messages)
            updated = _apply_messages(state_table.read(messages, "inner"), rules)
            updated = updated.withColumn("_step", F.lit(step + 1))
            active_vertices, active_count = state_table.add(
                _cast_columns(updated, active_vertices.dtypes)
            )
            if not active_count:
                break
        else:
            if must_converge:
                raise NotConvergedError(
                    f"Messages were still flowing after {max_steps} steps"
                )
    return state_table.read().select(*graph.vertices.columns)


def _get_active_triplets(
    adjacency: Adjacency,
    edges: DataFrame,
    state_table: VertexStateTable,
    active_vertices: DataFrame,
    step: int,
    rules: MessageRules,
) -> DataFrame:
    """Return the active edges joined with their endpoint state."""
    sources = (
        active_vertices
        if rules.senders is ActiveDirection.SOURCE_CHANGED
        else state_table.read()
    )
    triplets = adjacency.follow(_pack_state(sources, "id", "source"))
    by_either_endpoint = rules.senders is ActiveDirection.EITHER_END_REACHED
    if rules.reads_target or by_either_endpoint:
        targets = _pack_state(state_table.read(), "dst", "target")
        triplets = salted_lookup(triplets, targets, ["dst"], "inner", edges)
    if by_either_endpoint:
        triplets = triplets.filter(F.greatest("source._step", "target._step") == step)
    return triplets


def _aggregate_messages(triplets: DataFrame, rules: MessageRules) -> DataFrame:
    return (
        triplets.select(F.col("dst").alias("id"), rules.send.alias("message"))
        .filter(F.col("message").isNotNull())
        .groupBy("id")
        .agg(rules.merge(F.col("message")).alias("message"))
    )


def _apply_messages(receivers: DataFrame, rules: MessageRules) -> DataFrame:
    if rules.senders is ActiveDirection.SOURCE_CHANGED:
        new_state = F.struct(
            *[value.alias(name) for name, value in rules.update.items()]
        )
        receivers = receivers.filter(~new_state.eqNullSafe(F.struct(*rules.update)))
    return receivers.withColumns(dict(rules.update)).drop("message")


def _widen_state_types(
    state: DataFrame, edges: DataFrame, rules: MessageRules
) -> DataFrame:
    """Cast the state to its post-update types, inferred from the query plan without running it."""
    source_edges = edges.join(_pack_state(state, "src", "source"), "src")
    messages = _aggregate_messages(
        source_edges.join(_pack_state(state, "dst", "target"), "dst"), rules
    )
    return _cast_columns(
        state,
        state.unionByName(_apply_messages(state.join(messages, "id"), rules)).dtypes,
    )


def _cast_columns(state: DataFrame, dtypes: list[tuple[str, str]]) -> DataFrame:
    return state.select(*[F.col(name).cast(data_type) for name, data_type in dtypes])


def _pack_state(state: DataFrame, key_col: str, struct_col: str) -> DataFrame:
    return state.select(
        F.col("id").alias(key_col), F.struct(*state.columns).alias(struct_col)
    )


def _get_latest_state(versions: DataFrame) -> DataFrame:
    latest_values = [
        F.max_by(name, "_step").alias(name) for name in versions.columns if name != "id"
    ]
    return versions.groupBy("id").agg(*latest_values)
