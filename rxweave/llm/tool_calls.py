"""Convert chat logs with tool calls into canonical JSON training records.

A log has one row per message: ``(conv_id, turn, role, text, tool_calls, tool_call_id)``. A message
may contain tool calls, an array of ``(id, name, arguments)`` with JSON-encoded arguments. A message
with role ``tool`` is the result of the call identified by ``tool_call_id`` and may arrive at any
turn. An argument ``{"$result": id}`` references the result of another call, which must come first.

Calls and results are hash-joined on conversation id and call id. Each message's calls are sorted
topologically and validated against the tool schemas, and each result is placed after the message
that made the call. Validation problems are reported but never cause a message to be dropped.
"""

from __future__ import annotations

import heapq
import operator
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.llm import json_values
from rxweave.llm.batches import with_kernel_columns
from rxweave.llm.json_values import Schema, canonical
from rxweave.operators.ranking import rank_within
from rxweave.operators.skew import lookup
from rxweave.workspace import materialize

# Longer conversations are split into multiple records, but never between a call and its results.
RECORD_MESSAGES = 256

RESULT_KEY = "$result"

_MESSAGE_TYPES = {
    "conv_id": None,
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "tool_calls": None,
    "tool_call_id": "string",
}
_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"
_RENDERED_SCHEMA = (
    "json string, call_ids array<string>, needs array<string>, problems array<string>"
)
_CALL_JOIN_KEYS = ["conv_id", "call_id"]


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    record_messages: int = RECORD_MESSAGES,
) -> DataFrame:
    """Build ``(conv_id, part, json, n_messages, n_calls, problems)``, usually one per conversation.

    ``tools`` maps each tool name to the JSON Schema of its arguments. ``json`` is an object holding
    the ordered ``messages``. ``problems`` is a sorted array of ``"<problem>: <call id>"`` and is
    empty if the record is valid for training:

    * ``missing_id``, ``duplicate_id``: a result is matched to the first call with its id.
    * ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments`` (includes path and keyword).
    * ``dependency_cycle``: these calls sort last. ``unmet_dependency``: no earlier call has the id.
    * ``missing_result``, ``duplicate_result``, ``orphan_result``: orphans keep their original turn.

    Conversations are split every ``record_messages`` messages into parts numbered from 0. A split
    that would separate a message from its results moves past the last result, extending that record.

    Exact duplicate rows are deduplicated. Messages with a null turn sort last, and ties are broken
    by content hash. Null roles and texts become JSON nulls, and all rows with a null ``conv_id``
    form one conversation. The two tool columns are optional; extra columns are ignored.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    rendered_df = materialize(_render_messages(messages, tools))
    message = F.when(F.isnotnull("json"), F.struct("place", "json", "n_calls"))
    problems = F.array_distinct(F.array_compact(F.flatten(F.collect_set("problems"))))
    records_df = (
        _with_parts(_link_tool_calls(rendered_df), rendered_df, record_messages)
        .groupBy(F.col("conv_id.conv_id").alias("conv_id"), "part")
        .agg(
            F.sort_array(F.collect_set(message)).alias("messages"),
            problems.alias("problems"),
        )
    )
    return records_df.select(
        "conv_id",
        "part",
        F.format_string('{"messages":[%s]}', F.array_join("messages.json", ",")).alias(
            "json"
        ),
        F.size("messages").alias("n_messages"),
        F.aggregate("messages.n_calls", F.lit(0), operator.add).alias("n_calls"),
        F.sort_array("problems").alias("problems"),
    )


def sort_calls_topologically(
    dependencies: Sequence[set[int]],
) -> tuple[list[int], list[int]]:
    """Sort calls by their dependencies using Kahn's algorithm, breaking ties by lowest index.

    Returns the sorted call indices, and the indices of calls that are in or blocked by a cycle.
    """
    in_degrees = [len(prerequisites) for prerequisites in dependencies]
    dependents = defaultdict(list)
    for call, prerequisites in enumerate(dependencies):
        for prerequisite in prerequisites:
            dependents[prerequisite].append(call)
    ready = [call for call, in_degree in enumerate(in_degrees) if not in_degree]
    ordered = []
    while ready:
        ordered.append(heapq.heappop(ready))
        for call in dependents[ordered[-1]]:
            in_degrees[call] -= 1
            if not in_degrees[call]:
                heapq.heappush(ready, call)
    return ordered, [call for call, in_degree in enumerate(in_degrees) if in_degree]


def _render_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Render each message as JSON, with the metadata and checks that need no other message."""
    optional_types = {"tool_calls": _CALLS_TYPE, "tool_call_id": "string"}
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in optional_types.items()
        if name not in messages.columns
    }
    typed_df = messages.withColumns(null_columns).select(
        *[
            F.col(name).cast(dtype) if dtype else name
            for name, dtype in _MESSAGE_TYPES.items()
        ]
    )
    content = F.struct("role", "text", "tool_calls", "tool_call_id")
    # Tiebreaker for messages with the same turn.
    content_hash = F.xxhash64(F.to_json(content))
    is_result = F.col("role").eqNullSafe("tool")
    return with_kernel_columns(
        typed_df, partial(_render_batch, tools=dict(tools)), _RENDERED_SCHEMA, content
    ).select(
        # Wrap the id in a struct so that joins and grouping are null-safe.
        F.struct("conv_id").alias("conv_id"),
        F.struct(
            F.isnull("turn").alias("last"), "turn", content_hash.alias("digest")
        ).alias("message"),
        is_result.alias("is_result"),
        F.when(is_result, F.col("tool_call_id")).alias("call_id"),
        "json",
        "call_ids",
        "needs",
        "problems",
    )


def _link_tool_calls(rendered_df: DataFrame) -> DataFrame:
    """Match calls to results and return ``(conv_id, place, problems, json, n_calls)`` per message.

    Problems with a message's calls are emitted as extra rows with null ``json``, which keeps the
    message body out of the joins.
    """
    calls_df = rendered_df.select(
        "conv_id", "message", F.posexplode("call_ids").alias("step", "call_id")
    )
    dependencies_df = rendered_df.select(
        "conv_id", "message", F.explode("needs").alias("call_id")
    )
    results_df = rendered_df.filter("is_result")
    first_calls_df = calls_df.groupBy(*_CALL_JOIN_KEYS).agg(
        F.min(F.struct("message", "step")).alias("call")
    )
    first_results_df = results_df.groupBy(*_CALL_JOIN_KEYS).agg(
        F.min("message").alias("result")
    )
    links_df = materialize(
        first_calls_df.join(
            first_results_df.hint("shuffle_hash"), _CALL_JOIN_KEYS, "full"
        )
    )

    def join_links(df: DataFrame, problem: Column) -> DataFrame:
        problem_text = F.when(
            F.isnotnull(problem), F.concat_ws(": ", problem, "call_id")
        )
        return lookup(
            df, links_df.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left"
        ).withColumn("problem", problem_text)

    def build_entries(
        df: DataFrame, call: Column, problems: Column, *content_cols: Column
    ) -> DataFrame:
        anchor = F.coalesce(call, F.struct("message", F.lit(-1).alias("step"))).alias(
            "after"
        )
        sort_key = F.struct(anchor, "message").alias("place")
        return df.select("conv_id", sort_key, problems.alias("problems"), *content_cols)

    message = F.col("message")
    call = F.col("call")
    null_call = F.lit(None)
    call_problem = (
        F.when(F.isnull("call_id"), "missing_id")
        .when(F.struct("message", "step") != call, "duplicate_id")
        .when(F.isnull("result"), "missing_result")
    )
    dependency_problem = F.when(
        F.isnull(call) | (call["message"] > message), "unmet_dependency"
    )
    result_problem = F.when(F.isnull(call), "orphan_result")
    result_problem = result_problem.when(message != F.col("result"), "duplicate_result")

    content_cols = F.col("json"), F.size("call_ids").alias("n_calls")
    entries_df = build_entries(
        rendered_df.filter(~F.col("is_result")),
        null_call,
        F.col("problems"),
        *content_cols,
    )
    combined_problems = F.array_append("problems", F.col("problem"))
    entries_df = entries_df.union(
        build_entries(
            join_links(results_df, result_problem),
            call,
            combined_problems,
            *content_cols,
        )
    )
    for checked_df in (
        join_links(calls_df, call_problem),
        join_links(dependencies_df, dependency_problem),
    ):
        problems_df = build_entries(
            checked_df.filter(F.isnotnull("problem")), null_call, F.array("problem")
        )
        entries_df = entries_df.unionByName(problems_df, allowMissingColumns=True)
    return entries_df


def _with_parts(
    entries_df: DataFrame, rendered_df: DataFrame, record_messages: int
) -> DataFrame:
    """Add the ``part`` column. Long conversations are ranked with a distributed range sort."""
    message_counts_df = rendered_df.groupBy("conv_id").count()
    long_conv_ids_df = materialize(
        message_counts_df.filter(F.col("count") > record_messages).select("conv_id")
    )
    long_entries_df = materialize(
        lookup(entries_df, long_conv_ids_df, "conv_id", "left_semi")
    )
    ranks_df = rank_within(
        long_entries_df.select("conv_id", "place").distinct(),
        "conv_id",
        ["place"],
        "rank",
    )
    # A result is anchored to the message that made the call; any other message is its own anchor.
    anchor = F.col("place.after.message")
    bucket = F.floor((F.min("rank") - 1) / record_messages).alias("stretch")
    anchors_df = materialize(
        ranks_df.groupBy("conv_id", anchor.alias("leader")).agg(bucket)
    )
    # Results can fill an entire bucket, so re-rank to keep part numbers contiguous.
    parts_df = rank_within(
        anchors_df.drop("leader").distinct(), "conv_id", ["stretch"], "rank"
    )
    parts_df = lookup(anchors_df, parts_df, ["conv_id", "stretch"]).drop("stretch")
    split_entries_df = lookup(
        long_entries_df.withColumn("leader", anchor), parts_df, ["conv_id", "leader"]
    ).drop("leader")
    short_entries_df = lookup(
        entries_df, long_conv_ids_df, "conv_id", "left_anti"
    ).withColumn("rank", F.lit(1))
    return short_entries_df.unionByName(split_entries_df).withColumn(
        "part", F.col("rank") - 1
    )


def _render_batch(messages: pa.StructArray, tools: Mapping[str, Schema]) -> list[tuple]:
    return list(
        zip(*(_render_message(message, tools) for message in messages.to_pylist()))
    )


def _render_message(
    message: dict, tools: Mapping[str, Schema]
) -> tuple[str, list, list, list]:
    """Return a message's JSON, ordered call ids, external call dependencies, and problems."""
    calls, references, problems = [], [], []
    for call in filter(None, message["tool_calls"] or ()):
        arguments, call_problems = _parse_arguments(call, tools)
        calls.append({"id": call["id"], "name": call["name"], "arguments": arguments})
        references.append(set(_iter_references(arguments)))
        problems += call_problems
    index_by_id = {call["id"]: idx for idx, call in reversed(list(enumerate(calls)))}
    ordered, blocked = sort_calls_topologically(
        [set(map(index_by_id.get, ids)) - {None} for ids in references]
    )
    problems += [f"dependency_cycle: {calls[idx]['id'] or ''}" for idx in blocked]
    calls = [calls[idx] for idx in ordered + blocked]

    rendered = {"role": message["role"], "content": message["text"]}
    if calls:
        rendered["tool_calls"] = calls
    if message["role"] == "tool":
        rendered["tool_call_id"] = message["tool_call_id"]
    external_dependencies = sorted(set().union(*references) - index_by_id.keys())
    return (
        canonical(rendered),
        [call["id"] for call in calls],
        external_dependencies,
        problems,
    )


def _parse_arguments(call: dict, tools: Mapping[str, Schema]) -> tuple[Any, list[str]]:
    """Return a call's parsed arguments (the raw text if malformed) and any validation problems."""
    call_id = call["id"] or ""
    problems = [] if call["name"] in tools else [f"unknown_tool: {call_id}"]
    try:
        arguments = json_values.parse(call["arguments"] or "{}")
    except ValueError:
        return call["arguments"], [*problems, f"malformed_arguments: {call_id}"]
    violations = json_values.iter_violations(
        arguments, tools.get(call["name"], True), _is_reference
    )
    return arguments, problems + [
        f"invalid_arguments: {call_id} {violation}" for violation in violations
    ]


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_KEY), str)
    )


def _iter_references(value: Any) -> Iterator[str]:
    if _is_reference(value):
        yield value[RESULT_KEY]
    for child in json_values.children(value):
        yield from _iter_references(child)
