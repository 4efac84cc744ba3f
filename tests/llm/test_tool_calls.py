"""Tests for tool-call linking. All chat turns, tools and invalid arguments are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxweave.llm import json_values
from rxweave.llm.tool_calls import format_conversations, sort_calls_topologically
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import create_cluster_like_session

MESSAGE_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer", "minimum": 0}, "b": {"type": "number"}},
        "required": ["a"],
        "additionalProperties": False,
    }
}


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def add(call_id, arguments='{"a": 1}'):
    return call_id, "add", arguments


def after(call_id, dependency_id):
    return add(call_id, json.dumps({"a": {"$result": dependency_id}}))


def make_tool_result_message(conv_id, turn, call_id, text="2"):
    return conv_id, turn, "tool", text, None, call_id


def test_calls_are_ordered_and_followed_by_their_results(spark):
    rows = [
        (1, 0, "user", 'Süm "it"\n', None, None),
        make_tool_call_message(
            1, 1, after("y", "x"), add("x", '{ "b": 2.50, "a": 1e1 }')
        ),
        (1, 2, "assistant", "Wait.", [], None),
        make_tool_result_message(1, 3, "y", "late"),
        make_tool_result_message(1, 4, "x", "later"),
    ]
    [record] = format_conversations(
        table(spark, rows * 2, MESSAGE_SCHEMA), TOOL_SCHEMAS
    ).collect()
    assert (record.conv_id, record.part, *record[3:]) == (1, 0, 5, 2, [])
    assert record.json == (
        '{"messages":[{"content":"Süm \\"it\\"\\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"a":10,"b":2.5},"id":"x","name":"add"},'
        '{"arguments":{"a":{"$result":"x"}},"id":"y","name":"add"}]},'
        '{"content":"later","role":"tool","tool_call_id":"x"},'
        '{"content":"late","role":"tool","tool_call_id":"y"},'
        '{"content":"Wait.","role":"assistant"}]}'
    )


def test_reports_validation_problems_without_dropping_messages(spark):
    rows = [
        *(
            make_tool_call_message(0, 0, add("x", '{"a": -1, "c": 0}')),
            make_tool_result_message(0, 1, "x"),
        ),
        *(
            make_tool_call_message(1, 0, ("x", "divide", "{a:")),
            make_tool_result_message(1, 1, "x"),
        ),
        *(
            make_tool_call_message(2, 0, after("x", "y"), after("y", "x")),
            make_tool_result_message(2, 1, "x"),
            make_tool_result_message(2, 2, "y"),
        ),
        *(
            make_tool_call_message(3, 0, after("x", "y")),
            make_tool_call_message(3, 1, add("y")),
            make_tool_result_message(3, 2, "x"),
            make_tool_result_message(3, 3, "y"),
        ),
        *(
            make_tool_call_message(4, 0, add("y")),
            make_tool_call_message(4, 1, after("x", "y")),
            make_tool_result_message(4, 2, "x"),
            make_tool_result_message(4, 3, "y"),
        ),
        *(
            make_tool_call_message(5, 0, add("x"), add(None), None),
            make_tool_result_message(5, 1, "z"),
            make_tool_result_message(5, 2, None),
        ),
        *(
            make_tool_call_message(6, 0, add("x")),
            make_tool_call_message(6, 2, add("x")),
            make_tool_result_message(6, 1, "x"),
            make_tool_result_message(6, 3, "x"),
        ),
        *(
            make_tool_call_message(None, None, add("x")),
            make_tool_result_message(None, 0, "x"),
        ),
    ]
    records = format_conversations(
        table(spark, rows, MESSAGE_SCHEMA), TOOL_SCHEMAS
    ).collect()
    assert sum(record.n_messages for record in records) == len(rows)
    assert {record.conv_id: record.problems for record in records} == {
        0: ["invalid_arguments: x $.a minimum", "invalid_arguments: x $.c forbidden"],
        1: ["malformed_arguments: x", "unknown_tool: x"],
        2: ["dependency_cycle: x", "dependency_cycle: y"],
        3: ["unmet_dependency: y"],
        4: [],
        5: ["missing_id", "missing_result: x", "orphan_result", "orphan_result: z"],
        6: ["duplicate_id: x", "duplicate_result: x"],
        None: [],
    }


def test_splits_long_conversation_into_bounded_records(spark):
    rows = [make_tool_call_message(7, 2 * n, add(f"c{n}")) for n in range(150)]
    rows += [
        make_tool_result_message(7, 1000 - n, f"c{n}", str(n)) for n in range(150)
    ] + [make_tool_result_message(8, 0, "c1")]
    messages_df = table(create_cluster_like_session(spark), rows, MESSAGE_SCHEMA)
    records = sorted(
        format_conversations(messages_df, TOOL_SCHEMAS, record_messages=64).collect()
    )
    assert [record.n_messages for record in records] == [64, 64, 64, 64, 44, 1]
    contents = [
        m["content"]
        for record in records[:5]
        for m in json.loads(record.json)["messages"]
    ]
    assert contents == [content for n in range(150) for content in (None, str(n))]


def test_keeps_calls_and_results_in_same_record(spark):
    rows = [make_tool_call_message(1, n, add(f"c{n}")) for n in range(6)]
    rows += [make_tool_result_message(1, 100 - n, f"c{n}") for n in range(6)]
    rows += [
        make_tool_call_message(2, 0, *(add(f"c{n}") for n in range(7))),
        (2, 1, "user", "Thanks.", None, None),
    ]
    rows += [make_tool_result_message(2, 2 + n, f"c{n}") for n in range(7)]
    messages_df = table(spark, rows, MESSAGE_SCHEMA)
    records = sorted(
        format_conversations(messages_df, TOOL_SCHEMAS, record_messages=3).collect()
    )
    n_orphans = 0
    for record in records:
        messages = json.loads(record.json)["messages"]
        call_ids = {
            call["id"] for message in messages for call in message.get("tool_calls", ())
        }
        n_orphans += sum(
            m["tool_call_id"] not in call_ids for m in messages if m["role"] == "tool"
        )
    assert n_orphans == 0 and not any(record.problems for record in records)
    sizes = [(record.conv_id, record.part, record.n_messages) for record in records]
    assert sizes == [(1, 0, 4), (1, 1, 2), (1, 2, 4), (1, 3, 2), (2, 0, 8), (2, 1, 1)]


def test_formats_plain_chats_with_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(1, None, None, "last"), (2, 0, "user", "tie a"), (2, 0, "user", "tie b")]
    chats = table(spark, rows, "conv_id int, turn int, role string, text string")
    chats = chats.withColumns(
        dict.fromkeys(["json", "part", "message", "result"], F.lit(0))
    )
    first, second = records = sorted(format_conversations(chats, {}).collect())
    assert [m["content"] for m in json.loads(first.json)["messages"]] == [
        *EDGE_CASE_TEXTS,
        "last",
    ]
    assert (
        first.json == json_values.canonical(json.loads(first.json))
        and second.n_messages == 2
    )
    assert sorted(format_conversations(chats.repartition(1), {}).collect()) == records
    assert format_conversations(chats.limit(0), {}).isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 5), max_size=2), min_size=6, max_size=6))
def test_topological_sort_respects_dependencies_and_reports_blocked_calls(dependencies):
    ordered, blocked = sort_calls_topologically(dependencies)
    assert sorted(ordered + blocked) == list(range(6))
    assert all(
        dependencies[call] <= set(ordered[:index]) for index, call in enumerate(ordered)
    )
    assert all(dependencies[call] & set(blocked) for call in blocked)


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 70 + "]" * 70, "[" * 99_999],
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


@pytest.mark.parametrize(
    ("schema", "valid", "invalid", "broken"),
    [
        ({"type": "integer"}, 1, True, "$ type"),
        ({"type": ["string", "null"]}, None, 1.5, "$ type"),
        ({"enum": [1, "a"]}, "a", True, "$ enum"),
        ({"maximum": 3}, "text", 3.5, "$ maximum"),
        ({"pattern": "^a", "maxLength": 2}, "ab", "b", "$ pattern"),
        ({"items": {"const": 0}, "minItems": 1}, [0], [0, 1], "$[1] const"),
        ({"anyOf": [{"type": "null"}, {"required": ["a"]}]}, {"a": 1}, {}, "$ anyOf"),
    ],
)
def test_schema_keywords(schema, valid, invalid, broken):
    json_values.check_schema(schema)
    assert not list(json_values.iter_violations(valid, schema, lambda value: False))
    assert list(json_values.iter_violations(invalid, schema, lambda value: False)) == [
        broken
    ]


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.check_schema({"properties": {"a": {"oneOf": []}}})
