"""Tests for linking, ordering, validating and serializing tool calls. All turns, calls and results are synthetic."""

import json
from random import Random

import pytest

from tests.comparison import assert_same_rows, get_physical_plan
from videolake.llm.call_order import compute_call_levels
from videolake.llm.chat import format_conversations, link_tool_calls
from videolake.llm.tool_arguments import (
    canonical,
    parse_json,
    read_schema,
    iter_violations,
)

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CALLS_SCHEMA = "conv_id bigint, turn bigint, call_id string, name string, arguments string, depends_on array<string>"
RESULTS_SCHEMA = "conv_id bigint, call_id string, content string"
TOOL_SCHEMAS = {"add": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_call(
    call_id: str | None,
    *depends_on: str | None,
    conv=1,
    turn=1,
    name="add",
    arguments="{}",
) -> tuple:
    return conv, turn, call_id, name, arguments, list(depends_on) or None


def test_conversation_is_serialized_in_dependency_order(frame, with_extras):
    messages = frame(
        MESSAGES_SCHEMA,
        [(1, 1, "assistant", "Três."), *[(1, 0, "user", "Add\n🎻")] * 2],
    )
    calls = frame(
        CALLS_SCHEMA,
        [
            make_call("a", "z"),
            make_call("z", arguments='{ "x": [1.50, "\\u00e9"],\n"n": 2.0 }'),
        ]
        * 2,
    )
    results = frame(RESULTS_SCHEMA, [(1, "a", None), (1, "z", "2"), (1, "z", "2")])
    inputs = (
        with_extras(df, "level", "json", "problems")
        for df in (messages, calls, results)
    )
    (conversation,) = format_conversations(*inputs, TOOL_SCHEMAS).collect()
    assert conversation[:5] == (1, 0, 6, 2, [])
    assert conversation.json == (
        '{"messages":[{"content":"Add\\n🎻","role":"user"},'
        '{"role":"assistant","tool_calls":[{"arguments":{"n":2,"x":[1.5,"é"]},"id":"z","name":"add"}]},'
        '{"content":"2","role":"tool","tool_call_id":"z"},'
        '{"role":"assistant","tool_calls":[{"arguments":{},"id":"a","name":"add"}]},'
        '{"content":null,"role":"tool","tool_call_id":"a"},'
        '{"content":"Três.","role":"assistant"}]}'
    )


def test_link_tool_calls_reports_all_problems_without_dropping_calls(frame, any_skew):
    cases_with_results = [
        (make_call("fine", "earlier"), []),
        (make_call("earlier", turn=0), []),
        (make_call("early", "fine", turn=0), ["later_dependency"]),
        (make_call("lost", "nowhere", None), ["unknown_dependency"]),
        (make_call("circle", "circle"), ["cyclic_dependency"]),
        (make_call("behind", "circle", "fine"), ["cyclic_dependency"]),
        (make_call("twice"), ["ambiguous_id"]),
        (make_call("twice", arguments='{"n": 1}'), ["ambiguous_id"]),
        (make_call("disputed"), ["conflicting_results"]),
        (make_call("stranger", name=None), ["unknown_tool"]),
        (make_call("cut", arguments='{"n":'), ["malformed_arguments"]),
        (make_call("deep", arguments="[" * 100_000), ["malformed_arguments"]),
        (make_call("bare", arguments=None), ["malformed_arguments"]),
        (make_call("wrong", arguments='{"n": true}'), ["invalid_arguments $.n: type"]),
        (make_call("fine", conv=None, turn=None), []),
    ]
    cases = [
        *cases_with_results,
        (make_call("fine", conv=2), ["missing_result"]),
        (make_call(None), ["missing_result"]),
    ]
    orphans = [(3, "fine", "x"), (1, None, "x"), (1, None, "y")]
    results = [
        *((row[0], row[2], "ok") for row, _ in cases_with_results),
        (1, "disputed", "other"),
        *orphans,
    ]
    linked = link_tool_calls(
        frame(CALLS_SCHEMA, [row for row, _ in cases]),
        frame(RESULTS_SCHEMA, results),
        TOOL_SCHEMAS,
    )
    expected = [(row[0], row[2], problems) for row, problems in cases]
    expected += [(*row[:2], ["orphan_result"]) for row in orphans]
    assert "ShuffledHashJoin" in get_physical_plan(linked)
    assert_same_rows(linked.select("conv_id", "call_id", "problems"), expected)


def test_call_level_is_length_of_longest_dependency_chain(frame, any_skew):
    rng = Random(0)
    levels = {0: 0, 1: 0}
    edges = [(1, 1, "loop", "loop"), (1, 1, "loop", "5")]
    for call_id in range(2, 14):
        dependencies = rng.sample(range(call_id), 2)
        levels[call_id] = 1 + max(levels[dep_id] for dep_id in dependencies)
        edges += [(1, 1, str(call_id), str(dep_id)) for dep_id in dependencies]
    result = compute_call_levels(
        frame("conv_id bigint, turn bigint, call_id string, needs string", edges)
    )
    assert_same_rows(
        result,
        [(1, 1, str(call_id), level) for call_id, level in levels.items() if level],
    )


def test_long_conversation_is_split_into_parts_without_data_loss(frame, any_skew):
    texts = [None, "", "long " * 100_000, *map(str, range(22))]
    messages = [
        *((1, turn, "user", text) for turn, text in enumerate(texts)),
        (1, None, None, "last"),
        (None,) * 4,
    ]
    inputs = (
        frame(MESSAGES_SCHEMA, messages[::-1]),
        frame(CALLS_SCHEMA, []),
        frame(RESULTS_SCHEMA, []),
    )
    null_id_row, *parts = (
        format_conversations(*inputs, {}, messages_per_part=10)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert null_id_row.json == '{"messages":[{"content":null,"role":null}]}'
    assert [part.n_messages for part in parts] == [10, 10, 6]
    assert [
        message["content"]
        for part in parts
        for message in json.loads(part.json)["messages"]
    ] == [*texts, "last"]


def test_empty_input_returns_no_conversations(frame):
    assert format_conversations(
        frame(MESSAGES_SCHEMA, []),
        frame(CALLS_SCHEMA, []),
        frame(RESULTS_SCHEMA, []),
        TOOL_SCHEMAS,
    ).isEmpty()


def test_numbers_and_strings_are_canonicalized_losslessly():
    text = '[1.0, 10e-1, -0.0, 1e2, 1e400, 0.1234567890123456789012345678901234567890, "\\/\\u001F\\ud83d"]'
    assert (
        canonical(parse_json(text))
        == '[1,1,0,100,1e+400,0.123456789012345678901234567890123456789,"/\\u001f\\ud83d"]'
    )


@pytest.mark.parametrize("text", ['{"a": 1, "a": 2}', "NaN", "{} {}", "{'a': 1}"])
def test_parse_json_rejects_invalid_or_ambiguous_input(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_schema_violations_include_json_path():
    schema = {
        "required": ["id"],
        "additionalProperties": False,
        "properties": {
            "sizes": {
                "maxItems": 2,
                "items": {"type": ["number", "null"], "exclusiveMinimum": 0.1},
            },
            "unit": {"enum": [1, "m"]},
            "code": {
                "anyOf": [
                    {"const": None},
                    {"type": "string", "pattern": "^[a-z]+$", "minLength": 2},
                ]
            },
        },
    }
    value = parse_json(
        '{"sizes": [null, 0.1, "1"], "unit": true, "code": "a", "more": 1}'
    )
    assert list(iter_violations(value, read_schema(schema))) == [
        *(
            "$.id: required",
            "$.code: anyOf",
            "$.more: not allowed",
            "$.sizes: maxItems",
        ),
        *("$.sizes[1]: exclusiveMinimum", "$.sizes[2]: type", "$.unit: enum"),
    ]
    with pytest.raises(ValueError, match="oneOf"):
        read_schema({"properties": {"a": {"oneOf": []}}})
