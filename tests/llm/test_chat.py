"""Tests for conversation formatting. All chat turns and tools are synthetic."""

import json
import re
from graphlib import TopologicalSorter
from random import Random

import pytest
from pyspark.sql import functions as F

from feedloom.llm.chat import format_conversations
from feedloom.llm.json_schema import SchemaRegistry
from tests.compare import assert_rows_equal, tuples
from tests.llm.samples import documents
from tests.samples import frame

BASIC_MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOL_MESSAGE_SCHEMA = f"{BASIC_MESSAGE_SCHEMA}, tool_calls string, tool_call_id string"
NAME_JSON_SCHEMA = {
    "type": "string",
    "minLength": 2,
    "maxLength": 5,
    "pattern": "^[A-Z]",
}
PLACE_JSON_SCHEMA = {"type": "object", "properties": {"name": NAME_JSON_SCHEMA}}
TOOL_SCHEMAS = {
    "any": {},
    "trip": {
        "type": "object",
        "properties": {
            "days": {"type": "integer", "minimum": 1, "maximum": 9},
            "mode": {"enum": ["bus", 2, None]},
            "via": {
                "type": ["array", "null"],
                "items": {**PLACE_JSON_SCHEMA, "required": ["name"]},
            },
        },
        "required": ["days"],
        "additionalProperties": False,
    },
}


def call(call_id: str | None, *dependencies: str, name: str = "any", **fields) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": {},
        **({"after": sorted(dependencies)} if dependencies else {}),
        **fields,
    }


def tool_call_message(turn: int | None, *calls: dict) -> tuple:
    return turn, "assistant", None, json.dumps(calls), None


def answer(turn: int, call_id: str, text: str = "done") -> tuple:
    return turn, "tool", text, None, call_id


def text_message(
    turn: int | None, text: str | None, role: str | None = "user"
) -> tuple:
    return turn, role, text, None, None


def random_plan(rng: Random) -> dict[str, list[str]]:
    call_ids = [f"c{n}" for n in range(9)]
    dependencies = {
        call_id: rng.sample(call_ids[:n], min(n, rng.randrange(3)))
        for n, call_id in enumerate(call_ids)
    }
    return dict(rng.sample(list(dependencies.items()), len(dependencies)))


PLANS = {conv_id: random_plan(Random(conv_id)) for conv_id in range(100, 110)}
TURN_NUMBERINGS = {
    5: (0, 1, 2),
    6: (511, 512, 513),
    7: (1_780_000_000, 1_780_003_600, 1_780_090_000),
}
# Maps JSON arguments to whether their numbers can be serialized without losing precision.
JSON_NUMBER_CASES = {
    "[0.10, -0, 12345678901234567890123456789012345678]": True,
    '{"text": "1e999 \\" 1e999"}': True,
    "[1e999]": False,
    "[1e-999]": False,
    f"[{'123456' * 7}]": False,
    '"[1e999]"': False,
}
CONVERSATIONS = {
    1: [
        text_message(0, 'Où "aller"?\n'),
        tool_call_message(
            1,
            call("b", "a"),
            call("a", name="trip", arguments='{ "mode": "bus",  "days": 2.0 }'),
        ),
        answer(2, "b", "second"),
        text_message(3, "Voilà.", "assistant"),
        answer(4, "a", "first"),
        answer(4, "a", "first"),
    ],
    2: [
        tool_call_message(
            0,
            call("behind", "x"),
            call("x", "y"),
            call("y", "x"),
            call("early", "late"),
            call(None),
        ),
        tool_call_message(
            1,
            call("late", "early", name="gone"),
            call("x"),
            call("bad", name="trip", arguments="{oops"),
        ),
        *(answer(2, call_id) for call_id in ["behind", "x", "y", "early", "late"]),
        answer(3, "late", "again"),
        answer(4, "nobody"),
        (5, "assistant", None, "[1, 2", None),
    ],
    3: [
        text_message(None, None, None),
        text_message(0, ""),
        (1, "assistant", "none", " [] ", None),
        text_message(2**63 - 1, "long " * 200_000),
    ],
    4: [text_message(turn, str(turn)) for turn in range(100)]
    + [text_message(60, f"tied {n}") for n in range(300)],
    **{
        n: [
            text_message(a, "hi"),
            tool_call_message(b, call("a")),
            text_message(c, "bye"),
        ]
        for n, (a, b, c) in TURN_NUMBERINGS.items()
    },
    8: [
        tool_call_message(
            0,
            {
                "id": "a",
                "type": "function",
                "function": {"name": "trip", "arguments": '{"days": 2}'},
                "after": [],
            },
            {
                "id": "b",
                "function": {"name": "any", "strict": True},
                "trace": {"z": [1.5, None]},
                "after": None,
            },
        ),
        *(answer(1, call_id) for call_id in "ab"),
    ],
    9: [
        (n, None, None, f'[{{"id": "c{n}", "arguments": {arguments}}}]', None)
        for n, arguments in enumerate(JSON_NUMBER_CASES)
    ],
    None: [tool_call_message(None, call("a")), answer(0, "a")],
    **{
        conv_id: [
            tool_call_message(
                0, *(call(c, *dependencies) for c, dependencies in plan.items())
            ),
            *(answer(1, c) for c in plan),
        ]
        for conv_id, plan in PLANS.items()
    },
}


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [(conv_id, *row) for conv_id, rows in CONVERSATIONS.items() for row in rows]
    return format_conversations(
        documents(spark, rows, TOOL_MESSAGE_SCHEMA), TOOL_SCHEMAS
    )


@pytest.fixture(scope="module")
def transcripts(formatted) -> dict:
    rows = formatted.toArrow().sort_by("position").to_pylist()
    return {
        conv_id: [row for row in rows if row["conv_id"] == conv_id]
        for conv_id in CONVERSATIONS
    }


def parse_messages(rows: list[dict]) -> list[dict]:
    return [json.loads(row["json"]) for row in rows]


def summarize_conversation(rows: list[dict]) -> tuple:
    """Return a conversation's message count, call count, errors and the `valid` flag shared by all its rows."""
    ((n_messages, valid),) = {(row["n_messages"], row["valid"]) for row in rows}
    assert [row["position"] for row in rows] == list(range(1, n_messages + 1))
    return (
        n_messages,
        sum(row["n_calls"] for row in rows),
        [error for row in rows for error in row["errors"]],
        valid,
    )


def test_tool_results_follow_calls_in_dependency_order(transcripts):
    assert parse_messages(transcripts[1]) == [
        {"role": "user", "content": 'Où "aller"?\n'},
        {
            "role": "assistant",
            "tool_calls": [
                call("a", name="trip", arguments={"days": 2, "mode": "bus"}),
                call("b", "a"),
            ],
        },
        {"role": "tool", "content": "first", "tool_call_id": "a"},
        {"role": "tool", "content": "second", "tool_call_id": "b"},
        {"role": "assistant", "content": "Voilà."},
    ]
    assert summarize_conversation(transcripts[1]) == (5, 2, [], True)


def test_all_json_is_canonical(transcripts):
    for text in (
        row["json"]
        for rows in transcripts.values()
        for row in rows
        if "inexact_number" not in row["errors"]
    ):
        assert text == json.dumps(
            json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )


@pytest.mark.parametrize("conv_id", PLANS)
def test_calls_are_in_kahn_topological_order(transcripts, conv_id):
    sorter = TopologicalSorter(PLANS[conv_id])
    expected = []
    sorter.prepare()
    while ready_ids := sorted(sorter.get_ready(), key=list(PLANS[conv_id]).index):
        expected += ready_ids
        sorter.done(*ready_ids)
    call_message, *results = parse_messages(transcripts[conv_id])
    assert (
        [tool_call["id"] for tool_call in call_message["tool_calls"]]
        == [result["tool_call_id"] for result in results]
        == expected
    )


def test_reports_all_errors_without_dropping_messages(transcripts):
    expected_errors = """early:unmet_dependency missing_id behind:cyclic_dependency x:cyclic_dependency y:cyclic_dependency
        late:unknown_tool x:duplicate_id bad:malformed_arguments bad:missing_result late:repeated_result
        nobody:orphan_result malformed_calls"""
    assert summarize_conversation(transcripts[2]) == (
        len(CONVERSATIONS[2]),
        8,
        expected_errors.split(),
        False,
    )
    assert parse_messages(transcripts[2])[-1] == {
        "role": "assistant",
        "raw_tool_calls": "[1, 2",
    }


def test_only_turn_order_matters_and_valid_flag_covers_all_turns(transcripts):
    for conv_id in TURN_NUMBERINGS:
        assert parse_messages(transcripts[conv_id]) == parse_messages(transcripts[5])
        assert summarize_conversation(transcripts[conv_id]) == (
            3,
            1,
            ["a:missing_result"],
            False,
        )


def test_flattens_nested_calls_and_preserves_unknown_fields(transcripts):
    calls = parse_messages(transcripts[8])[0]["tool_calls"]
    assert calls == [
        {"id": "a", "type": "function", "name": "trip", "arguments": {"days": 2}},
        {
            "id": "b",
            "name": "any",
            "arguments": {},
            "function": {"strict": True},
            "trace": {"z": [1.5, None]},
        },
    ]
    assert summarize_conversation(transcripts[8]) == (3, 2, [], True)


def test_inexact_numbers_are_flagged_and_kept_as_raw_text(transcripts):
    for row, (_, _, _, raw_calls, _), is_exact in zip(
        transcripts[9], CONVERSATIONS[9], JSON_NUMBER_CASES.values(), strict=True
    ):
        assert ("inexact_number" not in row["errors"]) == is_exact, raw_calls
        assert json.loads(row["json"]).get("raw_tool_calls") == (
            None if is_exact else raw_calls
        )


def test_handles_null_empty_and_very_large_values(transcripts):
    assert [message.get("content") for message in parse_messages(transcripts[3])] == [
        None,
        "",
        "none",
        "long " * 200_000,
    ]
    assert [message["role"] for message in parse_messages(transcripts[None])] == [
        "assistant",
        "tool",
    ]
    assert all(row["valid"] for row in transcripts[3] + transcripts[None])


def test_long_conversation_with_tied_turns_preserves_order(transcripts):
    texts = [message["content"] for message in parse_messages(transcripts[4])]
    assert sorted(texts) == sorted(row[2] for row in CONVERSATIONS[4])
    assert texts[:60] + texts[-39:] == [str(turn) for turn in range(100) if turn != 60]
    assert summarize_conversation(transcripts[4]) == (400, 0, [], True)


def test_query_plan_has_no_python_udfs_or_cross_joins(formatted, capsys):
    formatted.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_conversations_without_tool_columns(spark):
    messages_df = frame(spark, BASIC_MESSAGE_SCHEMA, [(1, 0, "user", "hi")]).withColumn(
        "tool_calls", F.lit(7)
    )
    expected = '{"content":"hi","role":"user"}'
    assert tuples(format_conversations(messages_df, {}).select("json")) == [(expected,)]


def test_empty_table(spark):
    assert (
        format_conversations(
            frame(spark, TOOL_MESSAGE_SCHEMA, []), TOOL_SCHEMAS
        ).count()
        == 0
    )


def test_schema_violations(spark):
    cases = {
        '{"days": 3, "mode": null, "via": [{"name": "Pau", "more": 1}]}': [],
        '{"days": 9.0, "mode": 2, "via": null}': [],
        '{"days": 2.5, "mode": "2"}': ["enum:$.mode", "type:$.days"],
        '{"days": "3"}': ["type:$.days"],
        '{"days": true}': ["type:$.days"],
        '{"days": null}': ["type:$.days"],
        '{"days": 0, "x": 1}': ["additionalProperties:$.x", "minimum:$.days"],
        '{"days": 10, "via": {}}': ["maximum:$.days", "type:$.via"],
        '{"via": [{}, {"name": "a"}, 4]}': [
            "minLength:$.via[1].name",
            "pattern:$.via[1].name",
            "required:$.days",
            "required:$.via[0].name",
            "type:$.via[2]",
        ],
        '{"days": 1, "via": [{"name": "Bordeaux"}]}': ["maxLength:$.via[0].name"],
        "[]": ["type:$"],
    }
    arguments_df = frame(spark, "text string", [(text,) for text in cases])
    violations = SchemaRegistry(TOOL_SCHEMAS).violations(
        F.lit("trip"), F.parse_json("text")
    )
    assert_rows_equal(arguments_df.select("text", violations), list(cases.items()))


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        SchemaRegistry({"tool": {"properties": {"a": {"oneOf": []}}}})
