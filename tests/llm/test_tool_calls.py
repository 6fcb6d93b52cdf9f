import json
import random

import pytest

from tessella.llm.tool_calls import link_tool_calls, order_calls

SCHEMAS = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "number"}, "unit": {"type": "string", "enum": ["m"]}},
                   "required": ["a"]}, "now": {}}
SCHEMA = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, needs array<string>, step string"


def call(conv, turn, call_id, tool, arguments, needs=()):
    return (conv, turn, "assistant", None, call_id, tool, arguments, list(needs), "clash")


def result(conv, turn, call_id, text):
    return (conv, turn, "tool", text, call_id, None, None, None, "clash")


def test_calls_are_linked_checked_and_ordered(spark):
    # A made-up log of chats.
    rows = [
        (1, 0, "user", "Add, please", None, None, None, None, ""),
        call(1, 1, "c", "add", '{"b": 2.5, "a": 1}', ["a", "b"]), call(1, 2, "b", "now", "{}", ["a"]), call(1, 3, "a", "now", "{}"),
        result(1, 4, "a", "noon"), result(1, 4, "c", "3.5"), result(1, 5, "zz", "lost"),
        call(2, 1, "a", "add", '{"a": "1"}'), call(2, 2, "a", "now", "{}"), call(2, 3, "x", "now", "{}", ["y"]), call(2, 4, "y", "now", "{}", ["x"]),
        call(2, 5, "j", "add", "{a"), call(2, 6, "m", "add", '{"b": 1, "unit": "km"}'), call(2, 7, "u", "fly", "{}"), call(2, 8, "n", "now", "{}", ["none"]),
        call(None, None, "a", "now", None), (3, None, None, None, None, None, None, None, None),
    ]
    got = link_tool_calls(spark.createDataFrame(rows, SCHEMA), SCHEMAS).collect()
    assert len(got) == len(rows)
    first = sorted((r for r in got if r.conv_id == 1), key=lambda r: (r["at"], r.step, r.call_id or "", r.part))
    assert [(r.call_id, r.part, r.status) for r in first] == [
        (None, 0, "plain"), ("a", 0, "answered"), ("a", 1, "linked"), ("b", 0, "unanswered"), ("c", 0, "answered"),
        ("c", 1, "linked"), ("zz", 1, "orphan")]
    assert first[4].message == '{"role":"assistant","tool_call":{"arguments":{"a":1,"b":2.5},"id":"c","name":"add"}}'
    assert json.loads(first[5].message) == {"content": "3.5", "role": "tool", "tool_call_id": "c"}
    second = {(r.call_id, r["at"]): (r.status, r.errors) for r in got if r.conv_id == 2}
    assert second == {
        ("a", 1): ("invalid", ["a is no integer"]), ("a", 2): ("repeated", []), ("x", 3): ("unordered", []), ("y", 4): ("unordered", []),
        ("j", 5): ("invalid", ["arguments are no JSON"]), ("m", 6): ("invalid", ["a is missing", "unit has an unknown value"]),
        ("u", 7): ("invalid", ["unknown tool"]), ("n", 8): ("unordered", [])}


def test_empty_table(spark):
    assert link_tool_calls(spark.createDataFrame([], SCHEMA), SCHEMAS).count() == 0


def test_schemas_with_other_keywords_are_refused(spark):
    log = spark.createDataFrame([call(1, 1, "a", "add", "{}")], SCHEMA)
    with pytest.raises(ValueError, match="minimum"):
        link_tool_calls(log, {"add": {"properties": {"a": {"type": "integer", "minimum": 1}}}})
    with pytest.raises(ValueError, match="additionalProperties"):
        link_tool_calls(log, {"add": {"additionalProperties": False}})


def test_long_chains_take_few_rounds(spark):
    # Made-up chains: one in the order of the log, one against it, and one of calls that need the two before them.
    size = 300
    rows = [call(1, i, f"f{i}", "now", "{}", [f"f{i - 1}"] if i else []) for i in range(size)]
    rows += [call(2, size - i, f"b{i}", "now", "{}", [f"b{i - 1}"] if i else []) for i in range(size)]
    rows += [call(3, i * 7, f"t{i}", "now", "{}", [f"t{j}" for j in (i - 1, i - 2) if j >= 0]) for i in range(size)]
    calls = spark.createDataFrame(rows, SCHEMA)
    placed = order_calls(calls)
    got = {(r.conv_id, r.call_id): (r["at"], r.step) for r in placed.collect()}
    want = {(1, f"f{i}"): (i, i) for i in range(size)} | {(2, f"b{i}"): (size, i) for i in range(size)} \
        | {(3, f"t{i}"): (i * 7, i) for i in range(size)}
    assert got == want
    assert placed._jdf.queryExecution().analyzed().toString().count("Union") < 12


def test_order_of_random_needs(spark):
    draw = random.Random(5)
    rows, want = [], {}
    for conv in range(12):
        needs = {i: draw.sample(range(40), draw.choice([0, 0, 1, 2, 3])) for i in range(36)}  # 36 to 39 are missing
        turns = {i: draw.randrange(1500) for i in needs}
        rows += [call(conv, turns[i], str(i), "now", "{}", [str(n) for n in needs[i]]) for i in needs]
        places = {}
        while new := {i: (max([turns[i]] + [places[n][0] for n in needs[i]]), max([0] + [places[n][1] + 1 for n in needs[i]]))
                      for i in needs if i not in places and all(n in places for n in needs[i])}:
            places |= new
        want |= {(conv, str(i)): place for i, place in places.items()}
    got = {(r.conv_id, r.call_id): (r["at"], r.step) for r in order_calls(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want
