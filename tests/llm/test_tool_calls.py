"""Linking, ordering and validating tool calls; all calls and results are made up for the test."""

import json

from spendscope.llm.tool_calls import canonical, link_tool_calls

TOOLS = {
    "look": {"type": "object", "required": ["at"], "properties": {"at": {"type": ["string", "integer"]}, "n": {"maximum": 3}}},
    "note": {"properties": {"tags": {"items": {"type": "string"}}}, "additionalProperties": False},
}

CALLS = "conv_id long, turn int, call_id string, name string, arguments string, step int, result string"
RESULTS = "conv_id long, turn int, call_id string, content string, copies int"

WAITS = "needs a call that is missing or waits for this one"


def test_calls_are_linked_ordered_and_validated(spark):
    calls = [
        ("second", "look", '{"n": 2, "at": {"$result": "first"}}'),
        ("first", "look", '{"at": "ü\\n"}'),
        ("third", "note", '{"tags": [{"$result": "second"}, {"$result": "first"}]}'),
        ("circle", "look", '{"at": {"$result": "back"}}'),
        ("back", "look", '{"at": {"$result": "circle"}}'),
        ("lost", "look", '{"at": {"$result": "nowhere"}}'),
        ("twice", "look", '{"at": 1}'),
        ("twice", "look", '{"at": 2}'),
        (None, "look", '{"at": 1}'),
        ("none", "look", None),
        ("half", "look", '{"at": "\\ud800"}'),
        ("deep", "look", "[" * 100_000),
        ("flag", "look", '{"at": true}'),
        ("high", "look", '{"at": 1, "n": 4}'),
        ("more", "note", '{"x": 1}'),
        ("tag", "note", '{"tags": ["a", 1]}'),
        ("what", "fly", "{}"),
        ("quiet", "look", '{"at": 1}'),
    ]
    rows = [(1, i, *c, 7, "own") for i, c in enumerate(calls)] + [(2, 0, "first", "note", "{}", 7, "own"), (None, 0, "x", "note", "{}", 7, "own")]
    results = [(1, 9, c[0], f'say "{c[0]}"', 1) for c in calls if c[0] != "quiet"]
    results += [(1, 10, "first", "late", 1), (2, 1, "first", "", 1), (1, 1, "nobody", "x", 1), (None, 1, None, None, 1)]
    linked = link_tool_calls(spark.createDataFrame(rows, CALLS), spark.createDataFrame(results, RESULTS), TOOLS).collect()
    assert len(linked) == len(rows)
    got = {(r.conv_id, r.call_id): r for r in linked}
    assert {k[1]: r.problem for k, r in got.items() if k[0] == 1} == {
        "first": None,
        "second": None,
        "third": None,
        "circle": WAITS,
        "back": WAITS,
        "lost": WAITS,
        "twice": "repeated identifier",
        None: "no identifier",
        "none": "arguments: not JSON",
        "half": "arguments: not JSON",
        "deep": "arguments: not JSON",
        "flag": "arguments.at: not string or integer",
        "high": "arguments.n: out of range",
        "more": "arguments.x: unknown",
        "tag": "arguments.tags[1]: not string",
        "what": "unknown tool",
        "quiet": "no result",
    }
    assert [got[1, c].step for c in ("first", "second", "third")] == [0, 1, 2]
    assert got[None, "x"].problem == "no identifier"
    message = got[1, "second"].message
    assert json.loads(message) == {"arguments": {"at": {"$result": "first"}, "n": 2}, "id": "second", "name": "look", "result": 'say "second"'}
    assert message == json.dumps(json.loads(message), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert json.loads(got[2, "first"].message)["result"] == ""


def test_every_message_is_its_own_canonical_form(spark):
    """Control characters, quotes and characters beyond ASCII, as text and as identifiers."""
    odd = "\x1f\x7f\u2028\"\\/é𝄞\t\0"
    calls = spark.createDataFrame([(1, 0, odd, "note", json.dumps({"tags": [odd]}), 7, "own")], CALLS)
    (got,) = link_tool_calls(calls, spark.createDataFrame([(1, 1, odd, odd, 1)], RESULTS), TOOLS).collect()
    message = json.loads(got.message)
    assert message == {"arguments": {"tags": [odd]}, "id": odd, "name": "note", "result": odd}
    assert got.message == canonical(message) and got.arguments == canonical(message["arguments"])


def test_empty_tables_give_no_rows(spark):
    assert link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), TOOLS).count() == 0
