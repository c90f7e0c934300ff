"""Tool calls of small made-up chats."""

from __future__ import annotations

import json

from rewardlens.llm.tool_chat import call_steps, format_tool_calls

SCHEMAS = {"search": {"query": ("string", True), "limit": ("integer", False)}, "now": {}}
CALLS = "conv_id long, call_id string, name string, arguments string, after string"
RESULTS = "conv_id long, call_id string, content string, name string"


def test_links_order_errors_and_json(spark):
    calls = [(1, "a", "search", '{"query": "x", "limit": 3}', "b"), (1, "b", "now", "{}", None), (1, "c", "search", '{"limit":"3","z":1}', "a"),
             (1, "d", "fly", "{}", "gone"), (1, "e", "now", "[1]", None), (1, "f", "now", "{bad", None), (2, "a", "now", "{}", "b"),
             (2, "b", "now", "{}", "a"), (3, "a", "now", "{}", None), (3, "a", "now", "{}", None), (3, "b", "now", '{"q":1}', None),
             (3, "b", "now", "{}", None), (None, "a", "now", "{}", None), (4, "n", None, None, None)]
    results = [(1, k, f'said "{k}"', "clash") for k in "abcdef"] + [(2, "a", None, ""), (3, "a", "1", ""), (3, "a", "2", ""), (9, "q", "lost", "")]
    rows = {(r.conv_id, r.call_id): r for r in format_tool_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()}
    assert {k: (r.step, r.errors) for k, r in rows.items()} == {
        (1, "a"): (1, []), (1, "b"): (0, []), (1, "c"): (2, ["missing: query", "not integer: limit", "unknown: z"]),
        (1, "d"): (0, ["unknown tool"]), (1, "e"): (0, ["arguments are no JSON object"]), (1, "f"): (0, ["arguments are no JSON object"]),
        (2, "a"): (None, ["waits for itself"]), (2, "b"): (None, ["no result", "waits for itself"]), (3, "a"): (0, ["results differ"]),
        (3, "b"): (0, ["unknown: q", "no result", "calls differ"]), (9, "q"): (None, ["no call"]), (4, "n"): (0, ["arguments are no JSON object", "no result"])}
    assert rows[1, "a"].call == '{"arguments":{"limit":3,"query":"x"},"id":"a","name":"search","role":"assistant"}'
    assert json.loads(rows[1, "a"].result) == {"content": 'said "a"', "id": "a", "role": "tool"}
    assert all(json.loads(r.call) for r in rows.values() if r.call) and rows[3, "a"].copies == 2


def test_long_chains_and_empty_tables(spark):
    calls = spark.range(700).selectExpr("1L AS conv_id", "string(id) AS call_id", "string(id - 1) AS after")
    assert call_steps(calls).where("step = int(call_id)").count() == 700
    none = format_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS)
    assert none.count() == 0
