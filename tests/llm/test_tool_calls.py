"""Tool calls made up for the test: order, links, schema errors and canonical text."""

from __future__ import annotations

import json
import random

from celltrace.llm import tool_calls as tc

SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False, "properties": {"a": {"type": "integer", "minimum": 0}, "b": {}}}}


def call(conv, name, arguments, turn=1, tool="add"):
    return (conv, name, turn, tool, arguments if isinstance(arguments, (str, type(None))) else json.dumps(arguments), 0)


def test_calls_are_ordered_linked_and_checked(spark):
    need = lambda *ids: {"a": 1, "b": [{"$result": i} for i in ids]}
    calls = [call(1, "z", {"b": 2, "a": 1}), call(1, "y", need("z")), call(1, "x", need("y", "z", "gone")), call(1, "x", {"a": 9}, turn=5),
             call(2, "z", need("y")), call(2, "y", need("z")), call(2, "w", need("y")), call(2, "v", {"a": -1, "c": 1}), call(2, "u", "{oops"),
             call(2, "t", None), call(3, "é", {"a": {"$result": "q"}}, tool=None), call(None, "n", {"a": 1}), call(3, None, {"a": 1}), call(3, "s", {"a": True})]
    df = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, level int")
    results = spark.createDataFrame([(1, "z", 2, "three"), (1, "z", 1, "two"), (1, "y", 1, None), (9, "z", 1, "x")],
                                    "conv_id long, call_id string, turn long, content string")
    got = {(r["conv_id"], r["call_id"]): r for r in tc.link_tool_calls(df, results, SCHEMAS).collect()}
    assert len(got) == 11
    assert [got[1, c]["level"] for c in "zyx"] == [0, 1, 2]
    assert [got[2, c]["level"] for c in "zywv"] == [None, None, None, 0]
    assert got[1, "z"]["json"] == '{"arguments":{"a":1,"b":2},"id":"z","name":"add","result":"two"}'
    assert [got[1, c]["linked"] for c in "zyx"] == [True, True, False]
    assert got[2, "v"]["errors"] == ["arguments.c is not known", "arguments.a is below 0"]
    assert got[2, "u"]["errors"] == got[2, "t"]["errors"] == ["arguments are not a JSON object"]
    assert got[3, "é"]["errors"] == ["tool None is not known"] and got[3, "s"]["errors"] == ["arguments.a is not of type integer"]
    assert not got[1, "x"]["errors"]
    assert tc.link_tool_calls(df.limit(0), results.limit(0), SCHEMAS).collect() == []


def test_random_calls_against_plain_python(spark):
    """Made-up calls with ids that JSON escapes, odd numbers, deep values and results nobody asked for."""
    rng = random.Random(11)
    names = ["é", 'q"x', "back\\slash", "plain", "tab\t", "😀", "{}"]
    schema = {"go": {"type": "object", "properties": {"n": {"type": ["integer", "null"]}}}}
    calls, levels = [], {}
    for conv in range(30):
        for i, name in enumerate(names):
            needs = rng.sample(names[:i], min(i, rng.randrange(3)))
            levels[conv, name] = 1 + max((levels[conv, n] for n in needs), default=-1)
            calls.append((conv, name, i, "go", json.dumps({"n": rng.choice([1, None]), "from": [[{"$result": n}] for n in needs]})))
    calls += [(99, "nan", 0, "go", '{"n": NaN}'), (99, "endless", 0, "go", '{"n": 1e999}'), (99, "deep", 0, "go", '{"n": ' + "[" * 50_000 + "]" * 50_000 + "}"),
              (99, "type", 0, "go", '{"n": "x"}'), (99, "long", 0, "go", json.dumps({"x": "word " * 100_000}))]
    results = spark.createDataFrame([(0, "é", 1, "ok"), (0, "nobody", 1, "lost"), (None, "é", 1, "lost")], "conv_id long, call_id string, turn long, content string")
    table = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string")
    got = {(r["conv_id"], r["call_id"]): r for r in tc.link_tool_calls(table, results, schema).collect()}
    assert {k: r["level"] for k, r in got.items() if k[0] != 99} == levels and len(got) == len(calls)
    assert all(not r["errors"] for k, r in got.items() if k[0] != 99 or k[1] == "long")
    assert all("not a JSON object" in got[99, k]["errors"][0] for k in ("nan", "endless", "deep"))
    assert got[99, "type"]["errors"] == ["arguments.n is not of type integer or null"]
    assert sorted(r["content"] for r in tc.results_without_call(table, results).collect()) == ["lost", "lost"]
