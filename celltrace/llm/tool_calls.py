"""Link tool calls of conversations to their results and write them as canonical JSON.

A call names a tool and its arguments; an argument may stand for the result of
another call of the conversation, written ``{"$result": "<call id>"}``.  Calls
meet their results by a join on (conversation, call id), are ordered so that
each comes after those it needs, and are checked against the tools' schemas.

The order is found level by level with joins over all conversations at once, in
as many rounds as the longest chain of calls has links.  No conversation is
gathered in one task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.corpus import stored

KEY = ["conv_id", "call_id"]
DEEPEST = 100

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def schema_errors(value: Any, schema: dict, at: str = "arguments") -> list[str]:
    """What keeps a value from its JSON schema.

    Understands type (also a list of them), enum, required, properties, additionalProperties (false),
    items, minimum and maximum.  A reference to another call's result fits
    anything.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return [f"{at} is not of type {' or '.join(kinds)}"]
    errors = [f"{at} is not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)):
        errors += [f"{at} is below {schema['minimum']}"] if value < schema.get("minimum", value) else []
        errors += [f"{at} is above {schema['maximum']}"] if value > schema.get("maximum", value) else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{k} is missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            errors += [f"{at}.{k} is not known" for k in sorted(value) if k not in known]
        errors += [e for k in sorted(value) if k in known for e in schema_errors(value[k], known[k], f"{at}.{k}")]
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, x in enumerate(value) for e in schema_errors(x, schema["items"], f"{at}[{i}]")]
    return errors


def canonical(value: Any) -> str:
    """JSON with sorted keys and no optional white space: equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _finite(text: str) -> float:
    if not math.isfinite(value := float(text)):
        raise ValueError(text)
    return value


def parsed(text: str | None) -> tuple[Any, list[str]]:
    """The value of a JSON text, and the ids of the calls whose results it needs.

    What is no JSON gives None: also NaN and numbers without end, and values
    nested more than ``DEEPEST`` levels.
    """
    try:
        value = json.loads(text, parse_constant=_finite, parse_float=_finite)
    except (TypeError, ValueError, RecursionError):
        return None, []
    needs, level, depth = [], [value], 0
    while level:
        if (depth := depth + 1) > DEEPEST:
            return None, []
        needs += [v["$result"] for v in level if isinstance(v, dict) and set(v) == {"$result"} and isinstance(v["$result"], str)]
        level = [x for v in level if isinstance(v, (dict, list)) for x in (v.values() if isinstance(v, dict) else v)]
    return value, needs


def _needs(arguments: pa.Array) -> pa.Array:
    return pa.array([parsed(a)[1] for a in arguments.to_pylist()], pa.list_(pa.string()))


def _serialise(frames: Iterator[pd.DataFrame], schemas: dict[str, dict]) -> Iterator[pd.DataFrame]:
    for f in frames:
        errors, lines = [], []
        for call_id, name, arguments, result in zip(f["call_id"], f["name"], f["arguments"], f["result"]):
            value, _ = parsed(arguments)
            found = ["arguments are not a JSON object"] if not isinstance(value, dict) else []
            found += [f"tool {name} is not known"] if name not in schemas else [] if found else schema_errors(value, schemas[name])
            errors.append(found)
            lines.append(canonical({"id": call_id, "name": name, "arguments": value if isinstance(value, dict) else arguments, "result": result}))
        yield f[["conv_id", "call_id", "turn", "level"]].assign(linked=f["has_result"], errors=errors, json=lines)


def call_levels(calls: DataFrame) -> DataFrame:
    """``calls`` with their level: 0 without needs, otherwise one above the highest call needed.

    Needs of calls that do not exist are passed over.  Calls that need each
    other in a circle, and those that need them, have no level.
    """
    named = F.arrow_udf(_needs, "array<string>")("arguments")
    needs = calls.select("conv_id", F.col("call_id").alias("by"), F.explode(F.array_distinct(named)).alias("call_id")).join(calls.select(KEY), KEY)
    waiting = stored(needs, "call-needs")
    levels = stored(calls.select(KEY).join(waiting.select("conv_id", F.col("by").alias("call_id")), KEY, "left_anti")
                    .withColumn("level", F.lit(0)), "call-levels")
    newest, level = levels, 0
    while not newest.isEmpty() and not waiting.isEmpty():
        level += 1
        open_ = stored(waiting.join(newest.select(KEY), KEY, "left_anti"), "call-needs")
        by = F.col("by").alias("call_id")
        newest = stored(waiting.select("conv_id", by).distinct().join(open_.select("conv_id", by), KEY, "left_anti")
                        .withColumn("level", F.lit(level)), "call-levels")
        levels, waiting = levels.unionByName(newest), open_
    return calls.join(levels, KEY, "left")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every call with its result, level, errors and canonical JSON.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON text).  ``results``:
    conv_id, call_id, turn, content.  Calls without a conversation or an id
    cannot be linked and are left out.  Of calls or results that repeat an id,
    the one of the earliest turn counts.  Results without a call are not in the
    output; ``results_without_call`` gives them.  Reading a conversation by (turn,
    level, call_id) puts each call after those it needs within its turn.
    """
    first = F.min(F.struct("turn", "name", "arguments")).alias("c")
    named = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(KEY).agg(first).select(*KEY, "c.*")
    answers = results.groupBy(KEY).agg(F.min(F.struct("turn", "content"))["content"].alias("result")).withColumn("has_result", F.lit(True))
    linked = call_levels(stored(named, "tool-calls")).join(answers, KEY, "left").withColumn("has_result", F.coalesce("has_result", F.lit(False)))
    return linked.withColumn("level", F.col("level").cast("double")).mapInPandas(
        lambda f: _serialise(f, schemas),
        "conv_id long, call_id string, turn long, level double, linked boolean, errors array<string>, json string"
    ).withColumn("level", F.when(~F.isnan("level"), F.col("level")).cast("int"))


def results_without_call(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Results whose conversation has no call of that id, or that name no conversation or id."""
    return results.join(calls.select(KEY).distinct(), KEY, "left_anti")
