"""Tool calls of chat data as training text: linked to their results, ordered and validated.

Chat logs hold calls and results as separate messages that name each other by an
identifier. A hash join links them. A call may use the result of another one by
writing ``{"$result": "<call id>"}`` as an argument, so calls are ordered by what
they need: a call's step is one more than the highest step among those.
Arguments are checked against the tool's JSON schema, and each call is written as
canonical JSON (sorted keys, no spaces), so that equal calls are equal text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.session import materialize

TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "object": dict,
    "array": list,
    "null": type(None),
}


def canonical(value: object) -> str:
    """The one way to write a JSON value: keys sorted, no spaces, text unescaped where possible."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def needed(value: object) -> list[str]:
    """Identifiers of the calls whose results appear in an argument."""
    if isinstance(value, dict):
        if set(value) == {"$result"}:
            return [str(value["$result"])]
        return [x for v in value.values() for x in needed(v)]
    return [x for v in value for x in needed(v)] if isinstance(value, list) else []


def problem(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks ``schema``; null if it fits.

    Knows type, enum, required, properties, additionalProperties: false, items, minimum and
    maximum. The result of another call fits everywhere.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(
        isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds
    ):
        return f"{at}: not {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of the allowed values"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
            if found := problem(value[name], known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list):
        for i, item in enumerate(value):
            if found := problem(item, schema.get("items", {}), f"{at}[{i}]"):
                return found
    return None


def _read(calls: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Parse every call's arguments: canonical text (or the given one if it isn't JSON), first problem, calls it needs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(batch.column("name").to_pylist(), batch.column("arguments").to_pylist(), strict=True):
                try:
                    value = json.loads(text or "")
                    written = canonical(value)
                    written.encode()  # half a character, such as \ud800 alone, is no text
                    found = problem(value, tools[name]) if name in tools else "unknown tool"
                    rows.append((written, found, sorted(set(needed(value)))))
                except (ValueError, RecursionError):
                    rows.append((text, "arguments: not JSON", []))
            written, found, needs = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("conv_id", "turn", "call_id", "name")),
                    pa.array(written, pa.string()),
                    pa.array(found, pa.string()),
                    pa.array(needs, pa.list_(pa.string())),
                ],
                ["conv_id", "turn", "call_id", "name", "arguments", "problem", "needs"],
            )

    kinds = ", ".join(f"{c} {calls.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn", "call_id", "name"))
    return calls.select("conv_id", "turn", "call_id", "name", "arguments").mapInArrow(
        read, f"{kinds}, arguments string, problem string, needs array<string>"
    )


def _steps(calls: DataFrame) -> DataFrame:
    """The step of every call that needs others; calls in a circle, or after one, have none.

    Each pass settles the calls whose needs are settled, so there are as many passes as the longest
    chain of calls has links.
    """
    keys = ["conv_id", "call_id"]
    needs = materialize(calls.select(*keys, F.explode("needs").alias("need")).distinct())
    waiting = needs.select(*keys).distinct()
    known = calls.select(*keys).distinct()
    missing = needs.join(known.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti")
    needs = materialize(needs.join(missing.select(*keys).distinct(), keys, "left_anti"))
    settled = materialize(known.join(waiting, keys, "left_anti").withColumn("step", F.lit(0)))
    done = settled.limit(0)
    while not settled.isEmpty():
        done = done.unionByName(settled)
        met = needs.join(done.select("conv_id", F.col("call_id").alias("need"), "step"), ["conv_id", "need"], "left")
        ready = met.groupBy(*keys).agg(F.max("step").alias("step"), F.count(F.when(F.col("step").isNull(), 1)).alias("open"))
        settled = materialize(
            ready.where("open = 0").select(*keys, F.col("step") + 1).toDF(*keys, "step").join(done, keys, "left_anti")
        )
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Link calls to their results and write each as canonical JSON.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments`` (JSON text);
    ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``content``; ``tools`` maps a tool's name to
    the JSON schema of its arguments. Other columns are ignored.

    One row per call: ``conv_id``, ``step``, ``turn``, ``call_id``, ``name``, ``problem`` (the first of:
    null or repeated identifier, arguments that don't fit, needs that can't be met, no result),
    ``arguments``, as canonical JSON if they are JSON, and ``message``, the canonical JSON of a call without problems. Sorted by step, turn and call_id, a conversation's calls
    stand after all that they need. A repeated result counts once, the earliest by turn and content. Calls
    that repeat an identifier within a conversation all have a problem. Results without a call are
    left out. Empty tables give no rows.
    """
    keys = ["conv_id", "call_id"]
    read = materialize(_read(calls, tools))
    named = read.dropna(subset=keys)
    counts = named.groupBy(*keys).agg(F.count("*").alias("copies"))
    first = (
        results.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min(F.struct(F.col("turn").alias("result_turn"), "content")).alias("result"))
    )
    linked = (
        read.join(counts, keys, "left")
        .join(_steps(named).withColumnRenamed("step", "found"), keys, "left")
        .join(first, keys, "left")
    )
    why = (
        F.when(F.col("copies").isNull(), "no identifier")
        .when(F.col("copies") > 1, "repeated identifier")
        .when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("found").isNull(), "needs a call that is missing or waits for this one")
        .when(F.col("result.content").isNull(), "no result")
    )
    kinds = {c: read.schema[c].dataType.simpleString() for c in ("conv_id", "turn", "call_id", "name")}
    out = linked.withColumn("problem", why).select(
        "conv_id", F.col("found").alias("step"), "turn", "call_id", "name", "problem", "arguments", F.col("result.content").alias("result")
    )
    schema = (
        f"conv_id {kinds['conv_id']}, step int, turn {kinds['turn']}, call_id {kinds['call_id']}, name {kinds['name']}, "
        "problem string, arguments string, message string"
    )
    return out.mapInArrow(_write, schema)


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the messages of calls without problems together; their arguments are canonical already."""
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("problem", "arguments", "call_id", "name", "result")]
        messages = [
            None if why else f'{{"arguments":{given},"id":{canonical(str(i))},"name":{canonical(name)},"result":{canonical(result)}}}'
            for why, given, i, name, result in zip(*columns, strict=True)
        ]
        same = [c for c in batch.schema.names if c != "result"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in same), pa.array(messages, pa.string())], [*same, "message"])
