"""Chat messages for tool calls: linked, ordered, checked and serialised.

Calls and results meet by identifier in a hash join. A call that uses results of
others comes after them: its step is one more than the latest it needs. Arguments
are checked against the tool's schema, and every message becomes canonical JSON, so
that equal messages are equal text. No conversation has to fit one task.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import shared_root

KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}
ID = ["conv_id", "call_id"]


def faults(value: object, schema: dict, at: str = "$") -> list[str]:
    """Where ``value`` departs from a JSON schema (type, enum, minimum, maximum,
    required, properties, additionalProperties, items)."""
    kind = schema.get("type")
    if kind and (not isinstance(value, KINDS[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{at}: not of type {kind}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{at}: not an allowed value")
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        if schema.get("additionalProperties") is False:
            found += [f"{at}.{name}: not expected" for name in sorted(value.keys() - known.keys())]
        for name in sorted(value.keys() & known.keys()):
            found += faults(value[name], known[name], f"{at}.{name}")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            found += faults(item, schema["items"], f"{at}[{i}]")
    return found


def canonical_json(value: object) -> str:
    """Sorted names, no spaces, characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_call(call_id: str | None, name: str | None, arguments: str | None, schemas: dict) -> tuple[str, list[str]]:
    """The call's message and the faults of its arguments."""
    try:
        value = json.loads(arguments or "")
        found = faults(value, schemas[name]) if name in schemas else ["unknown tool"]
    except (ValueError, RecursionError):
        value, found = arguments, ["not JSON"]
    return canonical_json({"role": "assistant", "tool_call": {"id": call_id, "name": name, "arguments": value}}), found


def call_message(schemas: dict[str, dict]) -> Column:
    def check(ids: pa.Array, names: pa.Array, arguments: pa.Array) -> pa.Array:
        rows = [check_call(*row, schemas) for row in zip(*(c.to_pylist() for c in (ids, names, arguments)))]
        message, found = zip(*rows) if rows else ([], [])
        return pa.StructArray.from_arrays([pa.array(message, pa.string()), pa.array(found, pa.list_(pa.string()))], names=["message", "faults"])
    return F.arrow_udf(check, "message string, faults array<string>")("call_id", "name", "arguments")


def result_message() -> Column:
    def write(ids: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array([canonical_json({"role": "tool", "tool_call_id": i, "content": c})
                         for i, c in zip(ids.to_pylist(), contents.to_pylist())], pa.string())
    return F.arrow_udf(write, "string")("call_id", "content")


def order_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of all distinct calls: 0 where a call needs no other of
    its conversation, else one more than the last it needs. Calls that wait for each
    other in a circle get no step. Each round settles one step of all conversations."""
    known = calls.select(*ID).distinct()
    needs = (calls.select(*ID, F.explode("needs").alias("needed")).distinct()
             .join(known.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"]).checkpoint())
    steps = known.join(needs, ID, "left_anti").withColumn("step", F.lit(0)).checkpoint()
    latest, step = steps, 0
    while not needs.isEmpty():
        step += 1
        met = latest.select("conv_id", F.col("call_id").alias("needed"))
        touched = needs.join(met, ["conv_id", "needed"]).select(*ID).distinct()
        needs = needs.join(met, ["conv_id", "needed"], "left_anti").checkpoint()
        latest = touched.join(needs, ID, "left_anti").withColumn("step", F.lit(step)).checkpoint()
        if latest.isEmpty():
            break
        steps = steps.unionByName(latest)
    return steps


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Messages of ``calls`` (conv_id, call_id, name, arguments, needs) and ``results``
    (conv_id, call_id, content), sorted: conv_id, step, call_id, part (0 call, 1
    result), answered, faults, message.

    Nothing is dropped but exact repeats. A call without result is marked as not
    answered, and so is a result without its call, which has the fault "no call".
    Different calls, or different results, with one id all stay, with the fault
    "repeated id". Calls in a circle, calls without id and results without a call
    have no step and come last."""
    shared_root(calls.sparkSession)
    same = Window.partitionBy(*ID)
    repeated = F.when((F.count(F.lit(1)).over(same) > 1) & F.col("conv_id").isNotNull() & F.col("call_id").isNotNull(), "repeated id")
    calls = calls.select(*ID, "name", "arguments", "needs").distinct().checkpoint()
    results = results.select(*ID, "content").distinct().checkpoint()
    steps = order_steps(calls.dropna(subset=ID)).checkpoint()
    known = calls.select(*ID).dropna().distinct().join(steps, ID, "left").withColumn("answered", F.lit(True))
    answers = results.select(*ID).dropna().distinct().withColumn("answered", F.lit(True))
    answered = F.coalesce("answered", F.lit(False)).alias("answered")
    asked = (calls.withColumn("repeated", repeated).join(steps, ID, "left").join(answers, ID, "left")
             .withColumn("m", call_message(schemas)).select(
                 "conv_id", "step", "call_id", F.lit(0).alias("part"), answered,
                 F.concat("m.faults", F.array_compact(F.array("repeated"))).alias("faults"), "m.message"))
    told = results.withColumn("repeated", repeated).join(known, ID, "left").select(
        "conv_id", "step", "call_id", F.lit(1).alias("part"), answered,
        F.array_compact(F.array(F.when(F.col("answered").isNull(), "no call"), "repeated")).alias("faults"), result_message().alias("message"))
    return asked.unionByName(told).orderBy("conv_id", F.col("step").asc_nulls_last(), "call_id", "part", "message")
