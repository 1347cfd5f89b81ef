"""Chat records in which every tool call stands with its result.

Calls and results are joined by their identifier, put in an order in which
every call follows the one it builds on, checked against the tools' parameter
schemas and written as canonical JSON: sorted keys, no spare white space.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window, functions as F

CALL = ["conv_id", "call_id"]
#: Type names of JSON schemas and the types that Spark finds in a parsed value.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT|DECIMAL\\(\\d+,0\\)", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*", "null": "VOID"}


def canonical_json(text: Column) -> Column:
    """The same JSON value with sorted keys and no white space; null if it can't be parsed or repeats a key."""
    return F.to_json(F.try_parse_json(text))


def argument_errors(name: Column, arguments: Column, tools: dict[str, dict]) -> Column:
    """What is wrong with the arguments of a call, sorted; empty if nothing is.

    ``tools`` maps a tool's name to its parameters as a JSON schema object with
    ``properties`` (each with a ``type`` or a list of them, and an ``enum``), ``required`` and ``additionalProperties``.
    """
    given = F.from_json(arguments, "map<string,variant>")
    keys = F.map_keys(given)
    errors = F.array(F.lit("unknown tool"))
    for tool, schema in sorted(tools.items()):
        properties = schema.get("properties", {})
        found = [F.when(~F.coalesce(F.array_contains(keys, key), F.lit(False)), F.lit(f"{key}: missing")) for key in schema.get("required", [])]
        for key, value in properties.items():
            if "type" in value:
                kind = F.schema_of_variant(F.element_at(given, F.lit(key)))
                types = [value["type"]] if isinstance(value["type"], str) else value["type"]
                found.append(F.when(~kind.rlike(f"^({'|'.join(JSON_TYPES[t] for t in types)})$"), F.lit(f"{key}: not of type {' or '.join(types)}")))
            if "enum" in value:
                allowed = [json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False) for v in value["enum"]]
                found.append(F.when(~F.to_json(F.element_at(given, F.lit(key))).isin(allowed), F.lit(f"{key}: not one of the allowed values")))
        extra = F.array()
        if not schema.get("additionalProperties", True):
            extra = F.transform(F.array_except(keys, F.array(*map(F.lit, properties)).cast("array<string>")), lambda k: F.concat(k, F.lit(": unknown")))
        own = F.array_sort(F.concat(F.array_compact(F.array(*found).cast("array<string>")), F.coalesce(extra.cast("array<string>"), F.array().cast("array<string>"))))
        errors = F.when(name == tool, own).otherwise(errors)
    return F.when(canonical_json(arguments).isNull() | ~F.ltrim(arguments).startswith("{"), F.array(F.lit("arguments: not a JSON object"))).otherwise(errors)


def call_order(calls: DataFrame) -> DataFrame:
    """conv_id, call_id, depth, ready and cyclic of every call.

    ``after`` names the call that a call builds on. depth counts the calls
    before it on that chain, ready is the last turn on the chain up to the call
    itself; sorted by (ready, depth), every call follows what it builds on.
    Each round doubles the length of chain that is known, so a chain of n calls
    takes about log2(n) joins. Calls on or behind a circle never reach a first
    call; they are cyclic and keep their own turn.
    """
    state = calls.select(*CALL, F.col("after").alias("up"), F.lit(0).alias("depth"), F.col("turn").alias("ready"))
    waiting = None
    while True:
        state = state.checkpoint()
        left = state.where("up is not null").count()
        if left in (0, waiting):
            break
        waiting = left
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), (F.col("depth") + 1).alias("more"), F.col("ready").alias("before"))
        # Rows that already know their whole chain skip the join.
        moved = state.where("up is not null").join(above, ["conv_id", "up"], "left").select(
            *CALL, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.greatest("ready", "before").alias("ready"),
        )
        state = state.where("up is null").unionByName(moved)
    cyclic = F.col("up").isNotNull()
    return state.join(calls.select(*CALL, "turn"), CALL).select(
        *CALL, F.when(cyclic, 0).otherwise(F.col("depth")).alias("depth"), F.when(cyclic, F.col("turn")).otherwise(F.col("ready")).alias("ready"), cyclic.alias("cyclic"),
    )


def number_calls(calls: DataFrame) -> DataFrame:
    """``calls`` with n, which counts the calls of one id, begin, the first n in the same message, and place, counted from there."""
    n = F.row_number().over(Window.partitionBy(*CALL).orderBy("turn", "slot", "name", "arguments", "after"))
    begin = F.min("n").over(Window.partitionBy(*CALL, "turn"))
    return calls.withColumn("n", n).withColumn("begin", begin).withColumn("place", F.col("n") - F.col("begin"))


def deal_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """begin and place of the call that each result belongs to, and whether it is surplus if there is none."""
    marks = calls.select(*CALL, "turn", "begin", F.lit(False).alias("is_result")).unionByName(results.withColumn("is_result", F.lit(True)), allowMissingColumns=True)
    same = Window.partitionBy(*CALL)
    last = F.max("begin").over(same.orderBy("turn", "is_result").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = marks.select(*CALL, "turn", "text", "is_result", last.alias("last"), F.max("begin").over(same).isNotNull().alias("surplus")).where("is_result")
    # Results that stand before every call of their id come after the others of the first one.
    begin = F.coalesce("last", F.lit(1))
    place = F.row_number().over(Window.partitionBy(*CALL, begin).orderBy(F.col("last").isNull(), "turn", "text")) - 1
    return found.select(*CALL, begin.alias("begin"), place.alias("place"), F.struct("turn", "text").alias("result"), "surplus")


def call_steps(calls: DataFrame) -> DataFrame:
    """conv_id, call_id, after and turn of every call, with the number of the call in both names."""
    own = F.struct("call_id", "n")
    marks = calls.select(*CALL, "turn", "slot", F.lit(1).alias("is_call")).unionByName(
        calls.where("after is not null").select("conv_id", F.col("after").alias("call_id"), "turn", "slot", F.lit(0).alias("is_call"), own.alias("own")), allowMissingColumns=True,
    )
    before = F.sum("is_call").over(Window.partitionBy(*CALL).orderBy("turn", "slot", "is_call").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = marks.withColumn("n", F.greatest(before, F.lit(1)).cast("int")).where("is_call = 0").select("conv_id", F.col("own").alias("call_id"), own.alias("after"), "turn")
    return after.unionByName(calls.where("after is null").select("conv_id", own.alias("call_id"), "turn"), allowMissingColumns=True)


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One record per message and per tool call, in an order that respects what calls build on.

    ``messages`` has conv_id, turn, role, text, tool_calls (an array of id,
    name, arguments and after) and tool_call_id, which a result carries. Sort
    the records of a conversation by (ready, depth, turn, slot). record is
    canonical JSON; status is ok, or the first of these that holds: cyclic,
    invalid (see errors), no result, and for a result whose id no call has, orphan.

    Ids may be used again within a conversation. A result belongs to the last
    message before it that makes a call with its id; if that message makes
    several, they get their results in order. Results left over have the status
    surplus. ``after`` means the last such call before, or else the first one.
    Messages without a conversation are left out; a call without an id can't
    have a result. Null texts are null in the record.
    """
    m = messages.where("conv_id is not null").select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    calls = (
        m.select("conv_id", "turn", F.posexplode("tool_calls").alias("slot", "call"))
        .select("conv_id", F.col("call.id").alias("call_id"), "turn", F.col("slot"), "call.name", "call.arguments", "call.after")
    )
    named = number_calls(calls.where("call_id is not null"))
    results = deal_results(named, m.where("tool_call_id is not null").select("conv_id", F.col("tool_call_id").alias("call_id"), "turn", "text"))
    order = call_order(call_steps(named)).select("conv_id", "call_id.*", "depth", "ready", "cyclic")
    linked = named.join(order, [*CALL, "n"], "left").join(results, [*CALL, "begin", "place"], "full").unionByName(calls.where("call_id is null"), allowMissingColumns=True)
    is_call = F.col("turn").isNotNull()
    errors = F.when(is_call, argument_errors(F.col("name"), F.col("arguments"), tools)).otherwise(F.array().cast("array<string>"))
    exchanges = linked.select("*", errors.alias("errors")).select(
        "conv_id", F.coalesce("ready", "turn", "result.turn").alias("ready"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("turn", "result.turn").alias("turn"), (F.coalesce("slot", F.lit(0)) + 1).alias("slot"), "call_id",
        F.when(~is_call, F.when(F.col("surplus"), "surplus").otherwise("orphan")).when(F.col("cyclic"), "cyclic").when(F.array_size("errors") > 0, "invalid").when(F.col("result").isNull(), "no result").otherwise("ok").alias("status"),
        "errors",
        _record(
            role=F.when(is_call, "tool_call").otherwise("tool"), id=F.col("call_id"), name=F.col("name"),
            arguments=F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.array("arguments"))), result=F.col("result.text"),
        ).alias("record"),
    )
    plain = m.where("tool_call_id is null and (text is not null or coalesce(size(tool_calls), 0) <= 0)").select(
        "conv_id", F.col("turn").alias("ready"), F.lit(0).alias("depth"), "turn", F.lit(0).alias("slot"), F.lit(None).cast("string").alias("call_id"),
        F.lit("ok").alias("status"), F.array().cast("array<string>").alias("errors"), _record(role=F.col("role"), content=F.col("text")).alias("record"),
    )
    return plain.unionByName(exchanges)


def _record(**fields: Column) -> Column:
    return F.to_json(F.struct(*[fields[name].alias(name) for name in sorted(fields)]), {"ignoreNullFields": "false"})
