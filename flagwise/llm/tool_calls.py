"""Tool calls of chat transcripts: linked to their results, ordered, validated and serialised."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagwise.session import materialize

#: The JSON Schema of each tool's arguments. Understood are type, enum, pattern, minimum, maximum, items, properties,
#: required and additionalProperties (false).
Schemas = dict[str, dict]
NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
TYPE_NAMES = {"string": "^STRING", "number": NUMBER, "integer": NUMBER, "boolean": "^BOOLEAN", "object": "^OBJECT", "array": "^ARRAY", "null": "^VOID"}


def schema_problems(value: Column, schema: dict, path: str = "") -> Column:
    """What is wrong with a variant value, as an array of texts that begin with the place; empty if it fits ``schema``."""
    place, none = path or "arguments", F.array().cast("array<string>")
    says = lambda wrong, text: F.when(wrong, F.array(F.lit(f"{place}: {text}"))).otherwise(none)
    kind, number, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "double"), F.to_json(value)
    is_a = {t: kind.rlike(name) for t, name in TYPE_NAMES.items()}
    is_a["integer"] = is_a["number"] & (number % 1 == 0)
    found = []
    if types := schema.get("type"):
        types = [types] if isinstance(types, str) else types
        fits = F.lit(False)
        for t in types:
            fits = fits | is_a[t]
        found.append(says(~fits, f"not a {' or '.join(types)}"))
    if "enum" in schema:
        found.append(says(~text.isin([json.dumps(v, separators=(",", ":"), ensure_ascii=False) for v in schema["enum"]]), "not an allowed value"))
    if "pattern" in schema:
        found.append(says(is_a["string"] & ~F.try_variant_get(value, "$", "string").rlike(schema["pattern"]), f"doesn't match {schema['pattern']}"))
    if "minimum" in schema:
        found.append(says(is_a["number"] & (number < schema["minimum"]), f"below {schema['minimum']}"))
    if "maximum" in schema:
        found.append(says(is_a["number"] & (number > schema["maximum"]), f"above {schema['maximum']}"))
    if "items" in schema:
        items = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda v: schema_problems(v, schema["items"], f"{path}[]"))
        found.append(F.when(is_a["array"], F.flatten(items)).otherwise(none))
    fields = schema.get("properties", {})
    for name in [*fields, *(r for r in schema.get("required", []) if r not in fields)]:
        inner = f"{path}.{name}" if path else name
        member = F.try_variant_get(value, f"$['{name}']", "variant")
        missing = F.array(F.lit(f"{inner}: missing")) if name in schema.get("required", []) else none
        found.append(F.when(is_a["object"], F.when(member.isNull(), missing).otherwise(schema_problems(member, fields.get(name, {}), inner))).otherwise(none))
    if schema.get("additionalProperties") is False:
        extra = F.filter(F.json_object_keys(text), lambda k: ~k.isin(list(fields)))
        prefix = f"{path}." if path else ""
        found.append(F.when(is_a["object"], F.transform(extra, lambda k: F.concat(F.lit(prefix), k, F.lit(": unknown")))).otherwise(none))
    return F.concat(none, *found)


def argument_problems(tool: Column, arguments: Column, schemas: Schemas) -> Column:
    """The problems of parsed arguments under the schema of their tool."""
    found = F.when(arguments.isNull(), F.array(F.lit("arguments: not JSON")))
    for name, schema in schemas.items():
        found = found.when(tool == name, schema_problems(arguments, schema))
    return found.otherwise(F.array(F.lit("tool: unknown")))


def levels_by_rounds(calls: DataFrame) -> DataFrame:
    """``row`` and ``level`` of calls: 0 for those that need no other, else one more than the highest they need.

    Who needs an identifier needs all calls that share it. Calls that wait for one another in a circle get no row.
    There are as many rounds as the longest chain has calls.
    """
    needs = calls.select("row", "conv_id", "call_id", F.explode("needs").alias("need")).distinct()
    known = calls.where("conv_id != ''").select("conv_id", F.col("call_id").alias("need"))
    waiting = materialize(needs.join(known, ["conv_id", "need"], "left_semi"), "waiting")
    placed, level = materialize(calls.select("row").join(waiting, "row", "left_anti").withColumn("level", F.lit(0)), "placed"), 0
    while not waiting.isEmpty():
        open_ids = waiting.select("conv_id", F.col("call_id").alias("need"))
        left = materialize(waiting.join(open_ids, ["conv_id", "need"], "left_semi"), "waiting")
        level += 1
        newest = materialize(waiting.select("row").distinct().join(left, "row", "left_anti").withColumn("level", F.lit(level)), "placed")
        if newest.isEmpty():
            break
        placed, waiting = placed.union(newest), left
    return placed


def call_levels(calls: DataFrame) -> DataFrame:
    """``row`` and ``level`` of calls, so that in the order of ``level`` and ``position`` each follows those it needs.

    In most chats every call needs earlier ones only. Their own order will do then, at level 0, however long their chains
    are. Chats in which a call needs a later one, or in which positions are unknown, get their levels round by round.
    """
    needs = calls.where("conv_id != ''").select("conv_id", "position", F.explode("needs").alias("call_id"))
    needed = calls.where("call_id != ''").groupBy("conv_id", "call_id").agg(F.max(F.struct(F.isnull("position"), "position")).alias("last"))
    late = needs.join(needed, ["conv_id", "call_id"]).where(~F.coalesce(F.col("last.position") < F.col("position"), F.lit(False)))
    late = materialize(late.select("conv_id").distinct(), "chats-out-of-order")
    in_order = calls.join(late, "conv_id", "left_anti").select("row", F.lit(0).alias("level"))
    return in_order if late.isEmpty() else in_order.union(levels_by_rounds(materialize(calls.join(late, "conv_id", "left_semi"), "calls")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """Join calls (``conv_id``, ``call_id``, ``tool``, ``arguments``, ``needs``) with results (``conv_id``, ``call_id``, ``content``).

    Both may have a ``position``, their place in the conversation; other columns are ignored.
    Returns one row per call, and one per result without a call: ``level`` (see ``call_levels``; null for calls that wait
    for one another in a circle), ``status`` (``answered``, ``unanswered`` or ``no call``), ``problems`` of the arguments
    and ``canonical``, the call as JSON with sorted keys and no spare white space. Calls that share an identifier are
    numbered by position, tool and arguments, results by position and content, and equal ``number`` links them;
    ``n_calls`` and ``n_results`` say how many share it. Rows without an identifier or a conversation are linked with
    nothing. ``needs`` that name no call of the conversation are void. Texts may be of any length, and empty tables give
    an empty one.
    """
    key = ["conv_id", "call_id"]

    def numbered(df: DataFrame, columns: list[str], count: str) -> DataFrame:
        """Rows with marked identifiers, which tell null from an empty text, numbered among those that share one."""
        if "position" not in df.columns:
            df = df.withColumn("position", F.lit(None).cast("int"))
        marked = {k: F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("")) for k in key}
        df = materialize(df.select("position", *columns, *key).withColumns(marked).withColumn("row", F.monotonically_increasing_id()), count)
        # What can't be linked forms a group of its own, row by row.
        df = df.withColumn("alone", F.when((F.col("conv_id") == "") | (F.col("call_id") == ""), F.col("row")).otherwise(-1))
        same = Window.partitionBy(*key, "alone")
        order = same.orderBy("position", *(c for c in columns if c != "needs"), "row")
        return df.withColumns({"number": F.row_number().over(order), count: F.count("*").over(same)})

    needs = F.transform(F.coalesce("needs", F.array().cast("array<string>")), lambda n: F.concat(F.lit("="), n))
    called = numbered(calls.withColumn("needs", needs), ["tool", "arguments", "needs"], "n_calls")
    called = called.join(call_levels(called), "row", "left").drop("row", "needs")
    answers = numbered(results, ["content"], "n_results").drop("row")
    # An identifier and number occur once on each side, so the hash tables are even. Lonely rows never meet.
    meet = [*key, "number", "side"]
    side = lambda df, alone: df.withColumn("side", F.when(F.col("alone") < 0, -1).otherwise(alone)).drop("alone")
    called, answers = side(called, F.col("alone") * 2), side(answers, F.col("alone") * 2 + 1).withColumnRenamed("position", "answered_at")
    linked = called.join(answers.hint("shuffle_hash"), meet, "full")
    # The numbers of both sides, also where only one has a row left.
    linked = linked.withColumns({"has_call": F.col("n_calls").isNotNull(), "has_result": F.col("n_results").isNotNull(), "parsed": F.try_parse_json("arguments")})
    totals = Window.partitionBy(*key, "side")
    shared = {c: F.coalesce(F.max(c).over(totals), F.lit(0)) for c in ("n_calls", "n_results")}
    status = F.when(~F.col("has_call"), "no call").when(~F.col("has_result"), "unanswered").otherwise("answered")
    plain = lambda k: F.when(F.col(k) != "", F.substring(k, 2, 1 << 30)).alias(k)
    canonical = F.to_json(F.struct(F.col("parsed").alias("arguments"), plain("call_id").alias("id"), F.col("tool").alias("name")))
    return linked.withColumns(shared).select(
        plain("conv_id"), plain("call_id"), "number", "tool", "level", "position", status.alias("status"),
        F.when(F.col("has_call"), argument_problems(F.col("tool"), F.col("parsed"), schemas)).alias("problems"),
        F.when(F.col("has_call"), canonical).alias("canonical"), "content", "n_calls", "n_results",
    )


def link_chat_tools(messages: DataFrame, tools: DataFrame, need_field: str = "after") -> DataFrame:
    """Link the tool calls in chat messages with their results, see ``link_tool_calls``.

    ``messages`` has ``chat_id``, ``position``, ``role``, ``call_id``, ``tool_name`` and ``content``: a call's arguments, with the
    identifier of a call that it needs in ``need_field``, or a result's value. ``tools`` has each ``tool_name`` with the JSON
    Schema of its ``parameters``; it is read by the driver, as there are only so many tools.
    """
    schemas = {r.tool_name: json.loads(r.parameters) for r in tools.select("tool_name", "parameters").collect()}
    messages = messages.where("tool_name IS NOT NULL OR call_id IS NOT NULL").withColumn("conv_id", F.col("chat_id"))
    need = F.try_variant_get(F.try_parse_json("content"), f"$['{need_field}']", "string")
    calls = messages.where("role = 'assistant'").select(
        "conv_id", "position", "call_id", F.col("tool_name").alias("tool"), F.col("content").alias("arguments"), F.array_compact(F.array(need)).alias("needs")
    )
    return link_tool_calls(calls, messages.where("role = 'tool'").select("conv_id", "position", "call_id", "content"), schemas)
