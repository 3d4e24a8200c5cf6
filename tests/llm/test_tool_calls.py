"""Linked tool calls against plain Python over the help-desk chats, and chains of made-up calls."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict

import duckdb
import pytest

from flagwise.llm import jobs
from flagwise.llm.tool_calls import link_tool_calls

CALLS = "conv_id string, position int, call_id string, tool string, arguments string, needs array<string>"
RESULTS = "conv_id string, position int, call_id string, content string"


def fits(value, schema):
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    kinds = {
        "string": isinstance(value, str), "number": number, "integer": number and value % 1 == 0, "boolean": isinstance(value, bool),
        "object": isinstance(value, dict), "array": isinstance(value, list), "null": value is None,
    }
    types = schema.get("type", list(kinds))
    if not any(kinds[t] for t in ([types] if isinstance(types, str) else types)) or value not in schema.get("enum", [value]):
        return False
    if number and value < schema.get("minimum", value) or kinds["string"] and not re.search(schema.get("pattern", ""), value):
        return False
    fields = schema.get("properties", {})
    if kinds["object"]:
        known = schema.get("additionalProperties", True) or not value.keys() - fields.keys()
        return known and all(r in value for r in schema.get("required", [])) and all(fits(v, fields.get(k, {})) for k, v in value.items())
    return not kinds["array"] or all(fits(v, schema.get("items", {})) for v in value)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_help_desk_chats(spark, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], name)
    schemas = {t: json.loads(p) for t, p in duckdb.execute(f"SELECT tool_name, parameters FROM '{d}/tool_specs.parquet'").fetchall()}
    sides = defaultdict(lambda: ([], []))
    columns = "chat_id::VARCHAR, call_id, role = 'tool', position, tool_name, content"
    alone = 0
    for chat, call, result, *row in duckdb.execute(f"SELECT {columns} FROM '{d}/tool_chats.parquet' WHERE coalesce(call_id, tool_name) IS NOT NULL AND role IN ('assistant', 'tool')").fetchall():
        alone += call is None
        sides[chat, call, alone if call is None else 0][result].append(row)
    want = []
    for (chat, call, _), (calls, results) in sides.items():
        calls.sort(key=str), results.sort(key=str)
        calls, results = sorted(calls, key=lambda r: r[0]), sorted(results, key=lambda r: r[0])
        for i in range(max(len(calls), len(results))):
            good = None
            if i < len(calls):
                try:
                    good = calls[i][1] in schemas and fits(json.loads(calls[i][2]), schemas[calls[i][1]])
                except json.JSONDecodeError:
                    good = False
            want.append((chat, call, calls[i][0] if i < len(calls) else None, results[i][2] if i < len(results) else None, good))
    got = jobs.tool_call_links(spark, d).collect()
    assert sorted(((r.conv_id, r.call_id, r.position, r.content, None if r.problems is None else not r.problems) for r in got), key=str) == sorted(want, key=str)
    # In the order of level and position, no call comes before one that it needs.
    order = defaultdict(list)
    for r in got:
        if r.canonical and r.call_id:
            order[r.conv_id, r.call_id].append((r.level, r.position))
    for r in got:
        call = json.loads(r.canonical or "{}")
        need = call["arguments"].get("after") if isinstance(call.get("arguments"), dict) else None
        if isinstance(need, str) and r.level is not None:
            assert all(o < (r.level, r.position) for o in order[r.conv_id, need])


def chain(spark, length):
    """Jobs and rows for a chat in which each call needs the one before it."""
    calls = [("c", i, f"call_{i}", "step", "{}", [f"call_{i - 1}"]) for i in range(length)]
    spark.sparkContext.setJobGroup(f"chain-{length}", "")
    rows = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), {"step": {}}).collect()
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain-{length}"))
    spark.sparkContext.setJobGroup("", "")
    return jobs_run, sorted((r.level, r.position) for r in rows)


def test_long_chains_take_no_more_jobs(spark):
    (short, _), (long, order) = chain(spark, 10), chain(spark, 1000)
    assert long <= short + 2 and order == [(0, i) for i in range(1000)]


def test_calls_that_need_later_ones_and_empty_tables(spark):
    calls = [("c", 0, "a", "t", "{}", ["b"]), ("c", 1, "b", "t", "{}", []), ("c", 2, "x", "t", "{}", ["y"]), ("c", 3, "y", "t", "{}", ["x"]), ("d", 0, "a", "t", "{}", ["b"])]
    calls, none = spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS)
    got = {(r.conv_id, r.call_id): r.level for r in link_tool_calls(calls, none, {"t": {}}).collect()}
    assert got == {("c", "a"): 1, ("c", "b"): 0, ("c", "x"): None, ("c", "y"): None, ("d", "a"): 0}
    assert link_tool_calls(calls.limit(0), none, {}).count() == 0
