"""Least-cost repair of conversations, as Knuth's search for the lightest derivation.

A conversation is well formed if it is empty, or if users and assistants take turns, beginning with a user and ending
with an assistant, after at most one system turn. An item says that the turns up to a place can be repaired so that the
last one kept has a certain role. A deduction extends it by one edit: keeping, re-labelling or deleting the next turn, or
inserting an empty one. An item's value is its cost and the edits so far, its audit. No deduction makes a value smaller,
so the agenda yields the items from the lightest on, each at its final value, and the search ends with the first one that
is well formed and covers the whole conversation.

Spark finds the faults of all turns. Only a letter for each turn goes to the search, and texts meet their edits afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwise.session import materialize

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn is free
BLOCK = 256  # turns whose edits the agenda holds at once
# Role that the last kept turn has: none, system, user, assistant. What may follow it:
NEXT = {"": {"s", "u"}, "s": {"u"}, "u": {"a"}, "a": {"u"}}


class Repairs(NamedTuple):
    """``verdicts`` has a row per conversation, ``turns`` the repaired turns, ordered within each partition."""

    verdicts: DataFrame
    turns: DataFrame


def other(role: str) -> str:
    return "a" if role == "u" else "u"


def lightest_repair(turns: str) -> tuple[int, str]:
    """The least cost, and of the repairs at that cost the first audit in ASCII order.

    ``turns`` has one letter per turn: the first of its role, upper case if the turn is truncated, or ``-`` if it must go.
    Long conversations are searched block by block. Items at a border have audits of which none begins another, so
    their order decides between longer ones, and the texts of the audits stay out of the agenda.
    """
    borders = [(0, "", "")]  # cost, audit, last role
    for start in range(0, len(turns) or 1, BLOCK):
        end = min(start + BLOCK, len(turns))
        borders.sort(key=lambda item: item[1])
        agenda = [(cost, rank, "", start, role) for rank, (cost, _, role) in enumerate(borders)]
        agenda.sort()
        final, reached = set(), []
        while agenda:
            cost, rank, audit, place, role = heappop(agenda)
            if (place, role) in final:
                continue
            final.add((place, role))
            if place == end == len(turns) and role in ("", "a"):
                return cost, borders[rank][1] + audit
            if place == end < len(turns):
                reached.append((cost, borders[rank][1] + audit, role))
                continue
            heappush(agenda, (cost + INSERT, rank, audit + "I", place, other(role)))
            if place == end:
                continue
            heappush(agenda, (cost + DELETE, rank, audit + "D", place + 1, role))
            turn = turns[place]
            if turn != "-":
                extra = TRUNCATED if turn.isupper() else 0
                if turn.lower() in NEXT[role]:
                    heappush(agenda, (cost + extra, rank, audit + "K", place + 1, turn.lower()))
                heappush(agenda, (cost + extra + RELABEL, rank, audit + "R", place + 1, other(role)))
        borders = reached
    raise AssertionError("deleting every turn is always possible")


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [lightest_repair(turns) for turns in batch.column(1).to_pylist()]
        columns = [batch.column(0), pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "cost", "audit"])


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns. The first row of a conversation brings its audit, the others its turns in order."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    names, conv, edits, last, place = {"u": "user", "a": "assistant"}, None, iter(""), "", 0

    def emit(role: str, text: str) -> tuple:
        nonlocal last, place
        last, place = role[:1], place + 1
        return conv, place, role, text

    def inserted() -> Iterator[tuple]:
        """Turns to insert before the next edit of a turn; that edit ends up in ``edit``."""
        nonlocal edit
        while (edit := next(edits, None)) == "I":
            yield emit(names[other(last)], "")

    edit = None
    for batch in batches:
        out = []
        for conv_id, role, text, audit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if audit is not None:
                out += inserted()  # at the end of the conversation before
                conv, edits, last, place = conv_id, iter(audit), "", 0
                continue
            out += inserted()
            if edit != "D":
                out.append(emit(role if edit == "K" else names[other(last)], text))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True) if out else [[]] * 4, schema, strict=True)], schema=schema)
    if rest := list(inserted()):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rest, strict=True), schema, strict=True)], schema=schema)


def repair_conversations(turns: DataFrame) -> Repairs:
    """Find the faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by ``turn``,
    nulls first, then by role and text. A null role or text counts as one space. A turn is blank without any character
    but ASCII white space, else a duplicate if its role and text occurred before, else truncated if it doesn't end in
    ``.``, ``!`` or ``?``. Keeping a turn costs nothing, making it a user's or assistant's 1, deleting it 2, inserting an
    empty turn 5, and leaving a truncated one 5 more. Blank and duplicate turns must go.

    ``verdicts`` has per conversation ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles don't follow each other), ``cost`` and ``audit`` (a letter per edit: Keep, Re-label, Delete,
    Insert). ``turns`` has the repaired turns: ``conv_id``, ``place``, ``role`` and ``text``. Rows without a ``conv_id`` form
    one conversation. An empty table gives empty tables. A conversation may be of any length and hold texts of any
    length, as long as its audit fits one string.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    number = F.col("turn").asc_nulls_first()
    in_order = Window.partitionBy("conv_id").orderBy(number, "role", "text")
    same_text = Window.partitionBy("conv_id", "role", "text").orderBy(number)
    initial = F.substring("role", 1, 1)
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = rows.withColumns({
        "place": F.row_number().over(in_order),
        "illegal": F.coalesce(~F.concat(F.lag(initial).over(in_order), initial).isin("su", "ua", "au"), F.lit(False)),
        "new_number": F.coalesce(~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)) & F.col("turn").isNotNull(), F.lit(False)),
        "repeat": F.row_number().over(same_text) > 1,
    })
    fault = F.when(end == "", "blank").when(F.col("repeat"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    rows = materialize(rows.withColumn("fault", fault).drop("repeat"), "turns")

    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(~initial.isin("s", "u", "a"), "o").otherwise(initial)
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    # Letters first meet in short strings, so that no task holds a row for each turn of a long conversation.
    joined = lambda order, text: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda p: p[text]), "").alias(text)
    faults = ("blank", "duplicate", "truncated")
    pieces = rows.withColumns({"letters": letter, "piece": F.floor(F.col("place") / 4096)}).groupBy("conv_id", "piece").agg(
        joined("place", "letters"), F.min("turn").alias("lo"), F.max("turn").alias("hi"), F.count_if("new_number").alias("numbers"),
        F.count_if("illegal").alias("illegal"), *(F.count_if(F.col("fault") == f).alias(f) for f in faults),
    )
    gaps = F.coalesce(F.max("hi") - F.min("lo") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps")
    found = pieces.groupBy("conv_id").agg(joined("piece", "letters"), gaps, *(F.sum(c).alias(c) for c in (*faults, "illegal")))
    found = materialize(found, "faults")
    repairs = materialize(found.select("conv_id", "letters").mapInArrow(search, "conv_id long, cost long, audit string"), "repairs")
    same = F.col("conv_id").eqNullSafe(F.col("repaired_id"))
    verdicts = found.drop("letters").join(repairs.withColumnRenamed("conv_id", "repaired_id"), same).drop("repaired_id")

    audits = repairs.select("conv_id", F.lit(0).alias("place"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit")
    edited = audits.union(rows.select("conv_id", "place", "role", "text", F.lit(None).cast("string")))
    edited = edited.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text", "audit")
    return Repairs(verdicts, edited.mapInArrow(apply_edits, "conv_id long, place long, role string, text string"))
