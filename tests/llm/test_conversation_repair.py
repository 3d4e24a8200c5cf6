"""Conversation repair against a search through all edits. The chat turns are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from flagwise.llm import conversation_repair
from flagwise.llm.conversation_repair import lightest_repair, repair_conversations

WELL_FORMED = re.compile("(s?(ua)+)?")


def all_repairs(turns, inserts=2):
    """Every repair with few insertions: cost, audit, roles."""
    if inserts:
        for cost, audit, roles in all_repairs(turns, inserts - 1):
            yield cost, audit, roles
            if len(audit) - audit.count("I") == len(turns) and audit.count("I") == inserts - 1:
                for at in range(len(audit) + 1):
                    kept = at - audit[:at].count("D")
                    for role in "ua":
                        yield cost + 5, audit[:at] + "I" + audit[at:], roles[:kept] + role + roles[kept:]
        return
    for edits in product("DKua", repeat=len(turns)):
        if all(e == "D" or t != "-" for e, t in zip(edits, turns, strict=True)):
            cost = sum(2 if e == "D" else (e != "K") + 5 * t.isupper() for e, t in zip(edits, turns, strict=True))
            roles = "".join(t.lower() if e == "K" else e for e, t in zip(edits, turns, strict=True) if e != "D")
            yield cost, "".join("R" if e in "ua" else e for e in edits), roles


@pytest.mark.parametrize("block", [256, 2])
def test_equals_search_through_all_edits(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rng = random.Random(1)
    for n in (0, 1, 1, 2, 2, 2, *[3, 4] * 30, 5, 5, 5):
        turns = "".join(rng.choice("suauaoSUA-") for _ in range(n))
        assert lightest_repair(turns) == min((c, a) for c, a, roles in all_repairs(turns) if WELL_FORMED.fullmatch(roles)), turns


def test_blocks_change_nothing(monkeypatch):
    turns = "".join(random.Random(2).choice("suauauauaoSUA-") for _ in range(3000))
    whole = lightest_repair(turns)
    monkeypatch.setattr(conversation_repair, "BLOCK", 7)
    assert lightest_repair(turns) == whole


def test_faults_and_repaired_turns(spark):
    long_text = "word " * 100_000 + "."
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."), (1, 4, "user", "Why?"), (1, 5, "user", "And this?"),
        (1, 6, "assistant", "It broke off here"), (2, None, "user", "Hello!"), (2, 3, None, "An answer."), (2, 9, "user", None), (3, 1, "user", " \n"),
        (4, 0, "user", long_text), (4, 1, "assistant", long_text), (None, 0, "tool", "Ok."), (5, 0, "assistant", "Hm."), (5, 0, "assistant", "Hm."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    verdicts, repaired = repair_conversations(turns)
    got = {r.conv_id: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for r in verdicts.collect()}
    assert got == {
        1: (1, 0, 1, 1, 1, 6, "KKKDDD"), 2: (5, 1, 0, 0, 2, 3, "KRD"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 0, "KK"), None: (0, 0, 0, 0, 0, 2, "D"),
        5: (0, 0, 1, 0, 1, 4, "DD"),
    }
    assert sorted((r.conv_id, r.place, r.role, r.text) for r in repaired.collect()) == [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 3, "assistant", "Because."), (2, 1, "user", "Hello!"), (2, 2, "assistant", "An answer."),
        (4, 1, "user", long_text), (4, 2, "assistant", long_text),
    ]


def test_inserted_turns_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "DELETE", 20)
    rows = [(c, t, "user", f"Question {t}?") for c in (1, 2) for t in range(2)]
    turns = spark.createDataFrame([(1, 2, "assistant", "Yes."), *rows], "conv_id long, turn long, role string, text string")
    monkeypatch.setattr(conversation_repair, "RELABEL", 20)
    assert lightest_repair("uu") == (10, "KIKI")
    edits = [(1, None, None, "KIKK"), *((1, "user" if t < 2 else "assistant", str(t), None) for t in range(3)), (2, None, None, "KIKI")]
    edits += [(2, "user", str(t), None) for t in range(2)]
    frame = spark.createDataFrame(edits, "conv_id long, role string, text string, audit string").coalesce(1)
    got = frame.mapInArrow(conversation_repair.apply_edits, "conv_id long, place long, role string, text string").collect()
    assert [(r.conv_id, r.role[0], r.text) for r in got] == [(c, *p) for c in (1, 2) for p in (("u", "0"), ("a", ""), ("u", "1"), ("a", "2" if c == 1 else ""))]
    verdicts, repaired = repair_conversations(turns.limit(0))
    assert verdicts.count() == repaired.count() == 0
