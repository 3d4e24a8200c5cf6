"""The trie of conversations against one built by comparing all prefixes. The chat turns are made up for the test."""

from __future__ import annotations

import random

from flagwise.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    members, last = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        last.setdefault(tuple(turns), []).append(conv_id)
    saved = {p: (len(m) - 1) * len(p[-1][1].split()) if p else 0 for p, m in members.items()}
    parents = {p[:-1] for p in members if p}
    nodes = []
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = sum(len(p) == len(prefix) + 1 for p in below)
        parent = min(members[prefix[:-1]]) if prefix else None
        nodes.append((min(ids), len(prefix), parent, len(ids), children, sum(p not in parents for p in below), sum(saved[p] for p in below)))
    return sorted(nodes, key=str), sorted((min(members[p]), len(p), i) for p, ids in last.items() for i in ids)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    conversations = {i: [(rng.choice("ua"), rng.choice(("yes", "no no", ""))) for _ in range(rng.choice((0, 1, 2, 3, 5, 8, 13)))] for i in range(150)}
    conversations |= {200 + i: [("u", "the same opening words")] * i + [("a", str(i))] for i in (1, 20, 37)}
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert (sorted((tuple(r) for r in nodes.collect()), key=str), sorted(tuple(r) for r in ends.collect())) == brute_force(conversations)


def test_odd_tables(spark):
    rows = [(None, 0, "user", "No conversation.", ""), (7, None, "user", "First.", ""), (7, 0, None, "x " * 200_000, ""), (7, 0, None, "x " * 200_000, "")]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r)[:6] for r in nodes.select("depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "conv_id").collect()) == [
        (0, 1, 1, 1, 0, 7), (1, 1, 1, 1, 0, 7), (2, 1, 1, 1, 0, 7), (3, 1, 0, 1, 0, 7)
    ]
    assert [tuple(r) for r in ends.collect()] == [(7, 3, 7)]
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
