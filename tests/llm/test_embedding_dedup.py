"""Near-duplicate vectors against a comparison of all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from flagwise.llm import embedding_dedup
from flagwise.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, copies string"


def brute_force(rows, cosine=0.98):
    ids, units = [r[0] for r in rows], []
    for _, v, label, _ in rows:
        ok = v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
        units.append(np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if ok else None)
    size = max(len(u) for u in units if u is not None)
    table = np.array([np.zeros(size) if u is None else np.pad(u, (0, size - len(u))) for u in units])
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    near = (table @ table.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    component = np.array(ids)
    while True:
        smaller = np.array([min(component[i], component[n].min(initial=component[i])) for i, n in enumerate(near)])
        if (smaller == component).all():
            return sorted(zip(ids, near.sum(axis=1).tolist(), component.tolist(), (component == ids).tolist(), strict=True))
        component = smaller


def clusters(dims, seed=0):
    """Groups of near copies around few centres, one of them large, and exact copies among them."""
    rng, rows = np.random.default_rng(seed), []
    for size in (150, 30, 5, 2) + (1,) * 150:
        centre = rng.standard_normal(dims)
        noise = rng.uniform(0.05, 0.2)
        rows += [(centre + noise * rng.standard_normal(dims)).astype(np.float32).tolist() for _ in range(size)]
    rows += rows[140:160] + [[2 * x for x in rows[3]]]
    order = rng.permutation(len(rows))
    return [(int(i), v, int(i) % 7 // 6, "x") for i, v in zip(order, rows, strict=True)]


@pytest.mark.parametrize(("dims", "group"), [(64, 4096), (64, 20), (13, 40)])
def test_equals_brute_force(spark, monkeypatch, dims, group):
    monkeypatch.setattr(embedding_dedup, "GROUP", group)
    rows = clusters(dims)
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)


def test_odd_vectors_link_with_nothing(spark):
    v, nan, inf = [1.0, 2.0, 3.0], float("nan"), float("inf")
    rows = [
        (1, v, 1, ""), (2, [2.0, 4.0, 6.0], 1, ""), (3, v, 2, ""), (4, v, None, ""), (5, v, None, ""), (6, None, 1, ""), (7, [], 1, ""),
        (8, [0.0, 0.0, 0.0], 1, ""), (9, [1.0, None, 3.0], 1, ""), (10, [nan, 2.0, 3.0], 1, ""), (11, [inf, 2.0, 3.0], 1, ""), (12, [0.0] * 3, 1, ""),
        (13, [1.0, 2.0, 3.0, 0.0], 1, ""),
    ]
    got = sorted(tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    linked = {1: (2, 1, True), 2: (2, 1, False), 13: (2, 1, False)}
    assert got == [(i, *linked.get(i, (0, i, True))) for i in range(1, 14)]
    no_id = spark.createDataFrame([(None, v, 1, ""), (None, v, 1, "")], SCHEMA)
    assert [tuple(r) for r in near_duplicate_vectors(no_id).collect()] == [(None, 0, None, True)] * 2
    assert near_duplicate_vectors(no_id.limit(0)).count() == 0
