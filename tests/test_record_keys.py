"""Keys and dependencies against a search that compares all records for every column set."""

from __future__ import annotations

from itertools import combinations

import duckdb
import numpy as np
import pytest

from flagwise.operators import record_keys as search
from flagwise.operators.record_keys import record_keys
from flagwise.plans.diagnostic_jobs import record_key_search

from support import tables_dir


def brute_force(rows: list[tuple], columns: list[str]) -> list[tuple]:
    plain = lambda v: "nan" if v != v else v  # 0 and -0 are one dictionary key already
    rows = list({tuple(map(plain, r)) for r in rows})
    codes = [np.array([seen.setdefault(r[c], len(seen)) for r in rows]) for c, seen in enumerate([{} for _ in columns])]

    def groups(chosen: tuple[int, ...]) -> np.ndarray:
        group = np.zeros(len(rows), int)
        for c in chosen:
            group = np.unique(group * (len(rows) + 1) + codes[c], return_inverse=True)[1]
        return group

    n_groups = lambda group: len(np.unique(group))
    has = lambda found, s: any(set(f) <= set(s) for f in found)
    keys, determined = [], []
    for size in range(1, 5):
        keys += [s for s in combinations(range(len(columns)), size) if not has(keys, s) and n_groups(groups(s)) == len(rows)]
    for size in (1, 2):
        for s in combinations(range(len(columns)), size):
            for c in set(range(len(columns))) - set(s) if not has(keys, s) else ():
                if len(set(codes[c])) > 1 and not has([p for p, d in determined if d == c], s) and n_groups(groups(s)) == n_groups(groups((*s, c))):
                    determined.append((s, c))
    name = lambda s: ",".join(columns[c] for c in s)
    return sorted([("key", name(s), "") for s in keys] + [("dependency", name(s), columns[c]) for s, c in determined])


def plain(found) -> list[tuple]:
    return sorted((r.kind, r.columns, r.determines or "") for r in found.collect())


def test_trips(spark):
    d = tables_dir("sf0.001")
    table = duckdb.execute(f"SELECT * FROM '{d}/trip_records.parquet' WHERE source_file LIKE 'yellow!_tripdata!_%.parquet' ESCAPE '!' AND NOT contains(source_file, '/')")
    columns = [c[0] for c in table.description]
    got = plain(record_key_search(spark, d))
    assert got == brute_force(table.fetchall(), columns) and got


@pytest.mark.parametrize("kinds", [(2, 3, 4, 40, 60), (9, 9, 9, 9, 9)])
def test_exceptions_that_no_task_sees_alone(spark, kinds):
    rng = np.random.default_rng(sum(kinds))
    rows = [tuple(None if v == 1 else float(v) for v in r) for r in np.stack([rng.integers(0, k, 300) for k in kinds], axis=1)]
    rows = [(*r, str(r[0]), -0.0 if r[1] else 0.0, float("nan")) for r in rows]
    columns = list("abcdefgh")
    table = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, f string, g double, h double")
    assert plain(record_keys(table, columns)) == brute_force(rows, columns)


def test_too_few_records(spark):
    for rows in ([], [(1, None)], [(1, None)] * 2):
        table = spark.createDataFrame(rows, "a int, b string")
        assert plain(record_keys(table, ["a", "b"])) == [("key", "a", ""), ("key", "b", "")]


def test_sets_are_tested_on_the_few_rows_that_can_be_exceptions(spark, monkeypatch):
    tested, hold = [], search._hold
    monkeypatch.setattr(search, "EXCERPT", 100, raising=False)
    monkeypatch.setattr(search, "_hold", lambda rows, tests: tested.append(rows.count()) or hold(rows, tests))
    # Five pairs of rows agree in a; the excerpt is too small to show them.
    table = spark.range(5000).selectExpr("id - if(id % 1000 = 1, 1, 0) AS a", "id % 7 AS b", "id AS c")
    assert plain(record_keys(table, ["a", "b", "c"])) == [("key", "a,b", ""), ("key", "c", "")]
    assert tested and max(tested) <= 10


def test_rows_that_differ_in_the_place_of_a_null(spark):
    rows = [(None, 5, 1), (5, None, 1), (5, None, 1)]
    columns = list("abc")
    assert plain(record_keys(spark.createDataFrame(rows, "a int, b int, c int"), columns)) == brute_force(rows, columns)
