"""Faults that occur together, trips under way, totals and samples against plain Python over all rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from flagwise.functions.rules import MAIN_FLAGS
from flagwise.operators.flags import add_main_flags
from flagwise.operators.samples import flag_review_samples
from flagwise.plans import diagnostic_jobs
from flagwise.plans.audit_jobs import TRIP_COLUMNS, monthly_trips

from support import tables_dir

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def trips(request):
    d = tables_dir(request.param)
    where = "source_file LIKE 'yellow!_tripdata!_%.parquet' ESCAPE '!'"
    table = duckdb.execute(f"SELECT {', '.join(TRIP_COLUMNS)} FROM '{d}/trip_records.parquet' WHERE {where}")
    return d, [dict(zip(TRIP_COLUMNS, r, strict=True)) for r in table.fetchall()]


def test_faults_found_together(spark, trips):
    d, rows = trips
    whole = lambda v, lo, hi: lo <= v <= hi and v % 1 == 0
    valid = {
        "VendorID": lambda v: v in (1, 2, 6, 7), "RatecodeID": lambda v: v in (1, 2, 3, 4, 5, 6, 99), "passenger_count": lambda v: whole(v, 1, 6),
        "PULocationID": lambda v: whole(v, 1, 265), "DOLocationID": lambda v: whole(v, 1, 265), "fare_amount": lambda v: not v < 0, "total_amount": lambda v: not v < 0,
    }
    present = {(r["source_file"], c) for r in rows for c, v in r.items() if v is not None}
    faults = Counter(
        frozenset([f"missing {c}" for c, v in r.items() if v is None and (r["source_file"], c) in present]
                  + [f"wrong {c}" for c, ok in valid.items() if r[c] is not None and not ok(r[c])]) for r in rows
    )
    # Every set that is the common part of some rows' faults, by intersecting until nothing new appears.
    closed, new = set(), set(faults)
    while new:
        closed |= new
        new = {a & b for a in new for b in faults} - closed
    want = set()
    for s in closed:
        n = sum(k for f, k in faults.items() if s <= f)
        if len(s) > 1 and n >= 0.001 * len(rows):
            want.add((",".join(sorted(s)), n, sum(k for f, k in faults.items() if s & f)))
    got = [tuple(r) for r in diagnostic_jobs.faults_found_together(spark, d).collect()]
    assert set(got) == want and len(got) == len(want)
    assert any({"missing passenger_count", "missing RatecodeID", "missing store_and_fwd_flag"} <= set(g[0].split(",")) for g in got)


def test_trips_under_way(spark, trips):
    d, rows = trips
    changes = defaultdict(Counter)
    for r in rows:
        a, b = r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"]
        if a and b and a < b:
            end = b.replace(second=0, microsecond=0)
            changes[r["PULocationID"]][a.replace(second=0, microsecond=0)] += 1
            changes[r["PULocationID"]][end if end == b else end + MINUTE] -= 1
    want = []
    for zone, at in changes.items():
        times, n = sorted(t for t, c in at.items() if c), 0
        for t, following in zip(times, [*times[1:], None], strict=True):
            n += at[t]
            want += [(zone, t, following, n)] if n else []
    got = [tuple(r) for r in diagnostic_jobs.trips_under_way(spark, d).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and want


def test_total_breakdown(spark, trips):
    d, rows = trips
    parts = [c for c in TRIP_COLUMNS[11:] if c != "total_amount"]
    cents = lambda v: None if v is None or v != v else int(abs(v) * 100 + 0.5 + 1e-9) * (1 if v > 0 else -1)
    groups = defaultdict(list)
    for r in rows:
        c = {p: cents(r[p]) for p in (*parts, "total_amount")}
        if c["total_amount"] is not None and c["fare_amount"] is not None:
            groups[r["source_file"], c["total_amount"] - sum(c[p] or 0 for p in parts)].append(c)
    want = sorted((*k, len(g), ",".join(p for p in parts if all(c[p] is None for c in g))) for k, g in groups.items())
    assert sorted(tuple(r) for r in diagnostic_jobs.total_breakdown_check(spark, d).collect()) == want


def test_samples(spark, trips):
    d, _ = trips
    rows = monthly_trips(spark, d)
    flagged = add_main_flags(rows, with_any=False).select(*TRIP_COLUMNS, "year", "month", *MAIN_FLAGS).distinct()
    sizes = {(f.removeprefix("flag_"), r.year, r.month): min(20, r[f]) for r in flagged.groupBy("year", "month").agg(*(F.count_if(f).alias(f) for f in MAIN_FLAGS)).collect() for f in MAIN_FLAGS if r[f]}
    plain = lambda df: Counter(str(tuple(r)) for r in df.collect())
    sample = diagnostic_jobs.flag_review_samples(spark, d)
    assert {(r.flag, r.year, r.month): r["count"] for r in sample.groupBy("flag", "year", "month").count().collect()} == sizes
    columns = list(TRIP_COLUMNS)
    assert plain(sample) == plain(flag_review_samples(rows.union(rows).repartition(7, "PULocationID"), columns))
    # Without some records, the sample holds what is left of the old one, and others.
    some = F.xxhash64("tpep_pickup_datetime") % 3 != 0
    assert not plain(sample.where(some)) - plain(flag_review_samples(rows.where(some), columns))
