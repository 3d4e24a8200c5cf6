"""Refund matching against taking the shortest gap among all pairs again and again. The charges are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from flagwise.operators.refunds import match_refunds
from flagwise.sources import tables

from support import tables_dir


def brute_force(rows, hours=72):
    limit, out = dt.timedelta(hours=hours), {}
    charges = {}
    for c in rows:
        if c[3] is not None and c[3] > 0 and None not in c:
            charges.setdefault((c[1], c[3]), []).append(c)
    refunds = [r for r in rows if r[3] is not None and r[3] < 0]
    pairs = sorted(
        (r[2] - c[2], r[0], c[0]) for r in refunds if None not in r for c in charges.get((r[1], -r[3]), []) if dt.timedelta() <= r[2] - c[2] <= limit
    )
    used = set()
    for gap, r, c in pairs:
        if r not in out and c not in used:
            out[r] = (c, gap // dt.timedelta(seconds=1))
            used.add(c)
    return sorted((r[0], r[1], r[2], r[3], *out.get(r[0], (None, None))) for r in refunds)


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, seed):
    rng, start = random.Random(seed), dt.datetime(2024, 3, 9)
    # Few amounts and times, so that gaps tie, refunds outnumber charges for days, and charges grow too old.
    rows = [
        (i, rng.choice((1, 2, 2, None)) if i % 9 else None, start + dt.timedelta(minutes=rng.choice((1, 37)) * rng.randrange(400)) if i % 31 else None,
         rng.choice((5.0, 5.0, 7.25, -5.0, -5.0, -7.25, 0.0, None, float("nan"))))
        for i in rng.sample(range(10_000), 1500)
    ]
    frame = spark.createDataFrame(rows, "charge_id bigint, VendorID bigint, charged_at timestamp_ntz, total_amount double")
    for hours in (72, 3):
        assert sorted(tuple(r) for r in match_refunds(frame, hours).collect()) == brute_force(rows, hours)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_payment_feed(spark, name):
    d = tables_dir(name)
    rows = duckdb.execute(f"SELECT charge_id, VendorID, charged_at, total_amount FROM '{d}/trip_charges.parquet'").fetchall()
    got = sorted(tuple(r) for r in match_refunds(tables.trip_charges(spark, d)).collect())
    assert got == brute_force(rows) and sum(r[4] is not None for r in got) > len(got) / 3
