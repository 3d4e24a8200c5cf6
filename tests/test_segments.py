"""Cuts of monthly flag rates against all possible cuts, and planted changes. The trips are made up for the test."""

from __future__ import annotations

from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagwise.operators.segments import best_cut, provider_flag_changes
from flagwise.plans.audit_jobs import monthly_trips

from support import tables_dir


def cost(rows, hits, cuts):
    xlogy = lambda x, y: x * log(y) if x else 0.0
    total = 0.0
    for a, b in zip(cuts, [*cuts[1:], len(rows)], strict=True):
        n, k = int(sum(rows[a:b])), int(sum(hits[a:b]))
        total += -2 * (xlogy(k, k / n) + xlogy(n - k, 1 - k / n)) + 3 * log(sum(rows))
    return total


def test_no_cut_costs_less():
    rng = np.random.default_rng(0)
    for size in (1, 2, 5, 9, 9, 9):
        rows = rng.integers(1, 300, size)
        hits = rng.binomial(rows, rng.choice([0.0, 0.1, 0.15, 0.9, 1.0], size))
        every = ([0, *c] for n in range(size) for c in combinations(range(1, size), n))
        assert cost(rows, hits, best_cut(rows, hits)) == pytest.approx(min(cost(rows, hits, c) for c in every), abs=1e-6)


def test_planted_changes_are_dated(spark):
    months = [(2021 + m // 12, m % 12 + 1) for m in range(24)]
    # Negative fares of provider 1 rise from 1 in 100 to 1 in 4 in May 2022; those without a provider never change.
    rows = [(v, y, m, -1.0 if i % (4 if v and (y, m) >= (2022, 5) else 100) == 0 else 1.0) for v in (1, None) for y, m in months for i in range(200)]
    trips = spark.createDataFrame(rows, "VendorID bigint, year int, month int, fare_amount double").withColumns({
        **{c: F.lit(1) for c in ("passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "total_amount")}, "store_and_fwd_flag": F.lit("N"),
        "tpep_pickup_datetime": F.lit("2022-01-01").cast("timestamp_ntz"), "tpep_dropoff_datetime": F.lit("2022-01-02").cast("timestamp_ntz"),
    })
    got = provider_flag_changes(trips).where("flag = 'negative_money'").drop("flag", "flagged_pct")
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        (1, "2021-01", "2022-04", 3200, 32), (1, "2022-05", "2022-12", 1600, 400), (None, "2021-01", "2022-12", 4800, 48)
    ]


def test_every_row_lies_in_one_run(spark):
    trips = monthly_trips(spark, tables_dir("odd"))
    got = provider_flag_changes(trips).groupBy("flag").agg(F.sum("rows").alias("rows")).collect()
    assert len(got) == 8 and {r["rows"] for r in got} == {trips.count()}
