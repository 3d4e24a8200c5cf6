"""The yearly tariff against a local solver, and the trips that it finds."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest

from flagwise.operators.fares import fit_tariffs
from flagwise.plans.diagnostic_jobs import fare_misfits

from support import tables_dir

POINTS = "year int, trip_distance double, minutes double, fare_amount double"


def slope(x: np.ndarray, y: np.ndarray, tariff: np.ndarray) -> np.ndarray:
    """Slope of the loss per trip; zero only at the best tariff."""
    return x.T @ np.clip(y - x @ tariff, -1, 1) / len(y)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_misfits_of_the_tables(spark, name):
    metered = duckdb.execute(f"""
        SELECT source_file, CAST(regexp_extract(source_file, '(\\d{{4}})-\\d\\d\\.parquet$', 1) AS INT), VendorID, tpep_pickup_datetime,
            tpep_dropoff_datetime, trip_distance, fare_amount
        FROM '{tables_dir(name)}/trip_records.parquet'
        WHERE source_file LIKE 'yellow!_tripdata!_%.parquet' ESCAPE '!' AND NOT contains(source_file, '/') AND RatecodeID = 1
            AND trip_distance >= 0 AND fare_amount >= 0 AND NOT isnan(trip_distance) AND NOT isnan(fare_amount)
            AND tpep_pickup_datetime <= tpep_dropoff_datetime""").fetchall()
    got = fare_misfits(spark, tables_dir(name)).collect()
    assert got
    found = sorted((tuple(r)[:-1] for r in got), key=str)
    want = []
    for year in {r[1] for r in metered}:
        rows = [r for r in metered if r[1] == year]
        x = np.array([(1, r[5], (r[4] - r[3]) / dt.timedelta(minutes=1)) for r in rows])
        y = np.array([r[6] for r in rows])
        used = (x[:, 1] > 0) & (x[:, 1] <= 100) & (x[:, 2] > 0) & (x[:, 2] <= 180)
        tariff = np.linalg.lstsq(x[used], y[used])[0]
        for _ in range(2000):
            w = 1 / np.maximum(1, np.abs(y[used] - x[used] @ tariff))
            tariff = np.linalg.solve((x[used].T * w) @ x[used], (x[used].T * w) @ y[used])
        assert np.abs(slope(x[used], y[used], tariff)).max() < 1e-6
        expected = x @ tariff
        want += [r for r, e in zip(rows, expected, strict=True) if abs(r[6] - e) > 20]
        fares = {r[:7]: e for r, e in zip(rows, expected, strict=True)}
        off = [abs(r.expected_fare - fares[tuple(r)[:-1]]) / (1 + r.trip_distance) for r in got if r.year == year]
        assert max(off, default=0) < 1e-4
    assert found == sorted(want, key=str)


def test_years_without_a_clear_tariff(spark):
    rng = np.random.default_rng(5)
    trips = [(float(m), float(t)) for m, t in rng.uniform(1, 30, (200, 2)).round(2)]
    fare = lambda m, t: 3 + 2.5 * m + 0.5 * t
    rows = [(2021, m, t, fare(m, t)) for m, t in trips]
    rows += [(2021, 5.0, 10.0, 1e15)]  # one absurd fare moves the tariff by cents
    rows += [(2022, m, 2 * m, fare(m, 2 * m)) for m, _ in trips]  # distance and time say the same
    rows += [(2023, 1.0, 2.0, 9.0), (2023, 2.0, 3.0, 11.0)]
    rows += [(2024, m, t, fare(m, t)) for m, t in trips] + [(2024, 1.0, 1.0, float("inf"))]
    fitted = fit_tariffs(spark.createDataFrame(rows, POINTS))
    assert set(fitted) == {2021} and np.allclose(fitted[2021], (3, 2.5, 0.5), atol=0.05)
    assert fit_tariffs(spark.createDataFrame([], POINTS)) == {}
