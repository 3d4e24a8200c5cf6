"""Metered trips whose fare doesn't fit their distance and time.

Each year's tariff is a robust regression: errors count by their square up to a dollar and by their size beyond, so wrong
fares hardly move it. One pass over the trips adds up a few sums per year, from which two better tariffs follow: Newton's,
which ends the search quickly, and one by reweighted least squares, which is never worse than the last. The next pass
judges both and goes on from the better one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flagwise.functions.wall_clock import micros
from flagwise.session import materialize

TERMS = ("1", "trip_distance", "minutes")
PRODUCTS = [(i, j) for i in range(3) for j in range(i, 3)]
#: The longest trip that a tariff is fitted to: miles and minutes.
LONGEST = (100.0, 180.0)


def metered_trips(trips: DataFrame) -> DataFrame:
    """Trips at the standard rate with a known distance, fare and time, none of them negative; adds ``minutes``."""
    known = lambda c: (F.col(c) >= 0) & ~F.isnan(F.col(c).cast("double"))
    rows = trips.where((F.col("RatecodeID") == 1) & known("trip_distance") & known("fare_amount"))
    rows = rows.where("tpep_pickup_datetime <= tpep_dropoff_datetime")
    return rows.withColumn("minutes", (micros("tpep_dropoff_datetime") - micros("tpep_pickup_datetime")) / 60e6)


def expected_fare(tariff: str) -> Column:
    """The fare that the array column ``tariff`` asks for."""
    return F.get(tariff, F.lit(0)) + F.get(tariff, F.lit(1)) * F.col("trip_distance") + F.get(tariff, F.lit(2)) * F.col("minutes")


def _sums(tariff: str) -> list[Column]:
    """What one pass adds up for a tariff: its loss, the slope of the loss, and the matrices of both next steps."""
    error = F.col("fare_amount") - expected_fare(tariff)
    size = F.abs(error)
    near = size <= 1
    weight = F.when(near, 1.0).otherwise(1 / size)
    terms = [F.expr(t).cast("double") for t in TERMS]
    # Less the fare itself, so that one huge fare doesn't drown the others.
    loss = F.when(near, size * size / 2 - F.col("fare_amount")).otherwise(size - F.col("fare_amount") - 0.5)
    sums = [loss, *(weight * error * t for t in terms)]
    sums += [F.when(near, terms[i] * terms[j]).otherwise(0.0) for i, j in PRODUCTS]
    sums += [weight * terms[i] * terms[j] for i, j in PRODUCTS]
    return [F.sum(s) for s in sums]


def _solve(products: np.ndarray, slope: np.ndarray) -> np.ndarray | None:
    """The step to the minimum of a quadratic, or None if it has no single one."""
    matrix = np.zeros((3, 3))
    for (i, j), p in zip(PRODUCTS, products, strict=True):
        matrix[i, j] = matrix[j, i] = p
    scale = np.sqrt(matrix.diagonal())
    if not np.isfinite(matrix).all() or not scale.all() or np.linalg.eigvalsh(matrix / np.outer(scale, scale))[0] < 1e-10:
        return None
    return np.linalg.solve(matrix / np.outer(scale, scale), slope / scale) / scale


def fit_tariffs(points: DataFrame) -> dict[int, list[float]]:
    """Base fare, fare per mile and fare per minute for each ``year`` of ``points``.

    A year is left out if more than one tariff fits it best, as with fewer than three different trips, or if a fare is
    infinite. Only one row of sums per year reaches the driver.
    """
    spark = points.sparkSession
    losses = {r.year: np.inf for r in points.select("year").distinct().collect()}
    candidates, fitted = {year: (np.zeros(3), np.zeros(3)) for year in losses}, {}
    while candidates:
        rows = [Row(year=y, a=[float(v) for v in a], b=[float(v) for v in b]) for y, (a, b) in candidates.items()]
        tried = spark.createDataFrame(rows, "year int, a array<double>, b array<double>")
        sums = points.join(F.broadcast(tried), "year").groupBy("year").agg(F.count("*"), F.array(*_sums("a")), F.array(*_sums("b")))
        for year, n, *both in sums.collect():
            loss, k = min((s[0], k) for k, s in enumerate(both))
            found, tariff = np.array(both[k]), candidates[year][k]
            newton, reweighted = _solve(found[4:10], found[1:4]), _solve(found[10:], found[1:4])
            if not np.isfinite(loss) or reweighted is None:
                del candidates[year]
                continue
            step = reweighted if newton is None else newton
            gain, losses[year] = losses[year] - loss, loss
            if np.abs(step) @ (1, *LONGEST) >= 1e-6 and gain > 1e-12 * n:
                candidates[year] = (tariff + step, tariff + reweighted)
                continue
            del candidates[year]
            if newton is not None:
                # The last step is tiny, but counts for trips of thousands of miles.
                fitted[year] = (tariff + newton).tolist()
    return fitted


def fare_misfits(trips: DataFrame, dollars: float = 20.0) -> DataFrame:
    """Metered trips whose fare is over ``dollars`` away from what their year's tariff asks for, with that ``expected_fare``.

    ``trips`` have the file ``year``. The tariff is fitted to trips that moved, up to 100 miles and three hours; all
    metered trips are judged by it. Years without a clear tariff give no rows.
    """
    metered = metered_trips(trips)
    miles, minutes = LONGEST
    moved = (F.col("trip_distance") > 0) & (F.col("trip_distance") <= miles) & (F.col("minutes") > 0) & (F.col("minutes") <= minutes)
    points = materialize(metered.where(moved).select("year", "trip_distance", "minutes", "fare_amount"), "fare-points")
    tariffs = trips.sparkSession.createDataFrame(list(fit_tariffs(points).items()), "year int, tariff array<double>")
    judged = metered.join(F.broadcast(tariffs), "year").withColumn("expected_fare", expected_fare("tariff"))
    return judged.where(F.abs(F.col("fare_amount") - F.col("expected_fare")) > dollars).select(
        "source_file", "year", F.col("VendorID").cast("long").alias("VendorID"), "tpep_pickup_datetime", "tpep_dropoff_datetime",
        "trip_distance", "fare_amount", "expected_fare",
    )
