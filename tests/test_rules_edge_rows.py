"""Hand-worked edge rows for every rule, evidence and narrowing case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from flagwise.functions.rules import MAIN_FLAGS, REPORT_FLAGS
from flagwise.operators.flags import add_flags

SCHEMA = T.StructType(
    [
        T.StructField("case", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("VendorID", T.DoubleType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.DoubleType()),
        T.StructField("DOLocationID", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# A clean trip made up for the test; each case changes a few fields of it.
CLEAN = dict(
    year=2024,
    tpep_pickup_datetime=ts("2024-11-10 10:00"),
    tpep_dropoff_datetime=ts("2024-11-10 10:20"),
    VendorID=1.0,
    passenger_count=1.0,
    RatecodeID=1.0,
    store_and_fwd_flag="N",
    PULocationID=100.0,
    DOLocationID=200.0,
    fare_amount=10.0,
    total_amount=12.0,
)

R = {
    "R1": "flag_negative_money",
    "R2": "flag_null_pattern",
    "R3": "flag_invalid_vendor_id",
    "R4": "flag_invalid_passenger_count",
    "R5": "flag_invalid_ratecode_id",
    "R6": "flag_invalid_pu_location_id",
    "R7": "flag_invalid_do_location_id",
    "R8": "flag_equal_time",
    "R9": "flag_reverse_time",
    "R10": "flag_dst_fallback",
    "R11": "flag_reverse_time_non_dst",
    "R12": "flag_invalid_location_id",
}
NAN, INF = float("nan"), float("inf")

# (change to the clean row, rules expected to hold)
CASES = [
    ({}, ""),
    ({"fare_amount": 0.0, "total_amount": 0.0}, ""),
    ({"fare_amount": None, "total_amount": -1.0}, "R1"),
    ({"fare_amount": None}, ""),
    ({"fare_amount": NAN}, ""),
    ({"RatecodeID": None, "passenger_count": None, "store_and_fwd_flag": None}, "R2 R4 R5"),
    ({"RatecodeID": None, "passenger_count": None}, "R4 R5"),
    ({"RatecodeID": None, "passenger_count": NAN, "store_and_fwd_flag": None}, "R4 R5"),
    ({"store_and_fwd_flag": ""}, ""),
    ({"VendorID": None}, "R3"),
    ({"VendorID": 5.0}, "R3"),
    ({"VendorID": 7.0, "passenger_count": 6.0, "RatecodeID": 99.0, "PULocationID": 1.0, "DOLocationID": 265.0}, ""),
    ({"passenger_count": 0.0}, "R4"),
    ({"passenger_count": 7.0}, "R4"),
    ({"passenger_count": 2.7}, "R4"),
    ({"passenger_count": INF}, "R4"),
    ({"RatecodeID": 7.0}, "R5"),
    ({"RatecodeID": 1.5}, "R5"),
    ({"PULocationID": 0.0}, "R6 R12"),
    ({"PULocationID": None, "DOLocationID": 266.0}, "R6 R7 R12"),
    ({"DOLocationID": 100.5}, "R7 R12"),
    ({"tpep_dropoff_datetime": ts("2024-11-10 10:00")}, "R8"),
    ({"tpep_pickup_datetime": None, "tpep_dropoff_datetime": None}, ""),
    ({"tpep_dropoff_datetime": None}, ""),
    ({"tpep_dropoff_datetime": ts("2024-11-10 09:59:59.999999")}, "R9 R11"),
    ({"tpep_pickup_datetime": ts("2024-11-03 01:50"), "tpep_dropoff_datetime": ts("2024-11-03 01:10")}, "R9 R10"),
    ({"tpep_pickup_datetime": ts("2024-11-03 02:00"), "tpep_dropoff_datetime": ts("2024-11-03 01:10")}, "R9 R11"),
    ({"tpep_pickup_datetime": ts("2024-11-03 01:50"), "tpep_dropoff_datetime": ts("2024-11-02 01:10")}, "R9 R11"),
    ({"tpep_pickup_datetime": ts("2024-11-03 01:10"), "tpep_dropoff_datetime": ts("2024-11-03 01:50")}, ""),
    ({"tpep_pickup_datetime": ts("2023-11-05 01:50"), "tpep_dropoff_datetime": ts("2023-11-05 01:10")}, "R9 R11"),
    (
        {"year": 2026, "tpep_pickup_datetime": ts("2026-11-01 01:50"), "tpep_dropoff_datetime": ts("2026-11-01 01:10")},
        "R9 R11",
    ),
    ({"tpep_pickup_datetime": ts("2024-03-10 02:30"), "tpep_dropoff_datetime": ts("2024-03-10 03:10")}, ""),
]


@pytest.fixture(scope="module")
def flagged(spark):
    rows = [dict(CLEAN, case=i, **change) for i, (change, _) in enumerate(CASES)]
    df = spark.createDataFrame([tuple(r[f.name] for f in SCHEMA.fields) for r in rows], SCHEMA)
    return {r["case"]: r for r in add_flags(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_edge_row(flagged, i):
    change, expected = CASES[i]
    row = flagged[i]
    want = {R[k] for k in expected.split()}
    for flag in REPORT_FLAGS[:-1]:
        assert row[flag] is (flag in want), (change, flag)
    assert row["flag_any"] is any(row[f] for f in MAIN_FLAGS)


def test_session_time_zone_does_not_shift_wall_clock(spark):
    """Clock-change and spring-gap rows keep their hours in a New York session."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [dict(CLEAN, case=i, **CASES[i][0]) for i in (25, 31)]
        df = spark.createDataFrame([tuple(r[f.name] for f in SCHEMA.fields) for r in rows], SCHEMA)
        got = {r["case"]: r for r in add_flags(df).collect()}
        assert got[25]["flag_dst_fallback"] is True
        assert got[31]["flag_reverse_time"] is False
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


# (column, raw value, invalid?, evidence, stored after narrowing)
EVIDENCE = [
    ("passenger_count", 2.0, False, None, 2),
    ("passenger_count", 2.7, True, 2.7, 2),
    ("passenger_count", -1.0, True, -1.0, None),
    ("passenger_count", None, True, None, None),
    ("VendorID", 200.0, True, 200.0, 200),
    ("VendorID", 300.0, True, 300.0, None),
    ("DOLocationID", 60000.0, True, 60000.0, 60000),
    ("DOLocationID", 70000.0, True, 70000.0, None),
]
