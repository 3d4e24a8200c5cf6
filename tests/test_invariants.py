"""Laws that hold for any input rows, checked on generated rows with odd values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from flagwise.functions.rules import MAIN_FLAGS, REPORT_FLAGS
from flagwise.operators import reports
from flagwise.plans.audit import flagged_trips

SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

# Trip rows made up by the generator, with odd values in every field.
files = st.sampled_from(
    ["yellow_tripdata_2021-11.parquet", "yellow_tripdata_2024-11.parquet", "yellow_tripdata_2026-11.parquet"]
)
codes = st.one_of(st.none(), st.integers(-2, 300))
counts = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.5, 6.0, 7.0, -1.0, float("nan"), float("inf")]))
money = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 5.0, -5.0, float("nan")]))
base = dt.datetime(2024, 11, 3, 0, 30)
times = st.one_of(st.none(), st.integers(0, 240).map(lambda m: base + dt.timedelta(minutes=m)))
rows = st.lists(
    st.tuples(
        files, codes, times, times, counts, counts, st.sampled_from([None, "N", "Y", "", " N"]),
        codes, codes, money, money,
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows)
def test_flag_laws(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    flagged = flagged_trips(df).cache()
    got = flagged.collect()
    assert len(got) == len(data)
    for r in got:
        assert all(r[f] is not None for f in REPORT_FLAGS)
        if r["flag_reverse_time"]:
            assert r["flag_dst_fallback"] != r["flag_reverse_time_non_dst"]
        else:
            assert not r["flag_dst_fallback"] and not r["flag_reverse_time_non_dst"]
        assert not (r["flag_equal_time"] and r["flag_reverse_time"])
        if r["flag_null_pattern"]:
            assert r["flag_invalid_passenger_count"] and r["flag_invalid_ratecode_id"]
        assert r["flag_any"] == any(r[f] for f in MAIN_FLAGS)

    totals = reports.dataset_totals(flagged).collect()[0]
    clean = reports.clean_vs_flagged(reports.dataset_totals(flagged)).collect()
    assert clean[0]["rows"] + clean[1]["rows"] == totals["rows"] == len(data)
    # The counts do not depend on how the rows are partitioned.
    again = reports.dataset_totals(flagged_trips(df.repartition(3))).collect()[0]
    assert again == totals
    flagged.unpersist()
