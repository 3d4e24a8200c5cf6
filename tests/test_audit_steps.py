"""Audit steps the result tables cannot show: failures, report order, reruns, scans per schema."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from flagwise.plans import audit_jobs
from flagwise.plans.audit import run_audit
from flagwise.sources import tables
from flagwise.sources.landing import NoMonthlyFilesError, is_monthly_path

from support import tables_dir


def _deliveries(spark, paths):
    # A landing log made up for the test: one delivery per path.
    rows = [(i, p, "x", 1, dt.datetime(2024, 1, 1), "0" * 64) for i, p in enumerate(paths)]
    return spark.createDataFrame(
        rows, "delivery_id bigint, file_path string, storage_uri string, size_bytes bigint, "
        "delivered_at timestamp_ntz, checksum_sha256 string"
    )


def test_fails_only_if_neither_log_nor_trips_name_a_monthly_file(spark):
    trips = tables.trip_records(spark, tables_dir("sf0.001"))
    log = _deliveries(spark, ["green_tripdata_2024-01.parquet", "archive/x.parquet"])
    with pytest.raises(NoMonthlyFilesError):
        run_audit(spark, trips.filter(~is_monthly_path("source_file")), log)
    name = "yellow_tripdata_2021-03.parquet"
    named = run_audit(spark, trips.filter(F.col("source_file") == name), log).per_file.collect()
    assert [r.file for r in named] == [name] and named[0].rows > 0


def test_export_has_no_rows_of_months_that_left(spark):
    source = tables.trip_records(spark, tables_dir("sf0.001"))
    tables_now = tempfile.mkdtemp(prefix="tables-")
    for left in ("yellow_tripdata_2021-03.parquet", None):
        trips = source.filter(F.col("source_file") != left) if left else source
        trips.write.mode("overwrite").parquet(f"{tables_now}/trip_records.parquet")
        exported = audit_jobs.flagged_trip_export(spark, tables_now)
        assert exported.count() == audit_jobs.file_lineage(spark, tables_now).count()
    source.filter("source_file < 'yellow_tripdata_2023'").write.mode("overwrite").parquet(f"{tables_now}/trip_records.parquet")
    assert {r.year for r in audit_jobs.flagged_trip_export(spark, tables_now).select("year").distinct().collect()} == {2021, 2022}


def test_fails_on_monthly_name_without_period(spark):
    trips = tables.trip_records(spark, tables_dir("sf0.001")).withColumn(
        "source_file",
        F.when(F.col("source_file") == "yellow_tripdata_2021-01.parquet", F.lit("yellow_tripdata_final.parquet"))
        .otherwise(F.col("source_file")),
    )
    deliveries = _deliveries(spark, ["yellow_tripdata_final.parquet", "yellow_tripdata_2021-02.parquet"])
    with pytest.raises(Exception, match="yellow_tripdata_final.parquet"):
        run_audit(spark, trips, deliveries)


def test_reports_are_written_in_order(spark):
    d = tables_dir("sf0.001")
    out_dir = tempfile.mkdtemp(prefix="reports-")
    run_audit(spark, tables.trip_records(spark, d), tables.file_deliveries(spark, d), reports_dir=out_dir)
    per_file = [r.file for r in spark.read.option("header", True).csv(f"{out_dir}/per_file_summary").collect()]
    assert per_file == sorted(per_file)
    years = [int(r.year) for r in spark.read.option("header", True).csv(f"{out_dir}/per_year_summary").collect()]
    assert years == sorted(years)
    cats = [r.category for r in spark.read.option("header", True).csv(f"{out_dir}/category_summary").collect()]
    assert cats == [
        "null_pattern", "invalid_vendor_id", "invalid_passenger_count", "invalid_ratecode_id",
        "invalid_location_id", "negative_money", "equal_time", "reverse_time_dst_like", "reverse_time_non_dst",
    ]
    split = [r.category for r in spark.read.option("header", True).csv(f"{out_dir}/clean_vs_flagged").collect()]
    assert split == ["flagged_rows", "clean_rows"]


def test_flagged_rows_are_written_without_sorting_tasks(spark, monkeypatch):
    setting, write, at_write = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, *a, **k: at_write.append(int(spark.conf.get(setting))) or write(w, *a, **k))
    before = spark.conf.get(setting)
    written = audit_jobs.flagged_trip_export(spark, tables_dir("sf0.001"))
    assert written.count() and min(at_write) >= 62  # one file per month
    assert spark.conf.get(setting) == before


def test_audit_with_flagged_output_counts_only_its_files(spark):
    d = tables_dir("sf0.001")
    flagged = tempfile.mkdtemp(prefix="flagged-") + "/out"
    trips = tables.trip_records(spark, d)
    deliveries = tables.file_deliveries(spark, d)
    first = run_audit(spark, trips, deliveries, flagged_dir=flagged)
    assert sorted(tuple(r) for r in first.per_file.collect()) == sorted(
        tuple(r) for r in audit_jobs.trip_quality_audit(spark, d).collect()
    )
    # A second audit of one file into the same folder leaves the other partitions alone.
    one = deliveries.filter(F.col("file_path") == "yellow_tripdata_2021-03.parquet")
    second = run_audit(spark, trips.filter(F.col("source_file") == "yellow_tripdata_2021-03.parquet"), one,
                       flagged_dir=flagged)
    assert [r.file for r in second.per_file.collect()] == ["yellow_tripdata_2021-03.parquet"]
    assert spark.read.parquet(flagged).count() == audit_jobs.file_lineage(spark, d).count()


def test_missing_months_across_a_year_boundary(spark):
    from flagwise.operators.landing_checks import missing_months

    paths = [
        "yellow_tripdata_2023-11.parquet",
        "yellow_tripdata_2024-02.parquet",
        "yellow_tripdata_2024-02.parquet",  # a redelivery
        "green_tripdata_2023-12.parquet",  # another prefix does not fill the gap
        "archive/yellow_tripdata_2024-01.parquet",  # nor does a subfolder
    ]
    got = sorted(tuple(r) for r in missing_months(_deliveries(spark, paths)).collect())
    assert got == [(2023, 12), (2024, 1)]
