"""Incremental audits: a first run equals the full audit, a second run has nothing to do."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from flagwise.plans import audit_jobs
from flagwise.plans.incremental import AuditStore, per_file_table, run_incremental_audit
from flagwise.sources import tables
from flagwise.sources.landing import monthly_file_list

from support import canon, tables_dir


def test_incremental_runs_match_full_audit(spark):
    d = tables_dir("sf0.001")
    store = AuditStore(tempfile.mkdtemp(prefix="store-"))
    trips, deliveries = tables.trip_records(spark, d), tables.file_deliveries(spark, d)

    first = run_incremental_audit(spark, trips, deliveries, store, run_id=1)
    full = audit_jobs.trip_quality_audit(spark, d)
    assert canon(first.per_file.collect()) == canon(full.collect())

    log = spark.read.parquet(store.runs)
    assert log.filter("status = 'succeeded'").count() == log.filter("status = 'started'").count()
    # With no earlier log, every monthly file's latest delivery is new.
    n_files = monthly_file_list(deliveries).count()
    assert log.filter("run_id = 1 AND status = 'succeeded'").count() == n_files

    second = run_incremental_audit(spark, trips, deliveries, store, run_id=2)
    assert spark.read.parquet(store.runs).filter("run_id = 2").count() == 0
    assert canon(second.per_file.collect()) == canon(full.collect())

    # Flagged output holds each monthly row exactly once.
    export = audit_jobs.flagged_trip_export(spark, d)
    flagged = spark.read.parquet(store.flagged).select(*export.columns)
    assert flagged.count() == export.count()
    assert flagged.exceptAll(export).count() == 0
    assert canon(per_file_table(spark, store).collect()) == canon(full.collect())


def test_reports_written_once_per_run(spark):
    d = tables_dir("sf0.001")
    store = AuditStore(tempfile.mkdtemp(prefix="store-"))
    run_incremental_audit(spark, tables.trip_records(spark, d), tables.file_deliveries(spark, d), store, run_id=7)
    per_year = spark.read.option("header", True).csv(f"{store.reports}/per_year_summary")
    assert per_year.count() == audit_jobs.per_year_summary(spark, d).count()
    cats = spark.read.option("header", True).csv(f"{store.reports}/category_summary")
    assert [r.category for r in cats.collect()][0] == "null_pattern"
    assert cats.filter(F.col("pct_of_dataset").contains("E")).count() == 0


def test_files_of_one_month_are_replaced_one_by_one(spark):
    d = tables_dir("sf0.001")
    store = AuditStore(tempfile.mkdtemp(prefix="store-"))
    one = tables.trip_records(spark, d).filter("source_file = 'yellow_tripdata_2024-01.parquet'").limit(5)
    late = one.withColumn("source_file", F.lit("yellow_tripdata_late_2024-01.parquet"))

    def delivered(names, first_id):
        # Made-up landing log for this test.
        rows = [(first_id + i, n, "s3://x", 1, dt.datetime(2025, 1, first_id + i), "0") for i, n in enumerate(names)]
        schema = "delivery_id long, file_path string, storage_uri string, size_bytes long, delivered_at timestamp_ntz, checksum_sha256 string"
        return spark.createDataFrame(rows, schema)

    names = ["yellow_tripdata_2024-01.parquet", "yellow_tripdata_late_2024-01.parquet"]
    log = delivered(names, 1)
    run_incremental_audit(spark, one.union(late), log, store, run_id=1)
    # The late file is delivered again, without rows.
    log = log.union(delivered(names[1:], 9))
    out = run_incremental_audit(spark, one, log, store, run_id=2)
    assert {r.file: r.rows for r in out.per_file.collect()} == {names[0]: 5, names[1]: 0}
    stored = spark.read.parquet(store.flagged).groupBy("source_file").count().collect()
    assert {r.source_file: r["count"] for r in stored} == {names[0]: 5}


def test_a_run_that_raises_is_logged_as_failed(spark):
    d = tables_dir("sf0.001")
    store = AuditStore(tempfile.mkdtemp(prefix="store-"))
    broken = tables.trip_records(spark, d).withColumn("fare_amount", F.raise_error(F.lit("unreadable")).cast("double"))
    with pytest.raises(Exception, match="unreadable"):
        run_incremental_audit(spark, broken, tables.file_deliveries(spark, d), store, run_id=1)
    statuses = {r.status for r in spark.read.parquet(store.runs).select("status").distinct().collect()}
    assert statuses == {"started", "failed"}
