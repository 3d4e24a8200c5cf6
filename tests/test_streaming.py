"""Streaming audits: restarting from saved progress neither loses nor double-counts rows."""

from __future__ import annotations

import glob
import shutil
import tempfile

from pyspark.sql import functions as F

from flagwise.plans import audit_jobs, diagnostic_jobs
from flagwise.streaming.trip_stream import (
    StreamPaths,
    read_counts,
    read_flagged,
    start_file_counts,
    start_flagged_sink,
    start_null_pattern_counts,
    trip_stream,
)
from flagwise.streaming import jobs
from flagwise.sources import tables

from support import canon, tables_dir


def _landing_files(spark, d: str) -> list[str]:
    """Split the trip table into several Parquet files, as deliveries would arrive."""
    staging = tempfile.mkdtemp(prefix="staging-")
    tables.trip_records(spark, d).repartitionByRange(5, "source_file").write.mode("overwrite").parquet(
        f"{staging}/t"
    )
    return sorted(glob.glob(f"{staging}/t/*.parquet"))


def _run_all(spark, landing, schema, root):
    paths = {k: StreamPaths(f"{root}/{k}/out", f"{root}/{k}/cp") for k in ("counts", "rows", "nulls")}
    queries = [
        start_file_counts(trip_stream(spark, landing, schema, 1), paths["counts"]),
        start_flagged_sink(trip_stream(spark, landing, schema, 1), paths["rows"]),
        start_null_pattern_counts(trip_stream(spark, landing, schema, 1), paths["nulls"]),
    ]
    for q in queries:
        q.awaitTermination()
    return paths


def test_restart_resumes_without_double_counting(spark):
    d = tables_dir("sf0.001")
    files = _landing_files(spark, d)
    schema = tables.trip_records(spark, d).schema
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="streams-")

    for f in files[:2]:
        shutil.copy(f, landing)
    _run_all(spark, landing, schema, root)
    for f in files[2:]:
        shutil.copy(f, landing)
    _run_all(spark, landing, schema, root)
    paths = _run_all(spark, landing, schema, root)  # nothing new: a no-op restart

    want = audit_jobs.trip_quality_audit(spark, d).filter("rows > 0")
    assert canon(read_counts(spark, paths["counts"].output).select(*want.columns).collect()) == canon(want.collect())

    rows = read_flagged(spark, paths["rows"].output)
    batch = audit_jobs.flag_any(spark, d)
    assert rows.count() == batch.count()
    assert rows.select(*batch.columns).exceptAll(batch).count() == 0

    nulls = diagnostic_jobs.null_pattern_vendor_diagnostic(spark, d).drop("null_pct_within_vendor")
    got = read_counts(spark, paths["nulls"].output).select(*nulls.columns)
    assert canon(got.collect()) == canon(nulls.collect())


def test_streaming_jobs_match_batch(spark):
    d = tables_dir("odd")
    want = audit_jobs.trip_quality_audit(spark, d).filter("rows > 0")
    assert canon(jobs.streaming_trip_audit(spark, d).collect()) == canon(want.collect())
    sink = jobs.streaming_flagged_sink(spark, d)
    clean = audit_jobs.clean_trip_view(spark, d)
    assert sink.filter(~F.col("flag_any")).drop("flag_any").exceptAll(clean).count() == 0
    assert sink.count() == audit_jobs.file_lineage(spark, d).count()
