"""Plan shape: pruned and filtered scans, no Python on the rows, one shuffle per report."""

from __future__ import annotations

import contextlib
import io
import re

from flagwise.operators import diagnostics
from flagwise.plans import audit_jobs, diagnostic_jobs, schema_jobs

from support import tables_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_totals_scan_reads_only_rule_columns_and_pushes_the_name_filter(spark):
    text = plan(audit_jobs.dataset_totals(spark, tables_dir("sf0.001")))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("trip_distance", "tip_amount", "payment_type", "congestion_surcharge"):
        assert unused not in read_schema
    assert "StringStartsWith(source_file,yellow_tripdata_)" in text
    assert "StringEndsWith(source_file,.parquet)" in text


def test_flags_run_in_the_jvm(spark):
    for df in (
        audit_jobs.flag_any(spark, tables_dir("sf0.001")),
        audit_jobs.dataset_totals(spark, tables_dir("sf0.001")),
        diagnostic_jobs.vendor_year_flag_matrix(spark, tables_dir("sf0.001")),
    ):
        text = plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_per_file_report_shuffles_only_partial_aggregates(spark):
    # The job returns the table it wrote; this is the plan that fills it.
    trips = audit_jobs.monthly_trips(spark, tables_dir("sf0.001"))
    text = plan(diagnostics.null_pattern_by_year_vendor(trips))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "partial_count" in text


def test_drift_report_has_no_cartesian_product(spark):
    text = plan(schema_jobs.schema_drift_report(spark, tables_dir("sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
