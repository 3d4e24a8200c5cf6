"""Audit jobs against their DuckDB SQL, at two scales and on the odd tables."""

from __future__ import annotations

import pytest

from flagwise.plans import audit_jobs as jobs
from flagwise.plans import audit_sql as sql

from support import assert_same, duck_for, tables_dir

CASES = [
    (jobs.trip_quality_audit, sql.PER_FILE_SUMMARY),
    (jobs.dataset_totals, sql.DATASET_TOTALS),
    (jobs.per_year_summary, sql.PER_YEAR_SUMMARY),
    (jobs.category_summary, sql.CATEGORY_SUMMARY),
    (jobs.clean_vs_flagged, sql.CLEAN_VS_FLAGGED),
    (jobs.run_summary, sql.RUN_SUMMARY),
    (jobs.worst_files_top10, sql.WORST_FILES_TOP10),
    (jobs.flag_negative_money, sql.FLAG_NEGATIVE_MONEY),
    (jobs.flag_null_pattern, sql.FLAG_NULL_PATTERN),
    (jobs.flag_invalid_vendor_id, sql.FLAG_INVALID_VENDOR_ID),
    (jobs.flag_invalid_passenger_count, sql.FLAG_INVALID_PASSENGER_COUNT),
    (jobs.flag_invalid_ratecode_id, sql.FLAG_INVALID_RATECODE_ID),
    (jobs.flag_invalid_pu_location_id, sql.FLAG_INVALID_PU_LOCATION_ID),
    (jobs.flag_invalid_do_location_id, sql.FLAG_INVALID_DO_LOCATION_ID),
    (jobs.flag_invalid_location_id, sql.FLAG_INVALID_LOCATION_ID),
    (jobs.flag_equal_time, sql.FLAG_EQUAL_TIME),
    (jobs.flag_reverse_time, sql.FLAG_REVERSE_TIME),
    (jobs.flag_dst_fallback, sql.FLAG_DST_FALLBACK),
    (jobs.flag_reverse_time_non_dst, sql.FLAG_REVERSE_TIME_NON_DST),
    (jobs.flag_any, sql.FLAG_ANY),
    (jobs.dst_fallback_trips, sql.DST_FALLBACK_TRIPS),
    (jobs.scan_monthly_files, sql.SCAN_MONTHLY_FILES),
    (jobs.file_lineage, sql.FILE_LINEAGE),
    (jobs.clean_trip_view, sql.CLEAN_TRIP_VIEW),
    (jobs.keep_invalid_evidence_job, sql.KEEP_INVALID_EVIDENCE),
    (jobs.narrow_code_types_job, sql.NARROW_CODE_TYPES),
    (jobs.flagged_trip_export, sql.FLAGGED_TRIP_EXPORT),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, query):
    d = tables_dir(scale)
    assert_same(job(spark, d), duck_for(d), query)
