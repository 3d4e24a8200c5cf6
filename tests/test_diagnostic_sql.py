"""Diagnostic jobs against their DuckDB SQL, and sketches against exact answers."""

from __future__ import annotations

import pytest

from flagwise.plans import diagnostic_jobs as jobs
from flagwise.plans import diagnostic_sql as sql

from support import assert_same, duck_for, tables_dir

CASES = [
    (jobs.null_pattern_vendor_diagnostic, sql.NULL_PATTERN_VENDOR_DIAGNOSTIC),
    (jobs.vendors_by_year, sql.VENDORS_BY_YEAR),
    (jobs.null_pattern_vendor_share, sql.NULL_PATTERN_VENDOR_SHARE),
    (jobs.null_pattern_by_vendor_month, sql.NULL_PATTERN_BY_VENDOR_MONTH),
    (jobs.vendor_year_flag_matrix, sql.VENDOR_YEAR_FLAG_MATRIX),
    (jobs.vendor_first_last_seen, sql.VENDOR_FIRST_LAST_SEEN),
    (jobs.negative_money_by_vendor_payment, sql.NEGATIVE_MONEY_BY_VENDOR_PAYMENT),
    (jobs.rolling_flagged_share_by_vendor, sql.ROLLING_FLAGGED_SHARE_BY_VENDOR),
    (jobs.check_code_set, sql.CHECK_CODE_SET),
    (jobs.check_whole_range, sql.CHECK_WHOLE_RANGE),
    (jobs.invalid_code_value_counts, sql.INVALID_CODE_VALUE_COUNTS),
    (jobs.store_and_fwd_value_profile, sql.STORE_AND_FWD_VALUE_PROFILE),
    (jobs.column_null_profile, sql.COLUMN_NULL_PROFILE),
    (jobs.duplicate_records_by_file, sql.DUPLICATE_RECORDS_BY_FILE),
    (jobs.file_month_mismatch, sql.FILE_MONTH_MISMATCH),
    (jobs.pickup_month_flag_trend, sql.PICKUP_MONTH_FLAG_TREND),
    (jobs.flag_rate_by_pickup_hour, sql.FLAG_RATE_BY_PICKUP_HOUR),
    (jobs.flag_cooccurrence, sql.FLAG_COOCCURRENCE),
    (jobs.flag_combination_counts, sql.FLAG_COMBINATION_COUNTS),
    (jobs.year_over_year_flag_change, sql.YEAR_OVER_YEAR_FLAG_CHANGE),
    (jobs.flag_rate_by_pickup_zone, sql.FLAG_RATE_BY_PICKUP_ZONE),
    (jobs.zone_lookup_validation, sql.ZONE_LOOKUP_VALIDATION),
    (jobs.borough_flow_flags, sql.BOROUGH_FLOW_FLAGS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, query):
    d = tables_dir(scale)
    assert_same(job(spark, d), duck_for(d), query)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_routes_within_two_percent(spark, scale):
    d = tables_dir(scale)
    got = {r.file: (r.rows, r.routes) for r in jobs.approx_distinct_routes_by_month(spark, d).collect()}
    exact = duck_for(d).execute(
        """SELECT source_file, count(*), count(DISTINCT (PULocationID, DOLocationID))
                 FILTER (WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
           FROM trip_records WHERE strpos(source_file, '/') = 0 AND starts_with(source_file, 'yellow_tripdata_')
             AND ends_with(source_file, '.parquet') GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for f, rows, routes in exact:
        assert got[f][0] == rows
        assert abs(got[f][1] - routes) <= 0.02 * routes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fare_quantiles_rank_error(spark, scale):
    """Each percentile's rank lies within 1% of the group size of the exact rank."""
    d = tables_dir(scale)
    got = jobs.fare_quantiles_by_vendor_year(spark, d).collect()
    con = duck_for(d)
    assert got
    for r in got:
        vendor = "VendorID IS NULL" if r.VendorID is None else f"VendorID = {r.VendorID}"
        fares = [
            x[0]
            for x in con.execute(
                f"""SELECT fare_amount FROM trip_records WHERE strpos(source_file, '/') = 0
                    AND starts_with(source_file, 'yellow_tripdata_') AND ends_with(source_file, '.parquet')
                    AND source_file LIKE 'yellow_tripdata_{r.year}-%' AND {vendor}
                    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount) ORDER BY 1"""
            ).fetchall()
        ]
        n = len(fares)
        assert r.rows == n
        negative = con.execute(
            f"""SELECT count(*) FROM trip_records WHERE source_file LIKE 'yellow_tripdata_{r.year}-%.parquet' AND {vendor}
                AND ((fare_amount < 0 AND NOT isnan(fare_amount)) OR (total_amount < 0 AND NOT isnan(total_amount)))"""
        ).fetchone()
        assert r.negative_rows == negative[0]
        for p, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            lo = sum(1 for x in fares if x < v)
            hi = sum(1 for x in fares if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_combined_null_pattern_diagnostic_matches_single_jobs(spark):
    from flagwise.operators.diagnostics import null_pattern_diagnostic
    from flagwise.plans.audit_jobs import monthly_trips

    d = tables_dir("odd")
    out = null_pattern_diagnostic(monthly_trips(spark, d))
    con = duck_for(d)
    assert_same(out.by_year_vendor, con, sql.NULL_PATTERN_VENDOR_DIAGNOSTIC)
    assert_same(out.vendors_by_year, con, sql.VENDORS_BY_YEAR)
    assert_same(out.vendor_share, con, sql.NULL_PATTERN_VENDOR_SHARE)
