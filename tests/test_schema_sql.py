"""Schema and landing-log jobs against their DuckDB SQL."""

from __future__ import annotations

import pytest

from flagwise.plans import schema_jobs as jobs
from flagwise.plans import schema_sql as sql

from support import assert_same, duck_for, tables_dir

CASES = [
    (jobs.schema_catalog, sql.SCHEMA_CATALOG),
    (jobs.schema_column_union, sql.SCHEMA_COLUMN_UNION),
    (jobs.schema_drift_report, sql.SCHEMA_DRIFT_REPORT),
    (jobs.schema_type_changes, sql.SCHEMA_TYPE_CHANGES),
    (jobs.unify_column_names, sql.UNIFY_COLUMN_NAMES),
    (jobs.backfill_missing_columns, sql.BACKFILL_MISSING_COLUMNS),
    (jobs.union_drifted_files, sql.UNION_DRIFTED_FILES),
    (jobs.landing_file_inventory, sql.LANDING_FILE_INVENTORY),
    (jobs.month_completeness_check, sql.MONTH_COMPLETENESS_CHECK),
    (jobs.zero_row_files, sql.ZERO_ROW_FILES),
    (jobs.incremental_audit_new_deliveries, sql.INCREMENTAL_AUDIT_NEW_DELIVERIES),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, query):
    d = tables_dir(scale)
    assert_same(job(spark, d), duck_for(d), query)
