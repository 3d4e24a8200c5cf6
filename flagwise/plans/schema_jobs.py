"""Schema and landing-log jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They read the footer table and the landing log only -- never trip rows,
except ``zero_row_files``, which needs the distinct trip file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagwise.operators import landing_checks, schema_audit
from flagwise.sources import tables
from flagwise.session import materialize
from flagwise.sources.landing import is_monthly_path, landing_inventory, require_rows


def _footers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_audit.monthly_footers(
        tables.file_columns(spark, tables_dir), tables.file_deliveries(spark, tables_dir)
    )


def schema_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly file's columns and physical types, baseline file marked."""
    return schema_audit.schema_catalog(_footers(spark, tables_dir))


def schema_column_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct column names in first-seen order with the file each first appears in."""
    return schema_audit.column_union(_footers(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: missing, extra and retyped columns. Fails when no monthly file exists."""
    deliveries = tables.file_deliveries(spark, tables_dir)
    require_rows(deliveries.filter(is_monthly_path("file_path")), "landing log lists no monthly file")
    # The report reads the footer rows in six branches; derive them once.
    footers = materialize(_footers(spark, tables_dir), "monthly-footers")
    return schema_audit.drift_report(footers)


def schema_type_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files where a column's type differs from the previous file holding it."""
    return schema_audit.type_changes(_footers(spark, tables_dir))


def unify_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose airport fee column must be renamed; fails on a file holding both spellings."""
    return schema_audit.rename_plan(_footers(spark, tables_dir))


def backfill_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optional fee columns each monthly file lacks, added as null doubles."""
    return schema_audit.backfill_plan(_footers(spark, tables_dir))


def union_drifted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One common type per column so differently typed files can be stacked."""
    return schema_audit.unified_types(_footers(spark, tables_dir))


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered object: monthly or ignored (and why), its period, and whether it is current."""
    return landing_inventory(tables.file_deliveries(spark, tables_dir))


def month_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months without a delivered monthly file."""
    return landing_checks.missing_months(tables.file_deliveries(spark, tables_dir))


def zero_row_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly files delivered without any trip row."""
    return landing_checks.zero_row_files(
        tables.file_deliveries(spark, tables_dir), tables.trip_records(spark, tables_dir)
    )


def incremental_audit_new_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries the next incremental audit must process, with the reason."""
    return landing_checks.deliveries_to_audit(
        tables.file_deliveries(spark, tables_dir), tables.audit_runs(spark, tables_dir)
    )
