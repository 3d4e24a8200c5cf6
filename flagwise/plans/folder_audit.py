"""The audit run straight on a landing folder of monthly Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagwise.functions.rules import TRIP_RULES, TripRules
from flagwise.plans.audit import AuditReports, run_audit
from flagwise.sources.folder import ingest_monthly_folder, list_monthly_files
from flagwise.sources.landing import file_year


def folder_file_list(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly files of the folder with their name year; empty files included."""
    return list_monthly_files(spark, folder).select("file", file_year("file").alias("year"))


def audit_folder(
    spark: SparkSession,
    folder: str,
    reports_dir: str | None = None,
    flagged_dir: str | None = None,
    rules: TripRules = TRIP_RULES,
) -> AuditReports:
    """Read, harmonise and audit every monthly file of ``folder``; write reports and flagged rows if asked."""
    trips = ingest_monthly_folder(spark, folder)
    return run_audit(
        spark, trips, reports_dir=reports_dir, flagged_dir=flagged_dir, rules=rules, files=folder_file_list(spark, folder)
    )
