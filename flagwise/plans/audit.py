"""The trip quality audit, end to end.

Plan shape (one pass over the rows per output):

    scan trip_records (monthly-name filter pushed to Parquet, only rule columns read)
      -> year/month from the file name -> 13 flags (one codegen stage)
      -> union with the landing file list as zero-weight rows (empty files count too)
      -> partial aggregate per file -> shuffle of one row per file and task
      -> final aggregate

All reports derive from the per-file summary, so no report rescans the rows. When
flagged output is requested, rows are written first and the per-file summary
is computed from the written flag columns, so the raw data is read once.
The per-file summary is written once to the shared work folder and read
back, which cuts the lineage without computing it twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flagwise.functions.rules import REPORT_FLAGS, TRIP_RULES, TripRules
from flagwise.operators import reports
from flagwise.operators.evidence import keep_invalid_evidence, narrow_code_types
from flagwise.operators.flags import add_flags
from flagwise.session import materialize
from flagwise.sources import sinks
from flagwise.sources.landing import (
    NoMonthlyFilesError,
    is_monthly_path,
    monthly_file_list,
    monthly_rows,
    require_rows,
    with_file_period,
)


def flagged_trips(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Monthly rows with file year and month and the thirteen flags; no row dropped."""
    return add_flags(with_file_period(monthly_rows(trips)), "year", rules)


def flagged_export_rows(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Flagged rows with raw evidence, then narrowed code types (flags first, narrowing last)."""
    return narrow_code_types(keep_invalid_evidence(flagged_trips(trips, rules), rules), rules)


@dataclass
class AuditReports:
    """The audit's outputs; all but ``per_file`` are derived from it."""

    per_file: DataFrame
    totals: DataFrame
    per_year: DataFrame
    categories: DataFrame
    clean_vs_flagged: DataFrame
    run: DataFrame

    def as_csv_reports(self) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
        return {
            "per_file_summary": (self.per_file, ("file",)),
            "per_year_summary": (self.per_year, ("year",)),
            "category_summary": (self.categories, ()),
            "clean_vs_flagged": (self.clean_vs_flagged, ()),
        }


def reports_from_per_file(per_file: DataFrame) -> AuditReports:
    totals = reports.totals_from_per_file(per_file)
    return AuditReports(
        per_file=per_file,
        totals=totals,
        per_year=reports.per_year_summary(per_file),
        categories=reports.category_summary(totals),
        clean_vs_flagged=reports.clean_vs_flagged(totals),
        run=reports.run_summary(per_file),
    )


def replace_flagged_files(
    spark: SparkSession, trips: DataFrame, names: list[str], path: str, rules: TripRules = TRIP_RULES
) -> DataFrame | None:
    """Write the flagged rows of exactly the files ``names`` and return them as stored, or None if nothing ever was.

    The names are literals, so the scans of the trips and of the stored rows are both pruned to these files.
    """
    mine = F.col("source_file").isin(names)
    rows = trips.filter(mine)
    sinks.write_flagged(flagged_export_rows(rows, rules), path)
    written = read_or_none(spark, path)
    if written is None:
        return None
    filled = {r["source_file"] for r in rows.select("source_file").distinct().collect()}
    if emptied := [n for n in names if n not in filled]:
        sinks.empty_partitions(path, written, emptied)
        written = spark.read.parquet(path)
    return written.filter(mine).select("source_file", "year", *REPORT_FLAGS)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def run_audit(
    spark: SparkSession,
    trips: DataFrame,
    deliveries: DataFrame | None = None,
    reports_dir: str | None = None,
    flagged_dir: str | None = None,
    rules: TripRules = TRIP_RULES,
    files: DataFrame | None = None,
) -> AuditReports:
    """Audit every monthly file; optionally write flagged rows and the four CSV reports.

    The file list (``file``, ``year``) comes from ``files`` or else from the
    landing log ``deliveries``; files on it without rows get zero counts, and
    files that only the trips name are counted as well.
    Fails when there is no monthly file, and (through the name check inside
    the year column) on a monthly name without a YYYY-MM ending. Reports are
    written only after every file is counted.
    """
    checked = files is None
    if checked:
        # The landing log is tiny: the trip rows are only asked if it lists nothing.
        if deliveries.filter(is_monthly_path("file_path")).isEmpty():
            require_rows(monthly_rows(trips).select("source_file"), "neither the landing log nor the trips name one")
        # Repeats are harmless: the per-file summary gives listed files zero weight.
        files = monthly_file_list(deliveries, distinct=False)
    if flagged_dir is not None:
        known = files.select("file").union(monthly_rows(trips).select("source_file"))
        names = [r["file"] for r in known.distinct().collect()]
        counted = replace_flagged_files(spark, trips, names, flagged_dir, rules)
        if counted is None:
            counted = flagged_trips(trips, rules)
    else:
        counted = flagged_trips(trips, rules)
    per_file = materialize(reports.per_file_summary(counted, files), "per-file-summary")
    if not checked and per_file.isEmpty():
        raise NoMonthlyFilesError("no monthly trip file to audit")
    out = reports_from_per_file(per_file)
    if reports_dir is not None:
        sinks.write_reports(out.as_csv_reports(), reports_dir)
    return out
