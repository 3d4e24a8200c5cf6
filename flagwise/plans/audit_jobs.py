"""Audit jobs over a folder of input tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet dataset per table (``trip_records.parquet``,
``file_deliveries.parquet``, ...). Every job returns a lazy DataFrame unless
it has to write (the audit, the flagged export), in which case it returns
what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwise.operators import flags as flag_rules
from flagwise.operators import reports
from flagwise.operators.evidence import EVIDENCE_PREFIX, keep_invalid_evidence, narrow_code_types
from flagwise.plans.audit import flagged_export_rows, flagged_trips, run_audit
from flagwise.session import fresh_dir
from flagwise.sources.sinks import PARTITION_COLUMNS, write_flagged
from flagwise.sources import tables
from flagwise.sources.landing import (
    monthly_file_list,
    monthly_rows,
    require_rows,
    validate_names,
    with_file_period,
)

TRIP_COLUMNS = (
    "source_file",
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)


def monthly_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trip rows with file ``year`` and ``month``."""
    return with_file_period(monthly_rows(tables.trip_records(spark, tables_dir)))


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged_trips(tables.trip_records(spark, tables_dir))


def _per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = monthly_file_list(tables.file_deliveries(spark, tables_dir), distinct=False)
    return reports.per_file_summary(_flagged(spark, tables_dir), files)


# --- the audit and its reports -------------------------------------------------


def trip_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full audit: count rows and each flag per monthly file and write the four CSV reports.

    Reports go to a fresh folder under the session's work root; the per-file
    summary is returned.
    """
    out = run_audit(
        spark,
        tables.trip_records(spark, tables_dir),
        tables.file_deliveries(spark, tables_dir),
        reports_dir=fresh_dir(spark, "audit-reports"),
    )
    return out.per_file


def dataset_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows and every flag count over all monthly files (one row)."""
    return reports.dataset_totals(_flagged(spark, tables_dir))


def per_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, flagged rows and flagged share per file year of the landing log, zero-row years included."""
    listed = monthly_file_list(tables.file_deliveries(spark, tables_dir)).select("year").distinct()
    return reports.per_year_summary(_per_file(spark, tables_dir).join(listed, "year", "left_semi"))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine overlapping labelled categories with counts, shares and handling text."""
    return reports.category_summary(reports.dataset_totals(_flagged(spark, tables_dir)))


def clean_vs_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged and clean row counts with shares."""
    return reports.clean_vs_flagged(reports.dataset_totals(_flagged(spark, tables_dir)))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row overview: files and year span of the landing log, total, flagged and clean rows with shares."""
    listed = monthly_file_list(tables.file_deliveries(spark, tables_dir))
    return reports.run_summary(_per_file(spark, tables_dir), listed)


def worst_files_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten monthly files with the highest flagged share."""
    per_file = reports.count_flags_by(
        _flagged(spark, tables_dir), [F.col("source_file").alias("file")], ("flag_any",)
    )
    return reports.worst_files(per_file, 10)


# --- flagged rows ------------------------------------------------------------------


def flagged_trip_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every monthly row with flags, evidence and narrowed codes, by year and month.

    Returns the written dataset, read back in its column order. Each export has a folder of its own: an
    overwrite only replaces months that still have rows, so months gone from the input would stay.
    """
    trips = tables.trip_records(spark, tables_dir)
    rows = flagged_export_rows(trips)
    out = fresh_dir(spark, "flagged")
    write_flagged(rows, out, PARTITION_COLUMNS)
    return spark.read.parquet(out).select(*rows.columns)


def keep_invalid_evidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw code columns with the raw value of each invalid code beside them."""
    codes = ("VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID")
    rows = keep_invalid_evidence(_flagged(spark, tables_dir))
    return rows.select("source_file", *codes, *[EVIDENCE_PREFIX + c for c in codes])


def narrow_code_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five code columns in compact integer types; values that do not fit become null."""
    codes = ("VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID")
    rows = monthly_rows(tables.trip_records(spark, tables_dir)).select("source_file", *codes)
    return narrow_code_types(rows)


def clean_trip_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows that break none of the main rules, with file year and month."""
    rows = flag_rules.add_flag_any(monthly_trips(spark, tables_dir))
    return rows.filter(~F.col("flag_any")).select(*TRIP_COLUMNS, "year", "month")


def scan_monthly_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of monthly files, unchanged; other names and subfolders are left out.

    Fails when no monthly file exists and on a monthly name without YYYY-MM.
    """
    rows = monthly_rows(tables.trip_records(spark, tables_dir))
    require_rows(rows.select("source_file"), "no trip row comes from a monthly file")
    return validate_names(rows)


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source file, year and month of each monthly row, from the file name only."""
    return monthly_trips(spark, tables_dir).select("source_file", "year", "month")


# --- single rules, one output row per monthly row -------------------------------------


def _rule(spark: SparkSession, tables_dir: str, flag: str, cols: tuple[str, ...]) -> DataFrame:
    return _flagged(spark, tables_dir).select(*cols, flag)


def flag_negative_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare or total below zero."""
    return _rule(spark, tables_dir, "flag_negative_money", ("source_file", "fare_amount", "total_amount"))


def flag_null_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger count, rate code and store-and-forward flag all missing together."""
    return _rule(
        spark,
        tables_dir,
        "flag_null_pattern",
        ("source_file", "passenger_count", "RatecodeID", "store_and_fwd_flag"),
    )


def flag_invalid_vendor_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider code missing or unknown."""
    return _rule(spark, tables_dir, "flag_invalid_vendor_id", ("source_file", "VendorID"))


def flag_invalid_passenger_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger count missing, fractional or outside one to six."""
    return _rule(spark, tables_dir, "flag_invalid_passenger_count", ("source_file", "passenger_count"))


def flag_invalid_ratecode_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate code missing or unknown (99 is valid)."""
    return _rule(spark, tables_dir, "flag_invalid_ratecode_id", ("source_file", "RatecodeID"))


def flag_invalid_pu_location_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zone missing, fractional or outside 1-265."""
    return _rule(spark, tables_dir, "flag_invalid_pu_location_id", ("source_file", "PULocationID"))


def flag_invalid_do_location_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropoff zone missing, fractional or outside 1-265."""
    return _rule(spark, tables_dir, "flag_invalid_do_location_id", ("source_file", "DOLocationID"))


def flag_invalid_location_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Either zone invalid."""
    return _rule(
        spark, tables_dir, "flag_invalid_location_id", ("source_file", "PULocationID", "DOLocationID")
    )


def flag_equal_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff identical at full precision."""
    return _rule(
        spark,
        tables_dir,
        "flag_equal_time",
        ("source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    )


def flag_reverse_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup later than dropoff."""
    return _rule(
        spark,
        tables_dir,
        "flag_reverse_time",
        ("source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    )


def flag_dst_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversed trips inside hour 1 of the file year's clock-fallback date."""
    return _rule(
        spark,
        tables_dir,
        "flag_dst_fallback",
        ("source_file", "year", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    )


def flag_reverse_time_non_dst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversed trips that do not match the clock-fallback pattern."""
    return _rule(
        spark,
        tables_dir,
        "flag_reverse_time_non_dst",
        ("source_file", "year", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    )


def flag_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking at least one of the eight main rules, counted once."""
    cols = (
        "source_file",
        "VendorID",
        "passenger_count",
        "RatecodeID",
        "store_and_fwd_flag",
        "PULocationID",
        "DOLocationID",
        "fare_amount",
        "total_amount",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
    )
    rows = monthly_rows(tables.trip_records(spark, tables_dir)).select(*cols)
    return flag_rules.add_flag_any(rows)


def dst_fallback_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clock-fallback reversed trips themselves, for manual review."""
    rows = monthly_trips(spark, tables_dir)
    return rows.filter(flag_rules.dst_fallback("year")).select(
        "source_file", "year", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"
    )

