"""Diagnostic and profiling jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They answer the follow-up questions of an audit: which provider explains
the joint missingness, which raw values make codes invalid, where and when
flags concentrate, and how the rows repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagwise.operators import (
    breakdown,
    diagnostics,
    fares,
    fault_sets,
    profiles,
    record_keys,
    refunds,
    samples,
    segments,
    sketches,
    traffic,
    trends,
    zones,
)
from flagwise.plans.audit_jobs import TRIP_COLUMNS, monthly_trips
from flagwise.plans.value_drift import update_summaries, value_drift
from flagwise.session import fresh_dir
from flagwise.sources import tables
from flagwise.sources.landing import monthly_rows
from flagwise.sources.sinks import write_reports


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_trips(spark, tables_dir)


def null_pattern_vendor_diagnostic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint missingness per file year and provider code, with the share within each.

    The providers of each year and their shares of all such rows come from the same scan, and are
    written as CSV reports beside it in a fresh folder under the session's work root.
    """
    found = diagnostics.null_pattern_diagnostic(_trips(spark, tables_dir))
    tables_found = {
        "null_pattern_by_year_vendor": (found.by_year_vendor, ("year", "VendorID")),
        "vendors_by_year": (found.vendors_by_year, ("year",)),
        "null_pattern_vendor_share": (found.vendor_share, ("VendorID",)),
    }
    write_reports(tables_found, fresh_dir(spark, "null-pattern-diagnostic"))
    return found.by_year_vendor


def vendors_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider codes present in each file year, as text with 'null' first."""
    return diagnostics.vendors_by_year(_trips(spark, tables_dir))


def null_pattern_vendor_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider code's share of all jointly-missing rows."""
    return diagnostics.null_pattern_vendor_share(_trips(spark, tables_dir))


def null_pattern_by_vendor_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint missingness per provider code and file month."""
    return diagnostics.null_pattern_by_vendor_month(_trips(spark, tables_dir))


def vendor_year_flag_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each main flag's count per provider code and file year."""
    return diagnostics.vendor_year_flag_matrix(_trips(spark, tables_dir))


def vendor_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last monthly file, file count and rows per provider code."""
    return diagnostics.vendor_first_last_seen(_trips(spark, tables_dir))


def negative_money_by_vendor_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-money rows per provider and payment type."""
    return diagnostics.negative_money_by_vendor_payment(_trips(spark, tables_dir))


def rolling_flagged_share_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing three-month flagged share per provider code, by file month."""
    return diagnostics.rolling_flagged_share_by_vendor(_trips(spark, tables_dir))


def check_code_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw provider and rate codes with counts and whether each is allowed."""
    return profiles.code_set_profile(_trips(spark, tables_dir))


def check_whole_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw passenger counts and zones with counts and whether each is in range."""
    return profiles.whole_range_profile(_trips(spark, tables_dir))


def invalid_code_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invalid raw code value per column with rows and file span."""
    return profiles.invalid_code_values(_trips(spark, tables_dir))


def store_and_fwd_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw store-and-forward values exactly as delivered, with rows, files and length."""
    return profiles.store_and_fwd_values(_trips(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every trip column in every monthly file."""
    rows = monthly_rows(tables.trip_records(spark, tables_dir))
    return profiles.column_null_profile(rows, [c for c in TRIP_COLUMNS if c != "source_file"])


def duplicate_records_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per monthly file."""
    rows = monthly_rows(tables.trip_records(spark, tables_dir))
    return profiles.duplicate_records_by_file(rows)


def file_month_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per file whose pickup lies before, after or outside the file's month."""
    return profiles.file_month_mismatch(_trips(spark, tables_dir))


def pickup_month_flag_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and flag counts by calendar month of pickup."""
    return trends.pickup_month_trend(_trips(spark, tables_dir))


def flag_rate_by_pickup_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal and reversed times by pickup hour."""
    return trends.time_anomalies_by_pickup_hour(_trips(spark, tables_dir))


def flag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each ordered pair of main flags holds on the same row."""
    return trends.flag_cooccurrence(_trips(spark, tables_dir))


def flag_combination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per combination of main flags on flagged rows."""
    return trends.flag_combinations(_trips(spark, tables_dir))


def year_over_year_flag_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file year and flag: count, previous year's count and the change."""
    return trends.year_over_year(_trips(spark, tables_dir))


def flag_rate_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and flagged share per pickup zone with borough and zone name."""
    return zones.flag_rate_by_pickup_zone(_trips(spark, tables_dir), tables.taxi_zones(spark, tables_dir))


def zone_lookup_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids used by trips that the zone table does not know."""
    return zones.unknown_zone_ids(_trips(spark, tables_dir), tables.taxi_zones(spark, tables_dir))


def borough_flow_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and flagged trips per pickup-to-dropoff borough pair."""
    return zones.borough_flows(_trips(spark, tables_dir), tables.taxi_zones(spark, tables_dir))


def fare_quantiles_by_vendor_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fare percentiles per provider and file year."""
    return sketches.fare_quantiles(_trips(spark, tables_dir))


def approx_distinct_routes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct pickup-dropoff zone pairs per monthly file."""
    return sketches.distinct_routes(_trips(spark, tables_dir))


def refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charge that each refund of the payment feed takes back, to tell reversals from unexplained negative amounts."""
    return refunds.match_refunds(tables.trip_charges(spark, tables_dir))


def provider_flag_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of months with a steady flag rate per provider, which date each rise and name who caused it."""
    return segments.provider_flag_changes(_trips(spark, tables_dir))


def monthly_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between the value distributions of neighbouring months, for each amount column.

    The newest file arrives after the summaries of all others were made, and is the only one read then.
    """
    trips, store = monthly_rows(tables.trip_records(spark, tables_dir)), fresh_dir(spark, "value-summaries")
    files = sorted(r.source_file for r in trips.select("source_file").distinct().collect())
    for arrived in (files[:-1], files[-1:]):
        update_summaries(spark, trips, arrived, store)
    return value_drift(spark.read.parquet(store))


def total_breakdown_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gaps between total and parts in each monthly file."""
    return breakdown.total_breakdown(monthly_rows(tables.trip_records(spark, tables_dir)))


def faults_found_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that go missing or wrong together in at least one of a thousand rows."""
    return fault_sets.faults_found_together(monthly_rows(tables.trip_records(spark, tables_dir)), [c for c in TRIP_COLUMNS if c != "source_file"])


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under way at every minute, by pickup zone."""
    return traffic.trips_under_way(monthly_rows(tables.trip_records(spark, tables_dir)))


def flag_review_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty random records per flag and month for manual review."""
    return samples.flag_review_samples(_trips(spark, tables_dir), list(TRIP_COLUMNS))


def fare_misfits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metered trips over 20 dollars away from the fare that their year's tariff asks for."""
    return fares.fare_misfits(monthly_trips(spark, tables_dir))


def record_key_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column sets that identify a trip record, which has no key of its own, and columns that others determine."""
    trips = monthly_rows(tables.trip_records(spark, tables_dir))
    return record_keys.record_keys(trips, trips.columns)
