"""Breakdowns of the flags by provider, file period and payment type.

Each operator takes monthly rows with the file ``year`` and ``month`` and is a
single grouped aggregation; Spark's partial aggregation collapses every task
to one row per group before the shuffle, so a provider that holds most rows
is no hotter than any other. Windows and joins only ever see the
aggregated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwise.functions.rounding import pct_half_up
from flagwise.functions.rules import MAIN_FLAGS, TRIP_RULES, TripRules
from flagwise.operators.flags import add_flag_any, add_main_flags, negative_money, null_pattern
from flagwise.session import materialize


def null_pattern_by_year_vendor(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Rows and joint-missingness rows per (file year, provider), with the share within it.

    The provider code is cast strictly to bigint; invalid codes stay, and a
    null code is its own group.
    """
    grouped = trips.groupBy("year", F.col(rules.vendor).cast("bigint").alias("VendorID")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(null_pattern(rules)).alias("null_pattern_rows")
    )
    return grouped.select(
        F.col("year").cast("int").alias("year"),
        "VendorID",
        "rows",
        "null_pattern_rows",
        pct_half_up("null_pattern_rows", "rows", 2).alias("null_pct_within_vendor"),
    )


def vendors_by_year(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Distinct provider codes per file year, ascending, joined by ',' with 'null' first.

    One aggregation: each task keeps a set of the codes it saw per year, so
    the shuffle carries at most the number of distinct codes per task and
    year, however many rows a year has.
    """
    v = F.col(rules.vendor).cast("bigint")
    per_year = trips.groupBy("year").agg(
        F.sort_array(F.collect_set(v)).alias("codes"), F.max(v.isNull()).alias("has_null")
    )
    listed = F.array_join(F.transform("codes", lambda x: x.cast("string")), ",")
    vendors = (
        F.when(F.col("has_null") & (F.size("codes") > 0), F.concat(F.lit("null,"), listed))
        .when(F.col("has_null"), F.lit("null"))
        .otherwise(listed)
    )
    return per_year.select(F.col("year").cast("int").alias("year"), vendors.alias("vendors"))


def null_pattern_vendor_share(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Each provider's share of all joint-missingness rows; providers with none are kept."""
    by_vendor = trips.groupBy(F.col(rules.vendor).cast("bigint").alias("VendorID")).agg(
        F.count_if(null_pattern(rules)).alias("null_pattern_rows")
    )
    # One row per provider code, so the grand total is a window over a tiny table.
    total = F.sum("null_pattern_rows").over(Window.partitionBy())
    return by_vendor.select(
        "VendorID",
        "null_pattern_rows",
        pct_half_up("null_pattern_rows", total, 2).alias("pct_of_all_null_pattern"),
    )


def null_pattern_by_vendor_month(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Rows and joint-missingness rows per (file year, file month, provider)."""
    return trips.groupBy(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col(rules.vendor).cast("bigint").alias("VendorID"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(null_pattern(rules)).alias("null_pattern_rows"))


def vendor_year_flag_matrix(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Rows, each main flag and ``flag_any`` per (file year, provider)."""
    flagged = add_main_flags(trips, rules)
    return flagged.groupBy(
        F.col("year").cast("int").alias("year"), F.col(rules.vendor).cast("bigint").alias("VendorID")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f)).alias(f) for f in MAIN_FLAGS],
        F.count_if(F.col("flag_any")).alias("flag_any"),
    )


def vendor_first_last_seen(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """First and last monthly file of each provider code, file count and rows.

    Two aggregation levels: per (provider, file), then per provider, so the
    distinct-file count never holds a provider's rows in one place.
    """
    per_file = trips.groupBy(F.col(rules.vendor).cast("bigint").alias("VendorID"), "source_file").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("VendorID").agg(
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
        F.count(F.lit(1)).alias("files"),
        F.sum("n").cast("bigint").alias("rows"),
    )


def negative_money_by_vendor_payment(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Rows and negative-money rows per (provider, payment type), with the share."""
    grouped = trips.groupBy(
        F.col(rules.vendor).cast("bigint").alias("VendorID"), F.col("payment_type").cast("bigint").alias("payment_type")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(negative_money(rules)).alias("negative_rows"))
    return grouped.select(
        "VendorID", "payment_type", "rows", "negative_rows", pct_half_up("negative_rows", "rows", 4).alias("negative_pct")
    )


def rolling_flagged_share_by_vendor(trips: DataFrame, rules: TripRules = TRIP_RULES, months: int = 3) -> DataFrame:
    """Trailing ``months``-month flagged share per provider, by file month.

    The window is a calendar range (absent months add nothing) over one row
    per (provider, month), so each window partition is at most the number of
    months in the feed.
    """
    monthly = add_flag_any(trips, rules).groupBy(
        F.col(rules.vendor).cast("bigint").alias("VendorID"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if("flag_any").alias("flagged"))
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("VendorID").orderBy(idx).rangeBetween(-(months - 1), 0)
    return monthly.select(
        "VendorID",
        "year",
        "month",
        "rows",
        "flagged",
        pct_half_up(F.sum("flagged").over(w), F.sum("rows").over(w), 4).alias("rolling_pct"),
    )


@dataclass
class NullPatternDiagnostic:
    """The three views of the joint-missingness diagnostic."""

    by_year_vendor: DataFrame
    vendors_by_year: DataFrame
    vendor_share: DataFrame


def null_pattern_diagnostic(trips: DataFrame, rules: TripRules = TRIP_RULES) -> NullPatternDiagnostic:
    """All three views from one scan: the (year, provider) counts are written once, and the
    provider lists and shares are derived from that small table rather than from the rows."""
    by_year_vendor = materialize(null_pattern_by_year_vendor(trips, rules), "null-pattern-by-year-vendor")
    keys = by_year_vendor.select("year", "VendorID")
    per_vendor = by_year_vendor.groupBy("VendorID").agg(F.sum("null_pattern_rows").cast("bigint").alias("n"))
    share = per_vendor.select(
        "VendorID",
        F.col("n").alias("null_pattern_rows"),
        pct_half_up("n", F.sum("n").over(Window.partitionBy()), 2).alias("pct_of_all_null_pattern"),
    )
    return NullPatternDiagnostic(
        by_year_vendor=by_year_vendor,
        vendors_by_year=vendors_by_year(keys.withColumnRenamed("VendorID", rules.vendor), rules),
        vendor_share=share,
    )
