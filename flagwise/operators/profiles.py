"""Value profiles of raw columns: distinct values, nulls, repeats.

Profiles stack several columns into (column, value) pairs with ``inline``
over a small literal array, so one scan feeds every column. Distinct-file
counts aggregate twice (per file, then per value) instead of holding a
value's rows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.functions.checks import as_double, in_code_set, whole_in_range
from flagwise.functions.rules import TRIP_RULES, TripRules
from flagwise.operators.evidence import evidence_pairs
from flagwise.operators.flags import add_flags


def _stack(columns: list[tuple[str, Column]]) -> Column:
    """inline(array(struct(name, value), ...)): one output row per listed column."""
    return F.inline(F.array(*[F.struct(F.lit(n).alias("column"), v.alias("value")) for n, v in columns]))


def _validity(column: Column, value: Column, checks: dict[str, Column]) -> Column:
    out = None
    for name, check in checks.items():
        out = F.when(column == name, check) if out is None else out.when(column == name, check)
    return F.coalesce(out.otherwise(F.lit(False)), F.lit(False))


def code_set_profile(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Distinct raw provider and rate codes (as double) with row counts and validity."""
    stacked = trips.select(
        _stack([(rules.vendor, as_double(rules.vendor)), (rules.ratecode, as_double(rules.ratecode))])
    )
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    v = F.col("value")
    valid = _validity(
        F.col("column"),
        v,
        {
            rules.vendor: in_code_set(v, rules.valid_vendor_ids),
            rules.ratecode: in_code_set(v, rules.valid_ratecode_ids),
        },
    )
    return counts.select("column", "value", "rows", valid.alias("is_valid"))


def whole_range_profile(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Distinct raw passenger counts and zones (as double), row counts, and whether in range."""
    cols = [rules.passenger_count, rules.pu_location, rules.do_location]
    stacked = trips.select(_stack([(c, as_double(c)) for c in cols]))
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    v = F.col("value")
    in_range = _validity(
        F.col("column"),
        v,
        {
            rules.passenger_count: whole_in_range(v, *rules.passenger_range),
            rules.pu_location: whole_in_range(v, *rules.zone_range),
            rules.do_location: whole_in_range(v, *rules.zone_range),
        },
    )
    return counts.select("column", "value", "rows", in_range.alias("in_range"))


def invalid_code_values(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Each invalid raw code value per column: rows, distinct files, first and last file.

    ``trips`` needs the file ``year`` (for the flags). Only invalid values are
    stacked, so the valid bulk of the data never leaves the scan stage.
    """
    flagged = add_flags(trips, "year", rules)
    entries = [
        F.when(
            F.col(flag), F.struct(F.lit(c).alias("column"), as_double(c).alias("value"))
        )
        for c, flag in evidence_pairs(rules)
    ]
    stacked = flagged.select("source_file", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("e"))
    per_file = stacked.groupBy(F.col("e.column").alias("column"), F.col("e.value").alias("value"), "source_file").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("column", "value").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )


def store_and_fwd_values(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Distinct raw store-and-forward values (exact text): rows, files and character length."""
    per_file = trips.groupBy(F.col(rules.store_and_fwd).alias("value"), "source_file").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("value").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files")
    ).select("value", "rows", "files", F.length("value").cast("int").alias("length"))


def column_null_profile(trips: DataFrame, columns: list[str]) -> DataFrame:
    """Rows and null count of each listed column per file (NaN and empty text are not null).

    One aggregation with a ``count_if`` per column, then unpivoted to one row
    per (file, column).
    """
    counts = trips.groupBy(F.col("source_file").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    )
    stacked = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)])
    )
    return counts.select("file", "rows", stacked).select("file", "column", "rows", "nulls")


def duplicate_records_by_file(trips: DataFrame) -> DataFrame:
    """Exact repeated rows per file: rows, distinct rows, repeats and the largest copy count.

    Rows are grouped on every column (nulls equal), which spreads over the
    whole row hash; a row repeated a million times collapses in the partial
    aggregation before the shuffle.
    """
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_file = copies.groupBy(F.col("source_file").alias("file")).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("copies").cast("bigint").alias("max_copies"),
    )
    return per_file.select(
        "file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "max_copies"
    )


def file_month_mismatch(trips: DataFrame, pickup: str = TRIP_RULES.pickup) -> DataFrame:
    """Per file: rows whose pickup is before, after or missing relative to the file's month.

    Months are compared as ``year * 12 + month`` of the wall-clock pickup, which
    is the same as comparing against the first instants of the file month and
    of the next month.
    """
    pu = F.col(pickup)
    pu_idx = F.year(pu) * 12 + F.month(pu)
    file_idx = F.col("year") * 12 + F.col("month")
    return trips.groupBy(F.col("source_file").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pu_idx < file_idx).alias("earlier_rows"),
        F.count_if(pu_idx > file_idx).alias("later_rows"),
        F.count_if(pu.isNull()).alias("null_pickup_rows"),
    )
