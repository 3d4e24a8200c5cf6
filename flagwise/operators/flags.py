"""Row-level quality rules.

``add_flags`` appends the thirteen boolean flag columns in report order and
filters nothing: the output has exactly the input rows. Every flag is a
native column expression (no Python on the rows), so the whole rule set runs
inside one whole-stage-codegen span of the scan.

Null handling follows the audit's conventions: a null code is invalid, a null
amount or timestamp never makes a row anomalous, and no flag is ever null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flagwise.functions.checks import any_of, in_code_set, whole_in_range
from flagwise.functions.rules import MAIN_FLAGS, REPORT_FLAGS, TRIP_RULES, TripRules


def fallback_date(year: Column | str, rules: TripRules = TRIP_RULES) -> Column:
    """Clock-fallback date of a file year, or null for a year not in the calendar."""
    entries = []
    for y, d in sorted(rules.dst_fallback_dates.items()):
        entries += [F.lit(int(y)), F.lit(d)]
    calendar = F.create_map(*entries)
    y = F.col(year) if isinstance(year, str) else year
    return F.try_element_at(calendar, y.cast("int"))


def negative_money(rules: TripRules = TRIP_RULES) -> Column:
    """Fare or total below zero; one negative value is enough even if the other is null."""
    return F.coalesce((F.col(rules.fare) < 0) | (F.col(rules.total) < 0), F.lit(False))


def null_pattern(rules: TripRules = TRIP_RULES) -> Column:
    """Passenger count, rate code and store-and-forward flag all null in the raw row."""
    return (
        F.col(rules.ratecode).isNull()
        & F.col(rules.passenger_count).isNull()
        & F.col(rules.store_and_fwd).isNull()
    )


def integral_columns(df: DataFrame) -> frozenset[str]:
    """Columns of integer type; their checks need no cast and no whole-number test."""
    return frozenset(f.name for f in df.schema.fields if isinstance(f.dataType, IntegralType))


def invalid_vendor(rules: TripRules = TRIP_RULES, ints: frozenset[str] = frozenset()) -> Column:
    return ~in_code_set(rules.vendor, rules.valid_vendor_ids, rules.vendor in ints)


def invalid_passenger_count(rules: TripRules = TRIP_RULES, ints: frozenset[str] = frozenset()) -> Column:
    c = rules.passenger_count
    return ~whole_in_range(c, *rules.passenger_range, integral=c in ints)


def invalid_ratecode(rules: TripRules = TRIP_RULES, ints: frozenset[str] = frozenset()) -> Column:
    return ~in_code_set(rules.ratecode, rules.valid_ratecode_ids, rules.ratecode in ints)


def invalid_pu_location(rules: TripRules = TRIP_RULES, ints: frozenset[str] = frozenset()) -> Column:
    c = rules.pu_location
    return ~whole_in_range(c, *rules.zone_range, integral=c in ints)


def invalid_do_location(rules: TripRules = TRIP_RULES, ints: frozenset[str] = frozenset()) -> Column:
    c = rules.do_location
    return ~whole_in_range(c, *rules.zone_range, integral=c in ints)


def equal_time(rules: TripRules = TRIP_RULES) -> Column:
    """Pickup equals dropoff at full microsecond precision; two nulls are not equal."""
    return F.coalesce(F.col(rules.pickup) == F.col(rules.dropoff), F.lit(False))


def reverse_time(rules: TripRules = TRIP_RULES) -> Column:
    """Pickup later than dropoff, even by one microsecond."""
    return F.coalesce(F.col(rules.pickup) > F.col(rules.dropoff), F.lit(False))


def dst_fallback(year: Column | str = "year", rules: TripRules = TRIP_RULES) -> Column:
    """Reversed trip with both ends in hour 1 of the file year's clock-fallback date.

    Timestamps are wall-clock values without a zone, so ``to_date`` and ``hour``
    never shift them.
    """
    pu, do = F.col(rules.pickup), F.col(rules.dropoff)
    day = fallback_date(year, rules)
    hit = (
        (pu > do)
        & (F.hour(pu) == 1)
        & (F.hour(do) == 1)
        & (F.to_date(pu) == day)
        & (F.to_date(do) == day)
    )
    return F.coalesce(hit, F.lit(False))


def main_flag_columns(rules: TripRules = TRIP_RULES, ints: frozenset[str] = frozenset()) -> dict[str, Column]:
    """The eight main rules, with the location rule as the OR of both zone checks.

    ``ints`` names the columns of integer type (see ``integral_columns``).
    """
    return {
        "flag_negative_money": negative_money(rules),
        "flag_null_pattern": null_pattern(rules),
        "flag_invalid_vendor_id": invalid_vendor(rules, ints),
        "flag_invalid_passenger_count": invalid_passenger_count(rules, ints),
        "flag_invalid_ratecode_id": invalid_ratecode(rules, ints),
        "flag_invalid_location_id": invalid_pu_location(rules, ints) | invalid_do_location(rules, ints),
        "flag_equal_time": equal_time(rules),
        "flag_reverse_time": reverse_time(rules),
    }


def flag_any_column(rules: TripRules = TRIP_RULES, ints: frozenset[str] = frozenset()) -> Column:
    """True when any of the eight main rules holds; sub-flags add nothing."""
    return any_of(main_flag_columns(rules, ints).values())


def add_flags(df: DataFrame, year_col: str = "year", rules: TripRules = TRIP_RULES) -> DataFrame:
    """Append the thirteen flags, in report order, to every row.

    ``year_col`` is the file year (from the file name), which picks the
    clock-fallback date.
    """
    ints = integral_columns(df)
    out = df.withColumns(
        {
            "flag_negative_money": negative_money(rules),
            "flag_null_pattern": null_pattern(rules),
            "flag_invalid_vendor_id": invalid_vendor(rules, ints),
            "flag_invalid_passenger_count": invalid_passenger_count(rules, ints),
            "flag_invalid_ratecode_id": invalid_ratecode(rules, ints),
            "flag_equal_time": equal_time(rules),
            "flag_reverse_time": reverse_time(rules),
            "flag_invalid_pu_location_id": invalid_pu_location(rules, ints),
            "flag_invalid_do_location_id": invalid_do_location(rules, ints),
            "flag_dst_fallback": dst_fallback(year_col, rules),
        }
    )
    out = out.withColumns(
        {
            "flag_invalid_location_id": F.col("flag_invalid_pu_location_id")
            | F.col("flag_invalid_do_location_id"),
            # Both operands are never null, so an unknown year leaves every reversed trip here.
            "flag_reverse_time_non_dst": F.col("flag_reverse_time") & ~F.col("flag_dst_fallback"),
        }
    )
    out = out.withColumn("flag_any", any_of(MAIN_FLAGS))
    keep = [c for c in df.columns if c not in REPORT_FLAGS]
    return out.select(*keep, *REPORT_FLAGS)


def add_flag_any(df: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Append only ``flag_any``; cheaper when sub-flags are not reported."""
    return df.withColumn("flag_any", flag_any_column(rules, integral_columns(df)))


def add_main_flags(df: DataFrame, rules: TripRules = TRIP_RULES, with_any: bool = True) -> DataFrame:
    """Append the eight main flags (and ``flag_any``) without the year-dependent sub-flags."""
    out = df.withColumns(main_flag_columns(rules, integral_columns(df)))
    if with_any:
        out = out.withColumn("flag_any", any_of(MAIN_FLAGS))
    return out
