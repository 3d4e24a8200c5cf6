"""Flag trends over time and how flags combine.

All are single aggregations over the rows; the year-over-year view adds a
window over one row per (year, flag).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwise.functions.rules import MAIN_FLAGS, TRIP_RULES, TripRules
from flagwise.operators.flags import add_main_flags


def _short(flag: str) -> str:
    return flag.removeprefix("flag_")


def pickup_month_trend(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Rows, flagged rows and joint-missingness rows by calendar month of the pickup."""
    flagged = add_main_flags(trips, rules)
    pu = F.col(rules.pickup)
    return flagged.groupBy(
        F.year(pu).cast("int").alias("pickup_year"), F.month(pu).cast("int").alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("flag_any").alias("flagged"),
        F.count_if("flag_null_pattern").alias("null_pattern"),
    )


def time_anomalies_by_pickup_hour(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Rows, equal-time and reverse-time rows by wall-clock pickup hour."""
    pu, do = F.col(rules.pickup), F.col(rules.dropoff)
    return trips.groupBy(F.hour(pu).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pu == do).alias("equal_time"),
        F.count_if(pu > do).alias("reverse_time"),
    )


def flag_cooccurrence(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Rows where both flags of each ordered pair of main flags hold (64 rows).

    Rows are first counted per combination of the eight flags, at most 256
    groups after the map-side partial aggregation; the 64 pair counts are then
    sums over those few combination rows.
    """
    flagged = add_main_flags(trips, rules, with_any=False)
    combos = flagged.groupBy(*MAIN_FLAGS).agg(F.count(F.lit(1)).alias("n"))
    pairs = [(a, b) for a in MAIN_FLAGS for b in MAIN_FLAGS]
    entries = F.array(
        *[
            F.struct(
                F.lit(_short(a)).alias("flag_a"),
                F.lit(_short(b)).alias("flag_b"),
                F.when(F.col(a) & F.col(b), F.col("n")).otherwise(F.lit(0)).alias("n"),
            )
            for a, b in pairs
        ]
    )
    stacked = combos.select(F.inline(entries))
    return stacked.groupBy("flag_a", "flag_b").agg(F.sum("n").cast("bigint").alias("rows"))


def flag_combinations(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Row count of each combination of main flags that occurs on a flagged row."""
    flagged = add_main_flags(trips, rules)
    return flagged.filter("flag_any").groupBy(*MAIN_FLAGS).agg(F.count(F.lit(1)).alias("rows"))


def year_over_year(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Per file year and flag (eight main flags and ``flag_any``): count, previous year's, change."""
    flags = MAIN_FLAGS + ("flag_any",)
    flagged = add_main_flags(trips, rules)
    per_year = flagged.groupBy(F.col("year").cast("int").alias("year")).agg(
        *[F.count_if(F.col(f)).alias(f) for f in flags]
    )
    stacked = per_year.select(
        "year", F.inline(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("rows")) for f in flags]))
    )
    prev = F.lag("rows").over(Window.partitionBy("flag").orderBy("year"))
    return stacked.select("year", "flag", "rows", prev.alias("prev_rows")).withColumn(
        "change", F.col("rows") - F.col("prev_rows")
    )
