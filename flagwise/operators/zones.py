"""Reports that look trip zones up in the zone table.

Trips are aggregated to one row per zone (or zone pair) first and only the
aggregate is joined with the lookup, so the big side never takes part in a
join; the zone table itself has one row per zone id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.functions.rounding import pct_half_up
from flagwise.functions.rules import TRIP_RULES, TripRules
from flagwise.operators.flags import add_flag_any


def _zones(zones: DataFrame) -> DataFrame:
    # The zone table holds each location_id once, so joining it cannot repeat a trip count.
    return zones.select("location_id", "borough", "zone")


def flag_rate_by_pickup_zone(trips: DataFrame, zones: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Rows, flagged rows and flagged share per pickup zone, with its borough and name."""
    per_zone = add_flag_any(trips, rules).groupBy(F.col(rules.pu_location).cast("bigint").alias("PULocationID")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("flag_any").alias("flagged")
    )
    z = _zones(zones)
    joined = per_zone.join(z, per_zone["PULocationID"] == z["location_id"], "left")
    return joined.select(
        "PULocationID", "borough", "zone", "rows", "flagged", pct_half_up("flagged", "rows", 4).alias("flagged_pct")
    )


def unknown_zone_ids(trips: DataFrame, zones: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Pickup and dropoff zone ids the lookup does not know (null included): rows and files."""
    sides = F.inline(
        F.array(
            F.struct(F.lit("pickup").alias("side"), F.col(rules.pu_location).cast("bigint").alias("value")),
            F.struct(F.lit("dropoff").alias("side"), F.col(rules.do_location).cast("bigint").alias("value")),
        )
    )
    per_file = trips.select("source_file", sides).groupBy("side", "value", "source_file").agg(
        F.count(F.lit(1)).alias("n")
    )
    known = _zones(zones).select(F.col("location_id").alias("value"))
    # A null value never equals a key, so the anti join keeps it as its own row.
    unknown = per_file.join(known, "value", "left_anti")
    return unknown.groupBy("side", "value").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files")
    )


def borough_flows(trips: DataFrame, zones: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Rows and flagged rows per (pickup borough, dropoff borough); unknown ids get null."""
    pairs = add_flag_any(trips, rules).groupBy(
        F.col(rules.pu_location).cast("bigint").alias("pu"), F.col(rules.do_location).cast("bigint").alias("do")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if("flag_any").alias("flagged"))
    z = _zones(zones)
    pu = z.select(F.col("location_id").alias("pu"), F.col("borough").alias("pu_borough"))
    do = z.select(F.col("location_id").alias("do"), F.col("borough").alias("do_borough"))
    named = pairs.join(pu, "pu", "left").join(do, "do", "left")
    return named.groupBy("pu_borough", "do_borough").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("flagged").cast("bigint").alias("flagged")
    )
