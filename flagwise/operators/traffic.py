"""How many trips are under way at every minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwise.functions.rules import TRIP_RULES, TripRules
from flagwise.functions.wall_clock import at_minute, micros

MINUTE, DAY = 60_000_000, 1440


def trips_under_way(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Stretches of minutes with the same number of trips, above 0, for each pickup zone; null is a zone too.

    A trip counts in each clock minute that it touches. Trips that don't end after their start are left out. Returns the
    zone, ``from_minute``, ``to_minute`` (its end) and ``trips``.

    Starts and ends are first summed per zone and minute. The running sum over them is taken day by day, and one row per
    zone and day carries it on, so a busy zone is spread over as many tasks as there are days.
    """
    zone = rules.pu_location
    valid = trips.where(F.col(rules.pickup) < F.col(rules.dropoff))
    first, after = F.floor(micros(rules.pickup) / MINUTE), F.ceil(micros(rules.dropoff) / MINUTE)
    ends = F.explode(F.array(F.struct(first.alias("minute"), F.lit(1).alias("change")), F.struct(after.alias("minute"), F.lit(-1).alias("change"))))
    changes = valid.select(zone, ends.alias("e")).groupBy(zone, "e.minute").agg(F.sum("e.change").alias("change")).where("change <> 0")
    changes = changes.withColumn("day", F.floor(F.col("minute") / DAY))

    days = changes.groupBy(F.col(zone).alias("day_zone"), F.col("day").alias("of_day")).agg(F.sum("change").alias("total"), F.min("minute").alias("first"))
    in_order = Window.partitionBy("day_zone").orderBy("of_day")
    days = days.select("day_zone", "of_day", (F.sum("total").over(in_order) - F.col("total")).alias("open"), F.lead("first").over(in_order).alias("next_day"))
    within = Window.partitionBy(zone, "day").orderBy("minute")
    counted = changes.withColumns({"so_far": F.sum("change").over(within), "next": F.lead("minute").over(within)})
    counted = counted.join(days, F.col(zone).eqNullSafe(F.col("day_zone")) & (F.col("day") == F.col("of_day")))
    counted = counted.withColumns({"trips": F.col("open") + F.col("so_far"), "until": F.coalesce("next", "next_day")}).where("trips > 0")
    return counted.select(zone, at_minute("minute").alias("from_minute"), at_minute("until").alias("to_minute"), "trips")
