"""Random samples of flagged trips for manual review, the same however the data is split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwise.functions.rules import MAIN_FLAGS, TRIP_RULES, TripRules
from flagwise.operators.flags import main_flag_columns, integral_columns


def flag_review_samples(trips: DataFrame, columns: list[str], size: int = 20, rules: TripRules = TRIP_RULES) -> DataFrame:
    """For each main flag and file month, ``size`` of the records with that flag, or all if there are fewer.

    Rows equal in all ``columns`` are one record. A hash of the record is its lot, and the smallest lots win. So the sample
    depends on the month's records only, and new ones displace old ones but never bring others back. Each task passes on
    no more than its own smallest lots, so a flag that holds for most rows costs no more than a rare one.
    """
    lot = F.xxhash64(*columns, *(F.isnull(c) for c in columns))  # alone, the hash passes over nulls
    flags = main_flag_columns(rules, integral_columns(trips))
    raised = F.array_compact(F.array(*(F.when(flags[f], f.removeprefix("flag_")) for f in MAIN_FLAGS)))
    flagged = trips.select(F.explode(raised).alias("flag"), "year", "month", *columns, lot.alias("lot"))
    place = F.dense_rank().over(Window.partitionBy("flag", "year", "month").orderBy("lot"))
    return flagged.withColumn("place", place).where(F.col("place") <= size).drop("place", "lot").distinct()
