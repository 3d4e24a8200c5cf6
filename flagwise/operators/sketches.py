"""Approximate distributions with mergeable sketches.

Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna summaries) and
distinct counts use HyperLogLog++. Both build per-task sketches that merge
after the shuffle, so memory per group is fixed whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.functions.rules import TRIP_RULES, TripRules
from flagwise.operators.flags import negative_money

# Rank error of the quantile sketch is 1 / accuracy of the group's values.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (2^15 registers per group);
# a 2% error is more than three and a half deviations away.
DISTINCT_RSD = 0.0075


def fare_quantiles(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """1st, 50th and 99th percentile of the fare per (file year, provider).

    Null and NaN fares are left out; ``rows`` is the exact number of fares used, and groups without any have no
    row. ``negative_rows`` counts the group's rows with a negative fare or total, whether or not the fare is usable.
    """
    fare = F.col(rules.fare)
    usable = F.when(~F.isnan(fare), fare)
    q = F.percentile_approx(usable, [0.01, 0.5, 0.99], QUANTILE_ACCURACY)
    grouped = trips.groupBy(
        F.col("year").cast("int").alias("year"), F.col(rules.vendor).cast("bigint").alias("VendorID")
    ).agg(
        F.count(usable).alias("rows"),
        q.alias("q"),
        F.count_if(negative_money(rules)).alias("negative_rows"),
    )
    return grouped.filter("rows > 0").select(
        "year",
        "VendorID",
        "rows",
        F.col("q")[0].alias("p01"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p99"),
        "negative_rows",
    )


def distinct_routes(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Exact rows and approximate distinct (pickup, dropoff) zone pairs per file."""
    pu, do = F.col(rules.pu_location), F.col(rules.do_location)
    route = F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu.alias("pu"), do.alias("do")))
    return trips.groupBy(F.col("source_file").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(route, DISTINCT_RSD).alias("routes")
    )
