"""Which charge each refund takes back.

Of all pairs that fit, the one with the shortest gap is taken first, then the next among what is left. A pair can only be
next in line if nothing of its kind lies between its two sides, so the result is that of matching brackets: charges open,
refunds close, and a refund takes the latest charge still open. Once a refund finds that charge to be too old, all others
below it are older, so brackets may be matched regardless of age and pairs dropped that lie too far apart.

Brackets match where their depths are equal, and depths are running sums. These are computed per day and carried from day
to day by one row for each day, so that an amount with a third of all charges is shared by as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwise.functions.wall_clock import micros
from flagwise.session import materialize

KEY = ("VendorID", "size")


def match_refunds(charges: DataFrame, hours: int = 72) -> DataFrame:
    """One row per refund of ``charges`` (``charge_id``, ``VendorID``, ``charged_at``, ``total_amount``), matched or not.

    A refund (amount below 0) can take back a charge of the same provider over exactly its amount, made at the same time
    or up to ``hours`` earlier. Each is used once. The shortest gap goes first; on a tie the smaller refund id, then the
    smaller charge id. Nulls and NaN match nothing. Returns ``refund_id``, ``VendorID``, ``refunded_at``, ``amount``,
    ``charge_id`` and ``gap_seconds``, both null without a match.
    """
    amount = F.col("total_amount")
    # Ties: of charges at one time the smallest id has to open last, of refunds it closes first.
    refund = amount < 0
    events = charges.where((amount < 0) | ((amount > 0) & ~F.isnan(amount))).select(
        "charge_id", "VendorID", F.col("charged_at").cast("timestamp_ntz").alias("charged_at"), "total_amount", F.abs(amount).alias("size"),
        refund.alias("refund"), F.when(refund, F.col("charge_id")).otherwise(-F.col("charge_id")).alias("tie"),
        F.when(refund, -1).otherwise(1).alias("step"), F.to_date("charged_at").alias("day"),
    )
    known = F.col("VendorID").isNotNull() & F.col("charged_at").isNotNull()
    order = ("charged_at", "refund", "tie")

    # Depth as if each day began without open charges: the running sum, and the lowest point it had reached before.
    day = Window.partitionBy(*KEY, "day").orderBy(*order)
    before = F.sum("step").over(day) - F.col("step")
    today = events.where(known).withColumn("before", before)
    lowest = F.least(F.lit(0), F.min("before").over(day))
    today = today.withColumn("lowest", lowest)
    end = F.col("before") + F.col("step")
    days = today.groupBy(*KEY, "day").agg(F.sum("step").alias("change"), F.least(F.lit(0), F.min(end)).alias("dip"))
    # Refunds without an open charge don't lower the depth, so it counts from the lowest point so far.
    earlier = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("sum", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    floor = F.least(F.lit(0), F.min(F.col("sum") + F.col("dip")).over(earlier))
    days = days.select(*KEY, "day", (F.col("sum") - floor).alias("open"))
    depth = F.col("before") + F.greatest("open", -F.col("lowest")) + F.when(F.col("refund"), 0).otherwise(1)
    nested = materialize(today.join(days, [*KEY, "day"]).withColumn("depth", depth).where("depth > 0"), "refund-depths")

    # At one depth, opening and closing take turns. Spans of the allowed length see what lies in the span before.
    length = hours * 3600 * 1_000_000
    span = F.floor(micros("charged_at") / length)
    seen = nested.withColumn("own", span).withColumn("span", F.explode(F.array("own", F.col("own") + 1)))
    last = Window.partitionBy(*KEY, "depth", "span").orderBy(*order)
    opened = seen.withColumns({"gap": micros("charged_at") - F.lag(micros("charged_at")).over(last), "opened_by": F.lag("charge_id").over(last)})
    matches = opened.where(F.col("refund") & (F.col("own") == F.col("span")) & (F.col("gap") <= length))
    matches = matches.select(F.col("charge_id").alias("refund_id"), F.col("opened_by").alias("charge_id"), F.floor(F.col("gap") / 1_000_000).alias("gap_seconds"))
    refunds = charges.where(amount < 0).select(
        F.col("charge_id").alias("refund_id"), "VendorID", F.col("charged_at").cast("timestamp_ntz").alias("refunded_at"), amount.alias("amount")
    )
    return refunds.join(matches, "refund_id", "left")
