"""Checks of the landing log: completeness, empty deliveries and what an incremental run must do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.sources.landing import file_month, file_year, has_period, is_monthly_path


def missing_months(deliveries: DataFrame) -> DataFrame:
    """Calendar months between the first and last monthly file that have no delivered file.

    The month span is one ``sequence`` exploded from a one-row aggregate, then
    anti-joined with the months present; redeliveries and zero-row files count
    as delivered.
    """
    p = F.col("file_path")
    months = (
        deliveries.filter(is_monthly_path(p) & has_period(p))
        .select((file_year(p) * 12 + file_month(p) - 1).alias("idx"))
        .distinct()
    )
    span = months.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    every = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("idx"))
    gaps = every.join(months, "idx", "left_anti")
    return gaps.select(
        F.floor(F.col("idx") / 12).cast("int").alias("year"), (F.col("idx") % 12 + 1).cast("int").alias("month")
    )


def zero_row_files(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Monthly files of the landing log with no trip row, and their latest delivery time.

    Trip files are reduced to their distinct names (a partial aggregate) before the anti join.
    """
    files = (
        deliveries.filter(is_monthly_path("file_path"))
        .groupBy(F.col("file_path").alias("file"))
        .agg(F.max("delivered_at").alias("delivered_at"))
    )
    with_rows = trips.select(F.col("source_file").alias("file")).distinct()
    return files.join(with_rows, "file", "left_anti").select("file", "delivered_at")


def deliveries_to_audit(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Latest delivery of each monthly path that no run has audited successfully, and why.

    ``replaced``: an earlier delivery of the path succeeded; ``retry``: this
    delivery has run rows but none succeeded; ``new``: never touched.
    """
    status = runs.groupBy("delivery_id").agg(
        F.max(F.col("status") == "succeeded").alias("succeeded"), F.lit(True).alias("touched")
    )
    monthly = (
        deliveries.filter(is_monthly_path("file_path"))
        .join(status, "delivery_id", "left")
        .select(
            "file_path",
            "delivery_id",
            "delivered_at",
            F.coalesce("succeeded", F.lit(False)).alias("succeeded"),
            F.coalesce("touched", F.lit(False)).alias("touched"),
        )
    )
    per_path = monthly.groupBy("file_path").agg(
        F.max(F.struct("delivered_at", "delivery_id", "succeeded", "touched")).alias("latest"),
        F.max(F.when(F.col("succeeded"), F.col("delivered_at"))).alias("last_success_at"),
    )
    pending = per_path.filter(~F.col("latest.succeeded"))
    reason = (
        F.when(F.col("last_success_at") < F.col("latest.delivered_at"), F.lit("replaced"))
        .when(F.col("latest.touched"), F.lit("retry"))
        .otherwise(F.lit("new"))
    )
    return pending.select(
        "file_path",
        F.col("latest.delivery_id").alias("delivery_id"),
        F.col("latest.delivered_at").alias("delivered_at"),
        reason.alias("reason"),
    )
