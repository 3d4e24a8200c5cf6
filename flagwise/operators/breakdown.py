"""Whether the total charged is the sum of its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
)


def total_breakdown(trips: DataFrame) -> DataFrame:
    """Rows per file and ``gap_cents``, the total minus its parts, each rounded to whole cents.

    ``null_parts`` names the parts that all of these rows lack, which often explains the gap. A missing part counts as 0
    and NaN as missing. Rows without a fare or a total are left out.
    """
    cents = lambda c: F.when(~F.isnan(c), F.round(F.col(c) * 100)).cast("long")
    amounts = trips.select(F.col("source_file").alias("file"), cents("total_amount").alias("total"), *(cents(c).alias(c) for c in PARTS))
    known = amounts.where("total IS NOT NULL AND fare_amount IS NOT NULL")
    gap = F.col("total") - sum((F.coalesce(c, F.lit(0)) for c in PARTS[1:]), F.col(PARTS[0]))
    lacking = F.concat_ws(",", *(F.when(F.count(c) == 0, c) for c in PARTS))
    return known.groupBy("file", gap.alias("gap_cents")).agg(F.count("*").alias("rows"), lacking.alias("null_parts"))
