"""What changed between two versions of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_changes(old: DataFrame, new: DataFrame, files: DataFrame) -> DataFrame:
    """Rows kept, added and removed per file of ``files`` (``file``), between ``old`` and ``new`` (same columns).

    Rows match as whole records, null with null, and each copy matches once. Whole records are the shuffle key, so a
    large file spreads over all tasks, and copies are counted before they are shuffled. Files without rows get zeros.
    """
    side = lambda df, is_old: df.withColumns({"_old": F.lit(int(is_old)), "_new": F.lit(int(not is_old))})
    records = side(old, True).unionByName(side(new, False)).groupBy(*old.columns)
    counted = records.agg(F.sum("_old").alias("o"), F.sum("_new").alias("n"))
    zero = files.select(F.col("file"), F.lit(0).cast("bigint").alias("o"), F.lit(0).cast("bigint").alias("n"))
    rows = counted.select(F.col("source_file").alias("file"), "o", "n").union(zero)
    return rows.groupBy("file").agg(
        F.sum("o").alias("old_rows"),
        F.sum("n").alias("new_rows"),
        F.sum(F.least("o", "n")).alias("kept_rows"),
        F.sum(F.greatest(F.col("n") - F.col("o"), F.lit(0))).alias("added_rows"),
        F.sum(F.greatest(F.col("o") - F.col("n"), F.lit(0))).alias("removed_rows"),
    )
