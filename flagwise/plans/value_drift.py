"""How far the distribution of each amount moved from month to month, from small summaries kept per file.

A file's summary holds, for each amount column, the number of values and a quantile sketch of at most about 100 KB. Sketches
merge, so months are compared without their rows, and a new or replaced file costs one read of that file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagwise.sources.landing import with_file_period

VALUE_COLUMNS = (
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
)
# Ranks from a sketch of this size are off by less than 0.0015 (99 times in 100), so a distance by less than 0.003.
SKETCH_SIZE = 4000
STEPS = 1000  # values that stand for a distribution; a distance of two is off by at most 0.001 through them


def update_summaries(spark: SparkSession, trips: DataFrame, files: list[str], store: str) -> None:
    """Bring the summaries of ``files`` in the folder ``store`` up to date; no other row of ``trips`` is read.

    Call it with the monthly files that were added or replaced. A file that has no rows any more gets an empty summary.
    """
    number = lambda c: F.when(~F.isnan(c), F.col(c).cast("double"))
    sketches = [F.struct(F.lit(c).alias("column"), F.count(number(c)).alias("values"), F.kll_sketch_agg_double(number(c), SKETCH_SIZE).alias("sketch")) for c in VALUE_COLUMNS]
    summaries = trips.filter(F.col("source_file").isin(files)).groupBy("source_file").agg(F.array(*sketches).alias("summaries"))
    every = spark.createDataFrame([(f,) for f in files], "source_file string")
    summaries = every.join(summaries, "source_file", "left").select("source_file", F.explode_outer("summaries").alias("s")).select("source_file", "s.*")
    # A partition per file, so that an update replaces whole summaries. One task writes each.
    summaries.repartition("source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(store)


def value_drift(summaries: DataFrame) -> DataFrame:
    """The distance of each column's distribution from that of the closest earlier month with values.

    It is the largest difference, over all numbers, between the two months' shares of values up to that number. Nulls and
    NaN don't count. Columns: ``month``, ``column``, ``prev_month``, ``value_count``, ``prev_value_count``, ``distance``.
    """
    months = with_file_period(summaries.where("values > 0")).groupBy("column", F.format_string("%04d-%02d", "year", "month").alias("month")).agg(
        F.sum("values").alias("value_count"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    # Each month as STEPS values that stand for equal shares of its own.
    ranks = F.lit([(i + 0.5) / STEPS for i in range(STEPS)])
    months = months.withColumn("typical", F.kll_sketch_get_quantile_double("sketch", ranks)).drop("sketch")
    before = Window.partitionBy("column").orderBy("month")
    pairs = months.withColumns({f"prev_{c}": F.lag(c).over(before) for c in ("month", "value_count", "typical")}).where("prev_month IS NOT NULL")
    weighted = lambda values, weight: F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(weight).alias("weight")))
    pair = ("month", "column", "prev_month", "value_count", "prev_value_count")
    values = pairs.select(*pair, F.explode(F.concat(weighted("typical", 1), weighted("prev_typical", -1))).alias("v"))
    steps = values.groupBy(*pair, "v.value").agg(F.sum("v.weight").alias("weight"))
    gap = F.sum("weight").over(Window.partitionBy("month", "column").orderBy("value"))
    return steps.withColumn("gap", F.abs(gap)).groupBy(*pair).agg((F.max("gap") / STEPS).alias("distance"))
