"""Continuous audit of raw monthly files whose column names and types drift.

One stream schema cannot hold such files, so the stream carries only their names. Each micro-batch reads its own
files through the folder reader, which scans every schema by itself, and replaces the counts of exactly these
files. A batch that runs again after a stop thus writes the same counts once more, and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagwise.functions.rules import REPORT_FLAGS, TRIP_RULES, TripRules
from flagwise.operators.reports import per_file_summary
from flagwise.plans.audit import flagged_trips
from flagwise.sources.folder import ingest_files
from flagwise.sources.landing import MONTHLY_PREFIX, MONTHLY_SUFFIX, is_monthly_path
from flagwise.streaming.trip_stream import StreamPaths

LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def start_raw_file_counts(
    spark: SparkSession,
    folder: str,
    paths: StreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
    rules: TripRules = TRIP_RULES,
) -> StreamingQuery:
    """Keep row and flag counts of every raw monthly file that lands in ``folder`` up to date in ``paths.output``.

    Files must land whole (written elsewhere, then renamed) and under a new name: a stream reads a name once.
    """
    reader = spark.readStream.format("binaryFile").schema(LISTING_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.option("pathGlobFilter", f"{MONTHLY_PREFIX}*{MONTHLY_SUFFIX}").load(folder)
    names = landed.select("path", F.element_at(F.split("path", "/"), -1).alias("file")).filter(is_monthly_path("file"))

    def audit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # A batch holds at most so many names as one trigger takes.
        files = session.createDataFrame(batch.collect(), "path string, file string")
        if files.isEmpty():
            return
        counts = per_file_summary(flagged_trips(ingest_files(session, files), rules))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(paths.output)

    writer = names.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(audit)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_raw_file_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts of all files that had rows, one row per file."""
    return spark.read.parquet(path).select("file", "year", "rows", *REPORT_FLAGS)
