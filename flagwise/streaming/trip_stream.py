"""Continuous trip audits with Structured Streaming.

New Parquet files in a landing folder are read as a file stream. The rules
are stateless column expressions, so the flagged-row sink is a plain
streaming projection into Spark's Parquet file sink, whose commit log makes
every row land exactly once across restarts. Per-file and per-provider
counts are streaming aggregations: their state lives in the checkpoint, and
each micro-batch writes the small result table whole (complete output mode
through ``foreachBatch``) to a folder named for the batch. A replayed batch
thus rewrites its own result, and ``read_counts`` always finds a complete one.

Every query needs its own checkpoint folder on shared storage; restarting
with the same folder resumes from the last committed batch.

A file stream reads every file with one schema, so it watches harmonised
files (such as the stacked trip table). Raw monthly files whose column
types drift cannot share one schema: Spark's Parquet reader widens int32 to
int64 but refuses int64 where double is asked. Those go through
``sources.folder.ingest_monthly_folder``, which scans each schema group on
its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagwise.functions.rules import REPORT_FLAGS, TRIP_RULES, TripRules
from flagwise.operators.flags import add_flag_any, null_pattern
from flagwise.operators.reports import flag_counts
from flagwise.plans.audit import flagged_trips
from flagwise.sources.filesystem import hadoop_path
from flagwise.sources.landing import monthly_rows, with_file_period
from flagwise.sources.sinks import PARTITION_COLUMNS


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.getFileStatus(p).isDirectory()


def trip_stream(
    spark: SparkSession, source: str, schema=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over the trip Parquet files at ``source``: a landing folder or one file.

    A file stream watches a folder, so a single file is watched through its
    folder with a name filter. Streams need a fixed schema; by default it is
    read from the footers already there.
    """
    schema = schema or spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, source):
        stream = reader.parquet(source)
    else:
        folder, _, name = source.rstrip("/").rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(folder or ".")
    if "source_file" in stream.columns:
        return stream
    # Raw monthly files don't say where a row came from.
    return stream.withColumn("source_file", F.col("_metadata.file_name"))


def _publish_table(path: str):
    """Write each batch's whole result to a folder of its own, so that readers always find a complete one.

    The newest two results of this run stay; what earlier runs left is not touched.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch-{batch_id:012d}"
        batch.write.mode("overwrite").parquet(folder)
        made.append(folder)
        while len(made) > 2:
            old, fs = hadoop_path(batch.sparkSession, made.pop(0))
            fs.delete(old, True)

    return write


def writer(df: DataFrame, checkpoint: str, available_now: bool):
    """The writer of a query that keeps its progress in ``checkpoint``."""
    w = df.writeStream.option("checkpointLocation", checkpoint)
    # availableNow drains what has landed (in several batches when capped) and stops;
    # otherwise the query keeps polling the folder.
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


@dataclass(frozen=True)
class StreamPaths:
    """Output table and checkpoint folder of one streaming query."""

    output: str
    checkpoint: str


def start_file_counts(
    stream: DataFrame, paths: StreamPaths, available_now: bool = True, rules: TripRules = TRIP_RULES
) -> StreamingQuery:
    """Keep per-file row and flag counts of monthly rows up to date in ``paths.output``."""
    flagged = flagged_trips(stream, rules)
    counts = flagged.groupBy(F.col("source_file").alias("file"), F.col("year").cast("int").alias("year")).agg(
        *flag_counts()
    )
    w = writer(counts.select("file", "year", "rows", *REPORT_FLAGS), paths.checkpoint, available_now)
    return w.outputMode("complete").foreachBatch(_publish_table(paths.output)).start()


def start_flagged_sink(
    stream: DataFrame, paths: StreamPaths, available_now: bool = True, rules: TripRules = TRIP_RULES
) -> StreamingQuery:
    """Append monthly rows with file year, month and ``flag_any`` to a Parquet table, exactly once."""
    rows = add_flag_any(with_file_period(monthly_rows(stream)), rules)
    w = writer(rows, paths.checkpoint, available_now)
    return w.outputMode("append").format("parquet").partitionBy(*PARTITION_COLUMNS).start(paths.output)


def start_null_pattern_counts(
    stream: DataFrame, paths: StreamPaths, available_now: bool = True, rules: TripRules = TRIP_RULES
) -> StreamingQuery:
    """Keep joint-missingness counts per (file year, provider) up to date in ``paths.output``."""
    rows = with_file_period(monthly_rows(stream))
    counts = rows.groupBy(
        F.col("year").cast("int").alias("year"), F.col(rules.vendor).cast("bigint").alias("VendorID")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(null_pattern(rules)).alias("null_pattern_rows"))
    w = writer(counts, paths.checkpoint, available_now)
    return w.outputMode("complete").foreachBatch(_publish_table(paths.output)).start()


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result of a query that keeps counts. Fails if no batch has ended yet."""
    pattern, fs = hadoop_path(spark, f"{path}/batch-*/_SUCCESS")
    # By time first: a stream that starts anew numbers its batches from 0 again.
    complete = [(f.getModificationTime(), f.getPath().getParent().toString()) for f in fs.globStatus(pattern) or []]
    if not complete:
        raise FileNotFoundError(f"no complete result in {path}")
    return spark.read.parquet(max(complete)[1])


def read_flagged(spark: SparkSession, path: str) -> DataFrame:
    """The rows that a flagged-row sink has committed."""
    return spark.read.parquet(path)
