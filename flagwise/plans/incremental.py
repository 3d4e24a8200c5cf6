"""Incremental and resumable audits over a persistent audit store.

An audit store is a folder with four datasets:

* ``flagged/``   flagged rows, partitioned by file year, month and name, so
                 that a file's rows are replaced without touching others.
* ``per_file/``  the per-file summary, partitioned by ``file``; rewriting a
                 file's partition is an upsert by file.
* ``runs/``      the run log: one row per run, delivery and status.
* ``reports/``   the four CSV reports, rewritten once at the end of a run.

A run decides which deliveries need auditing (new, replaced, or left
unfinished by a stopped run), logs them as ``started``, audits only their
rows, upserts their summaries, logs ``succeeded``, and then rewrites the
reports from the whole per-file table. If a run stops part-way, the next run
sees ``started`` without ``succeeded`` and audits that delivery again; its
partitions are overwritten, so nothing counts twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from flagwise.functions.rules import REPORT_FLAGS, TRIP_RULES, TripRules
from flagwise.operators import reports
from flagwise.operators.landing_checks import deliveries_to_audit
from flagwise.plans.audit import AuditReports, flagged_trips, read_or_none, replace_flagged_files, reports_from_per_file
from flagwise.session import materialize
from flagwise.sources import sinks
from flagwise.sources.compaction import finish_compaction
from flagwise.sources.landing import file_month, file_year

RUN_LOG_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("delivery_id", LongType()),
        StructField("started_at", TimestampNTZType()),
        StructField("finished_at", TimestampNTZType()),
        StructField("status", StringType()),
    ]
)


@dataclass(frozen=True)
class AuditStore:
    root: str

    @property
    def flagged(self) -> str:
        return f"{self.root}/flagged"

    @property
    def per_file(self) -> str:
        return f"{self.root}/per_file"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"


def run_log(spark: SparkSession, store: AuditStore, history: DataFrame | None = None) -> DataFrame:
    """The store's run log, plus an earlier log (such as a runs table) when given."""
    logs = [df for df in (history, read_or_none(spark, store.runs)) if df is not None]
    if not logs:
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    out = logs[0].select(*RUN_LOG_SCHEMA.fieldNames())
    for df in logs[1:]:
        out = out.unionByName(df.select(*RUN_LOG_SCHEMA.fieldNames()))
    return out


def per_file_table(spark: SparkSession, store: AuditStore) -> DataFrame:
    """The store's per-file summary in report column order."""
    return spark.read.parquet(store.per_file).select("file", "year", "rows", *REPORT_FLAGS)


def store_contents(spark: SparkSession, store: AuditStore, deliveries: DataFrame) -> DataFrame:
    """What the store holds per file: the run that last audited it, its summary, and its stored flagged rows.

    The summary and the stored rows must agree; a difference means that the store was changed from outside.
    """
    succeeded = spark.read.parquet(store.runs).filter("status = 'succeeded'").join(deliveries, "delivery_id")
    last = succeeded.groupBy(F.col("file_path").alias("file")).agg(F.max("run_id").cast("int").alias("last_run"))
    summary = per_file_table(spark, store).select(
        "file", "year", file_month("file").alias("month"), F.col("rows").alias("summary_rows"), F.col("flag_any").alias("summary_flagged")
    )
    counts = ["stored_rows", "stored_flagged"]
    out = summary.join(last, "file", "left")
    flagged = read_or_none(spark, store.flagged)
    if flagged is None:
        out = out.withColumns({c: F.lit(0).cast("bigint") for c in counts})
    else:
        stored = flagged.groupBy(F.col("source_file").alias("file")).agg(
            F.count(F.lit(1)).alias("stored_rows"), F.count_if("flag_any").alias("stored_flagged")
        )
        out = out.join(stored, "file", "left").fillna(0, counts)
    return out.select("file", "year", "month", "last_run", "summary_rows", "summary_flagged", *counts)


def _log(pending: DataFrame, run_id: int, status: str, started: dt.datetime, finished: dt.datetime | None) -> DataFrame:
    return pending.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.col("delivery_id").cast("bigint").alias("delivery_id"),
        F.lit(started).cast("timestamp_ntz").alias("started_at"),
        F.lit(finished).cast("timestamp_ntz").alias("finished_at"),
        F.lit(status).alias("status"),
    )


def run_incremental_audit(
    spark: SparkSession,
    trips: DataFrame,
    deliveries: DataFrame,
    store: AuditStore,
    run_id: int,
    history: DataFrame | None = None,
    rules: TripRules = TRIP_RULES,
) -> AuditReports:
    """Audit the deliveries that need it and bring the store's outputs up to date.

    ``history`` is an earlier run log kept outside the store (for example the
    runs table of a previous system); the store's own log is always read.
    """
    started = dt.datetime.now().replace(microsecond=0)
    finish_compaction(spark, store.flagged)
    # Freeze the decision: the run log is appended to below, which would change it.
    pending = materialize(deliveries_to_audit(deliveries, run_log(spark, store, history)), "pending-deliveries")
    files = pending.select(F.col("file_path").alias("file"), file_year("file_path").alias("year"))
    _log(pending, run_id, "started", started, None).write.mode("append").parquet(store.runs)

    try:
        # A run's files are few; as literals their names prune both scans.
        names = [r["file"] for r in files.select("file").distinct().collect()]
        counted = replace_flagged_files(spark, trips, names, store.flagged, rules)
        if counted is None:
            # Nothing was ever written: the pending files have no rows.
            counted = flagged_trips(trips.filter(F.col("source_file").isin(names)), rules)
        summary = reports.per_file_summary(counted, files.select("file", "year"))
        (
            summary.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file")
            .parquet(store.per_file)
        )
    except Exception:
        _log(pending, run_id, "failed", started, dt.datetime.now().replace(microsecond=0)).write.mode("append").parquet(store.runs)
        raise
    finished = dt.datetime.now().replace(microsecond=0)
    _log(pending, run_id, "succeeded", started, finished).write.mode("append").parquet(store.runs)

    out = reports_from_per_file(per_file_table(spark, store))
    sinks.write_reports(out.as_csv_reports(), store.reports)
    return out
