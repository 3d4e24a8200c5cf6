"""Streaming jobs over a tables folder: each takes ``(spark, tables_dir)``.

Each reads the trip table as a file stream into fresh output and checkpoint
folders under the session's work root, drains everything available, and
returns the final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagwise.functions.rules import REPORT_FLAGS
from flagwise.plans.audit_jobs import TRIP_COLUMNS
from flagwise.session import fresh_dir
from flagwise.sources.tables import TRIP_RECORDS, table_path
from flagwise.streaming.trip_stream import (
    StreamPaths,
    read_counts,
    read_flagged,
    start_file_counts,
    start_flagged_sink,
    start_null_pattern_counts,
    trip_stream,
)


def _paths(spark: SparkSession, label: str) -> StreamPaths:
    root = fresh_dir(spark, label)
    return StreamPaths(output=f"{root}/output", checkpoint=f"{root}/checkpoint")


def streaming_trip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file row and flag counts kept by a streaming aggregation, plus the flagged-row sink."""
    source = table_path(tables_dir, TRIP_RECORDS)
    counts, flagged = _paths(spark, "stream-audit"), _paths(spark, "stream-audit-rows")
    queries = [
        start_file_counts(trip_stream(spark, source), counts),
        start_flagged_sink(trip_stream(spark, source), flagged),
    ]
    for q in queries:
        q.awaitTermination()
    return read_counts(spark, counts.output).select("file", "year", "rows", *REPORT_FLAGS)


def streaming_flagged_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows with year, month and ``flag_any``, appended exactly once to a Parquet sink."""
    paths = _paths(spark, "stream-rows")
    start_flagged_sink(trip_stream(spark, table_path(tables_dir, TRIP_RECORDS)), paths).awaitTermination()
    return read_flagged(spark, paths.output).select(*TRIP_COLUMNS, "year", "month", "flag_any")


def streaming_null_pattern_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint-missingness counts per file year and provider kept by a streaming aggregation."""
    paths = _paths(spark, "stream-null-pattern")
    start_null_pattern_counts(trip_stream(spark, table_path(tables_dir, TRIP_RECORDS)), paths).awaitTermination()
    return read_counts(spark, paths.output)
