"""Alarms for missing months, across restarts. The landing log is made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from flagwise.streaming.month_alarm import read_alarms, start_month_alarm
from flagwise.streaming.trip_stream import StreamPaths

SCHEMA = "file_path string, delivered_at timestamp_ntz"


def day(text):
    return dt.datetime.fromisoformat(text)


def alarms(spark, *parts, days=10):
    """Each part of the log lands before a run of its own."""
    root, seen = tempfile.mkdtemp(prefix="alarm-"), []
    paths = StreamPaths(f"{root}/alarms", f"{root}/checkpoint")
    for part in parts:
        spark.createDataFrame([(p, day(t)) for p, t in part], SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")
        log = spark.readStream.schema(SCHEMA).parquet(f"{root}/log")
        start_month_alarm(log, paths, first_month=(2023, 11), days=days).awaitTermination()
        seen.append(sorted((r.year, r.month, r.due_at) for r in read_alarms(spark, paths.output).collect()))
    return seen


def monthly(month, at):
    return f"yellow_tripdata_{month}.parquet", at


def test_each_missing_month_raises_one_alarm(spark):
    november, january = (2023, 11, day("2023-12-11")), (2024, 1, day("2024-02-11"))
    first = [
        monthly("2023-12", "2024-01-10 23:59:59"), ("archive/" + monthly("2023-11", "")[0], "2023-12-01"), monthly("2023-11", "2023-12-11 00:00:01"),
        ("_SUCCESS", "2024-02-10 23:59:59"),
    ]
    # The clock reaches the due time of January exactly, through an ignored file; the late file changes nothing.
    second = [("green_tripdata_2024-01.parquet", "2024-02-11"), monthly("2024-01", "2024-02-11 00:00:00.000001")]
    third = [monthly("2024-02", "2024-03-11"), monthly("2024-03", "2024-04-11")]
    assert alarms(spark, first, second, third) == [[november], [november, january], [november, january]]
    assert alarms(spark, (first + second + third)[::-1]) == [[november, january]]


def test_months_without_any_delivery(spark):
    found = alarms(spark, [monthly("2023-11", "2023-12-01")], [monthly("2024-03", "2024-04-01")])
    assert [[r[:2] for r in seen] for seen in found] == [[], [(2023, 12), (2024, 1), (2024, 2)]]
