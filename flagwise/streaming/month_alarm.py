"""Alarms for monthly files that don't land in time.

The landing log is read as a stream. Its clock is the latest delivery time of any object, as the stream's watermark. Each
expected month has a time at which it is due; when the clock gets there, a timer fires, and the month raises an alarm if no
file of its has landed by then. The state is the next month to judge and the later months that have landed already.
Both live in the checkpoint, so a restart neither forgets nor repeats an alarm.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flagwise.functions.wall_clock import micros
from flagwise.sources.landing import MONTHLY_PREFIX, file_month, file_year, has_period, is_monthly_path
from flagwise.streaming.trip_stream import StreamPaths, writer

ALARMS = "year int, month int, due_at timestamp_ntz"
DAYS = 75  # after the end of a month
FIRST_MONTH = (2021, 1)


def due_millis(month: int, days: int) -> int:
    """When ``month``, counted from year 0, is due: milliseconds of wall-clock time since 1970."""
    after = dt.date((month + 1) // 12, (month + 1) % 12 + 1, 1) + dt.timedelta(days=days)
    return (after - dt.date(1970, 1, 1)).days * 86_400_000


def judge(first: int, days: int):
    """The state function: rows bring landed months, timers bring judgement."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        following, landed = state.get if state.exists else (first, [])
        landed = set(landed)
        for rows in batches:
            for month, at in rows[["month_number", "at"]].dropna().astype("int64").itertuples(index=False):
                if month >= following and at <= due_millis(month, days) * 1000:
                    landed.add(month)
        clock, missing = state.getCurrentWatermarkMs(), []
        while due_millis(following, days) <= clock:
            if following not in landed:
                missing.append(following)
            following += 1
        state.update((following, sorted(m for m in landed if m >= following)))
        # A timer fires once the clock has passed it.
        state.setTimeoutTimestamp(max(due_millis(following, days) - 1, clock + 1))
        yield pd.DataFrame({"month_number": pd.Series(missing, dtype="int32")})

    return update


def start_month_alarm(
    log: DataFrame, paths: StreamPaths, first_month: tuple[int, int] = FIRST_MONTH, days: int = DAYS, available_now: bool = True
) -> StreamingQuery:
    """Append an alarm to ``paths.output`` for each month from ``first_month`` on without a file ``days`` after its end.

    ``log`` is a stream of the landing log with ``file_path`` and ``delivered_at`` (a wall-clock time). Every row moves the
    clock, also those of ignored objects. A file without rows counts as landed. One that lands after its month was due
    doesn't take the alarm back. Rows of one batch may come in any order.
    """
    at = micros("delivered_at")
    month = F.when(is_monthly_path("file_path") & has_period("file_path"), file_year("file_path") * 12 + file_month("file_path") - 1)
    # Spark drops rows behind the clock as late. A file may be logged late, though, so its row goes on without a time.
    no_time, no_month = F.lit(None).cast("timestamp").alias("clock"), F.lit(None).cast("int").alias("month_number")
    parts = F.array(F.struct(month.alias("month_number"), no_time), F.struct(no_month, F.timestamp_micros(at).alias("clock")))
    timed = log.select(F.lit(MONTHLY_PREFIX).alias("feed"), at.alias("at"), F.explode(parts).alias("part")).select("feed", "at", "part.*")
    rows = timed.withWatermark("clock", "0 seconds")
    year, number = first_month
    missing = rows.groupBy("feed").applyInPandasWithState(
        judge(year * 12 + number - 1, days), "month_number int", "following int, landed array<int>", "append", GroupStateTimeout.EventTimeTimeout
    )
    found = missing.select(F.floor(F.col("month_number") / 12).cast("int").alias("year"), (F.col("month_number") % 12 + 1).cast("int").alias("month"))
    due = F.date_add(F.add_months(F.make_date("year", "month", F.lit(1)), 1), days).cast("timestamp_ntz")
    return writer(found.withColumn("due_at", due), paths.checkpoint, available_now).outputMode("append").format("parquet").start(paths.output)


def read_alarms(spark: SparkSession, path: str) -> DataFrame:
    """All alarms so far."""
    return spark.read.schema(ALARMS).parquet(path)
