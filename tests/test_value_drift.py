"""Drift between months against exact distances, and updates of single files."""

from __future__ import annotations

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from flagwise.plans.diagnostic_jobs import monthly_value_drift
from flagwise.plans.value_drift import VALUE_COLUMNS, update_summaries, value_drift

from support import tables_dir

EXACT = """
WITH v AS (SELECT left(right(source_file, 15), 7) AS month, "column", value FROM (
               UNPIVOT (SELECT source_file, {columns} FROM '{path}' WHERE source_file LIKE 'yellow!_tripdata!_%.parquet' ESCAPE '!')
               ON {columns} INTO NAME "column" VALUE value) WHERE NOT isnan(value)),
     n AS (SELECT month, "column", count(*) AS n FROM v GROUP BY ALL),
     p AS (SELECT *, lag(month) OVER w AS prev_month, lag(n) OVER w AS prev_n FROM n WINDOW w AS (PARTITION BY "column" ORDER BY month)),
     both_months AS (SELECT p.month, p."column", value, 1.0 / n AS share FROM p JOIN v USING (month, "column")
                UNION ALL SELECT p.month, p."column", value, -1.0 / prev_n FROM p JOIN v ON v.month = p.prev_month AND v."column" = p."column"),
     d AS (SELECT month, "column", sum(sum(share)) OVER (PARTITION BY month, "column" ORDER BY value) AS gap FROM both_months GROUP BY month, "column", value)
SELECT month, "column", any_value(prev_month), any_value(n), any_value(prev_n), max(abs(gap)) FROM p JOIN d USING (month, "column")
WHERE prev_month IS NOT NULL GROUP BY ALL"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_close_to_exact_distances(spark, name):
    d = tables_dir(name)
    want = {r[:2]: r[2:] for r in duckdb.execute(EXACT.format(path=f"{d}/trip_records.parquet", columns=", ".join(VALUE_COLUMNS))).fetchall()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in monthly_value_drift(spark, d).collect()}
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert all(abs(got[k][3] - want[k][3]) <= 0.01 for k in want)


def test_large_months_stay_within_the_bound_and_replaced_files_are_summed_anew(spark):
    name = "yellow_tripdata_2024-{:02d}.parquet".format
    value = lambda shift: F.when(F.col("id") % 3 == 0, 5.0).otherwise(F.xxhash64("id") % 100_000 / 1000 + shift)
    trips = lambda month, shift, rows: spark.range(rows).select(F.lit(name(month)).alias("source_file"), *(value(shift).alias(c) for c in VALUE_COLUMNS))
    store = tempfile.mkdtemp(prefix="summaries-") + "/s"
    update_summaries(spark, trips(1, 0, 200_000).union(trips(2, 20, 300_000)), [name(1), name(2)], store)
    moved = {r.distance for r in value_drift(spark.read.parquet(store)).collect()}
    # Two thirds of the values spread from -100 to 100, those of the second month 20 higher.
    assert all(abs(d - 2 / 3 * 0.1) < 0.01 for d in moved) and moved
    update_summaries(spark, trips(2, 0, 1000), [name(2)], store)
    again = value_drift(spark.read.parquet(store)).collect()
    assert {r.value_count for r in again} == {1000} and all(r.distance < 0.06 for r in again)
    update_summaries(spark, trips(2, 0, 0), [name(2)], store)
    assert value_drift(spark.read.parquet(store)).count() == 0
