"""Helpers shared by the tests: table folders and DuckDB comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("trip_records", "file_deliveries", "file_columns", "audit_runs", "taxi_zones")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(d: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(d, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    return v


def canon(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Same column names and the same multiset of rows."""
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert spark_df.columns == duck_cols
    got = canon(tuple(r) for r in spark_df.collect())
    want = canon(duck_rows)
    assert len(got) == len(want)
    assert got == want
