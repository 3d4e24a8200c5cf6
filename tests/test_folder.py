"""Reading and auditing a landing folder of drifting monthly files."""

from __future__ import annotations

import tempfile

import pytest
from flagwise.plans import audit_jobs
from flagwise.plans.folder_audit import audit_folder

from support import canon, tables_dir
from landing_fixture import build_landing_folder


@pytest.fixture(scope="module")
def landing():
    d = tables_dir("sf0.001")
    return build_landing_folder(d, d, tempfile.mkdtemp(prefix="landing-"))


def test_folder_audit_equals_table_audit(spark, landing):
    d = tables_dir("sf0.001")
    out = audit_folder(spark, landing, reports_dir=tempfile.mkdtemp(prefix="reports-"))
    assert canon(out.per_file.collect()) == canon(audit_jobs.trip_quality_audit(spark, d).collect())


def _trip_table(n: int, with_fee: bool = True):
    import datetime as dt

    import pyarrow as pa

    # Made-up trips: valid codes and a 20-minute ride.
    cols = {
        "VendorID": pa.array([1] * n, pa.int64()),
        "tpep_pickup_datetime": pa.array([dt.datetime(2024, 1, 5, 10, 0)] * n, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([dt.datetime(2024, 1, 5, 10, 20)] * n, pa.timestamp("us")),
        "passenger_count": pa.array([1.0] * n),
        "RatecodeID": pa.array([1.0] * n),
        "store_and_fwd_flag": pa.array(["N"] * n),
        "PULocationID": pa.array([100] * n, pa.int64()),
        "DOLocationID": pa.array([200] * n, pa.int64()),
        "fare_amount": pa.array([10.0] * n),
        "total_amount": pa.array([12.0] * n),
    }
    if with_fee:
        cols["airport_fee"] = pa.array([0.0] * n)
    return pa.table(cols)


def test_only_empty_files_give_zero_shares(spark, tmp_path):
    import pyarrow.parquet as pq

    pq.write_table(_trip_table(0), tmp_path / "yellow_tripdata_2024-01.parquet")
    out = audit_folder(spark, str(tmp_path))
    assert [tuple(r) for r in out.per_file.select("file", "rows", "flag_any").collect()] == [
        ("yellow_tripdata_2024-01.parquet", 0, 0)
    ]
    assert {r.pct_of_dataset for r in out.categories.collect()} == {0.0}
    assert {r.pct_of_dataset for r in out.clean_vs_flagged.collect()} == {0.0}
    assert out.per_year.collect()[0].flagged_pct is None


def test_missing_required_column_fails(spark, tmp_path):
    import pyarrow.parquet as pq

    pq.write_table(_trip_table(2).drop_columns(["VendorID"]), tmp_path / "yellow_tripdata_2024-01.parquet")
    with pytest.raises(Exception):
        audit_folder(spark, str(tmp_path)).per_file.collect()
