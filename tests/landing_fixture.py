"""Builds a landing folder of monthly Parquet files in three drifting layouts from the trip table.

Layouts follow how the feed drifted: 2021-2022 files hold 64-bit codes, double
counts and ``airport_fee``; later files hold 32-bit codes, integer counts and
``Airport_fee``; 2025 on adds ``cbd_congestion_fee``. The 2024-06 file has
nanosecond timestamps and the 2022-10 file lacks ``congestion_surcharge``.
Files of another prefix, a subfolder copy and a partial upload sit beside them.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

NEW_CODES = {"VendorID": pa.int32(), "PULocationID": pa.int32(), "DOLocationID": pa.int32(),
             "passenger_count": pa.int64(), "RatecodeID": pa.int64()}


def _layout(t: pa.Table, year: int, month: int) -> pa.Table:
    t = t.drop_columns(["source_file"])
    if (year, month) == (2022, 10):
        t = t.drop_columns(["congestion_surcharge"])
    if year < 2025:
        t = t.drop_columns(["cbd_congestion_fee"])
    if year >= 2023:
        for name, typ in NEW_CODES.items():
            i = t.schema.get_field_index(name)
            t = t.set_column(i, name, pc.cast(t[name], typ))
        t = t.rename_columns(["Airport_fee" if c == "airport_fee" else c for c in t.column_names])
    if (year, month) == (2024, 6):
        for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            i = t.schema.get_field_index(name)
            t = t.set_column(i, name, pc.cast(t[name], pa.timestamp("ns")))
    return t


def build_landing_folder(tables_dir: str, deliveries_dir: str, out: str) -> str:
    trips = pq.read_table(os.path.join(tables_dir, "trip_records.parquet"))
    deliveries = pq.read_table(os.path.join(deliveries_dir, "file_deliveries.parquet")).to_pylist()
    names = sorted({r["file_path"] for r in deliveries})
    os.makedirs(os.path.join(out, "archive"), exist_ok=True)
    for name in names:
        rows = trips.filter(pc.equal(trips["source_file"], name))
        if name.startswith("yellow_tripdata_") and name.endswith(".parquet") and "/" not in name:
            year, month = int(name[-15:-11]), int(name[-10:-8])
            pq.write_table(_layout(rows, year, month), os.path.join(out, name))
        elif "/" in name or name.startswith("green_"):
            pq.write_table(rows.drop_columns(["source_file"]), os.path.join(out, name))
    # A partial upload beside the monthly files.
    with open(os.path.join(out, "yellow_tripdata_2024-03.parquet.tmp"), "wb") as fh:
        fh.write(b"partial")
    return out
