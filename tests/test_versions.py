"""Changes between file versions, and the continuous audit of raw files, on small folders."""

from __future__ import annotations

import tempfile

from flagwise.operators.versions import version_changes
from flagwise.plans.folder_audit import audit_folder
from flagwise.streaming.raw_landing import read_raw_file_counts, start_raw_file_counts
from flagwise.streaming.trip_stream import StreamPaths

from landing_fixture import build_landing_folder
from support import canon, tables_dir


def test_each_copy_matches_once_and_null_matches_null(spark):
    schema = "source_file string, fare double, flag string"
    old = [("a", 5.0, None), ("a", 5.0, None), ("a", 7.0, "Y"), ("b", 1.0, "")]
    new = [("a", 5.0, None), ("a", 5.0, None), ("a", 5.0, None), ("a", 8.0, "Y")]
    files = spark.createDataFrame([("a",), ("b",), ("empty",)], "file string")
    got = version_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), files)
    assert sorted(map(tuple, got.collect())) == [("a", 3, 4, 2, 2, 1), ("b", 1, 0, 0, 0, 1), ("empty", 0, 0, 0, 0, 0)]


def test_raw_stream_equals_the_folder_audit_after_a_restart(spark):
    d = tables_dir("sf0.001")
    folder, out = build_landing_folder(d, d, tempfile.mkdtemp(prefix="raw-")), tempfile.mkdtemp(prefix="raw-out-")
    paths = StreamPaths(f"{out}/counts", f"{out}/checkpoint")
    for _ in range(2):
        start_raw_file_counts(spark, folder, paths, max_files_per_trigger=40).awaitTermination()
    want = audit_folder(spark, folder).per_file.filter("rows > 0")
    assert canon(read_raw_file_counts(spark, paths.output).collect()) == canon(want.collect())
