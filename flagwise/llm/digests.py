"""SHA-256 over the rows of a group, however many there are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def group_digests(ordered: DataFrame, separator: str) -> DataFrame:
    """``key`` and ``sha256`` (lowercase hex) of each group's pieces, joined by ``separator``.

    ``ordered`` has the columns ``key`` and ``piece`` (a string, not null). The rows of a group must lie in one partition,
    next to each other and in order. A hash needs them one after another, but no more than a batch at a time is in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for next_key, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if running is None or next_key != key:
                    if running is not None:
                        done.append((key, running.hexdigest()))
                    key, running = next_key, hashlib.sha256(piece.encode())
                else:
                    running.update((separator + piece).encode())
            yield as_batch(done)
        if running is not None:
            yield as_batch([(key, running.hexdigest())])

    def as_batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"key": k, "sha256": h} for k, h in done], schema)

    kind = ordered.schema["key"].dataType.simpleString()
    schema = pa.schema([("key", {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind]), ("sha256", pa.string())])
    return ordered.select("key", "piece").mapInArrow(digest, f"key {kind}, sha256 string")
