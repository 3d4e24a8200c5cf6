"""Exact deduplication with an extendible-hash index on shared files.

Entries (one per distinct text and task) go to a shared folder under a 64-bit key. A directory maps key
prefixes to buckets: it doubles while a bucket holds more bytes than one task should, and only overfull
buckets are split. Each bucket covers a range of keys and has one owner task, which chains the entries of
equal keys and compares their bytes. Copies are combined before anything is shuffled, so a text that
fills a third of the table reaches its owner as a handful of entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwise.session import materialize

ENTRY_SCHEMA = "key long, text_sha256 string, text binary, first_id long, copies long, ids array<long>"
OWNED_SCHEMA = "text_sha256 string, keep_id long, group_size long"
WHITE = b" \t\n\x0b\x0c\r"


def normalised(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space as one space."""
    words = b" ".join(text.split())
    if not words:
        return b" " if text else b""
    return b" " * (text[0] in WHITE) + words + b" " * (text[-1] in WHITE)


def _first(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def combine_copies(batches: Iterator[pa.RecordBatch], hold_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """One entry per distinct text, over as many rows as fit into ``hold_bytes``."""
    held: dict[bytes, list] = {}
    size = 0
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for doc_id, text in zip(batch.column(0).to_pylist(), texts, strict=True):
            text = normalised(text.as_py() or b"")
            if text in held:
                held[text].append(doc_id)
                size += 8
            else:
                held[text] = [doc_id]
                size += len(text) + 100
            if size > hold_bytes:
                yield _entries(held)
                held, size = {}, 0
    if held:
        yield _entries(held)


def _entries(held: dict[bytes, list]) -> pa.RecordBatch:
    digests = [hashlib.sha256(t) for t in held]
    first = [min((i for i in ids if i is not None), default=None) for ids in held.values()]
    columns = [
        pa.array([int.from_bytes(d.digest()[:8], "big", signed=True) for d in digests], pa.int64()),
        pa.array([d.hexdigest() for d in digests]),
        pa.array(list(held), pa.binary()),
        pa.array(first, pa.int64()),
        pa.array([len(ids) for ids in held.values()], pa.int64()),
        pa.array(list(held.values()), pa.list_(pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["key", "text_sha256", "text", "first_id", "copies", "ids"])


def grow_directory(cells: dict[int, int], cell_bits: int, bucket_bytes: int) -> list[int]:
    """First cell of every bucket, in ascending order.

    ``cells`` has the bytes under each key prefix of ``cell_bits`` bits. All keys start in one bucket; as long as
    a bucket is overfull, the directory takes one more bit of the key and that bucket splits in two.
    """
    done, overfull = [], [(0, 1 << cell_bits)]
    for _ in range(cell_bits + 1):
        split = []
        for start, width in overfull:
            if width == 1 or sum(map(cells.get, range(start, start + width), [0] * width)) <= bucket_bytes:
                done.append(start)
            else:
                split += [(start, width // 2), (start + width // 2, width // 2)]
        overfull = split
    return sorted(done)


def own_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the entries of each key, compare bytes, and name the row that stays for each distinct text."""
    chains: dict[int, list[list]] = {}
    for batch in batches:
        for key, sha, text, first, copies in zip(*(c.to_pylist() for c in batch.columns[:5]), strict=True):
            chain = chains.setdefault(key, [])
            for entry in chain:
                if entry[0] == text:
                    entry[2] = _first(entry[2], first)
                    entry[3] += copies
                    break
            else:
                chain.append([text, sha, first, copies])
    owned = [e for chain in chains.values() for e in chain]
    columns = [pa.array([e[1] for e in owned], pa.string()), *(pa.array([e[k] for e in owned], pa.int64()) for k in (2, 3))]
    yield pa.RecordBatch.from_arrays(columns, names=["text_sha256", "keep_id", "group_size"])


class ExtendibleIndex:
    """The entries on shared files and the directory over them."""

    def __init__(self, spark: SparkSession, docs: DataFrame, bucket_bytes: int, id_col: str, text_col: str):
        rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
        self.entries = materialize(rows.mapInArrow(combine_copies, ENTRY_SCHEMA), "exact-index")
        sizes = self.entries.select("key", (F.length("text") + 100).alias("bytes"))
        total = sizes.agg(F.sum("bytes")).first()[0] or 0
        # Cells are a sixteenth of a bucket on average, so their number follows the number of buckets.
        self.cell_bits = max(4, (16 * total // bucket_bytes).bit_length())
        cells = sizes.groupBy(self._cell().alias("cell")).agg(F.sum("bytes").alias("bytes")).collect()
        self.directory = grow_directory({r["cell"]: r["bytes"] for r in cells}, self.cell_bits, bucket_bytes)

    def _cell(self):
        return F.shiftrightunsigned("key", 64 - self.cell_bits)

    def owned(self) -> DataFrame:
        """One row per distinct text: its digest, the smallest id that has it, and its number of rows."""
        ends = [*self.directory[1:], 1 << self.cell_bits]
        cells = [(c, b) for b, (start, end) in enumerate(zip(self.directory, ends, strict=True)) for c in range(start, end)]
        directory = self.entries.sparkSession.createDataFrame(cells, "cell long, bucket int")
        if len(cells) <= 1_000_000:  # some 12 MB; a larger directory is joined as Spark sees fit
            directory = F.broadcast(directory)
        entries = self.entries.select("key", "text_sha256", "text", "first_id", "copies", self._cell().alias("cell"))
        return (
            entries.join(directory, "cell")
            .drop("cell")
            .repartitionById(len(self.directory), "bucket")
            .mapInArrow(own_bucket, OWNED_SCHEMA)
        )


def exact_duplicates(
    docs: DataFrame, bucket_bytes: int = 48 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find texts that are identical up to runs of ASCII white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the equal texts), ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as empty. Rows without an id give way to rows that have
    one; rows that repeat an id and a text are alike in every column.
    """
    index = ExtendibleIndex(docs.sparkSession, docs, bucket_bytes, id_col, text_col)
    rows = index.entries.select("text_sha256", F.explode("ids").alias("doc_id"))
    return rows.join(index.owned(), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
