"""Token sequences in length-delimited binary files, with an offset index for shuffled reads.

A record is framed so that a reader can find its end and notice damage:

    length of the payload      uint64
    masked CRC-32 of that      uint32
    payload: 1 byte (has an id), int64 document id, token ids as uint16 or uint32
    masked CRC-32 of payload   uint32

All numbers are little-endian. The mask (a rotation plus a constant) keeps the checksum of data that
holds checksums itself from degenerating. Files follow ascending document ids. The index is a Parquet
table with one row per record: its file, byte offset and length, so that records can be read in any
order. Only files that the index names count: one left by a task that was lost is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagwise.llm.chunk_tokenizer import chunk_tokenizer
from flagwise.sources.filesystem import open_filesystem

MASK_DELTA = 0xA282EAD8
HEAD = "<QI"
DOC = "<?q"
INDEX_SCHEMA = (
    "file string, shard int, record long, doc_id long, offset long, length long, "
    "id_bytes int, start_in_shard long, n_tokens long"
)


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one whole record; a ValueError says that it is damaged."""
    length, crc = struct.unpack_from(HEAD, record)
    payload = record[struct.calcsize(HEAD) : -4]
    if crc != masked_crc(record[:8]) or length != len(payload):
        raise ValueError("damaged record length")
    if struct.unpack("<I", record[-4:])[0] != masked_crc(payload):
        raise ValueError("damaged record payload")
    return payload


def write_token_records(
    docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id``, and write records in ascending id order; returns the index.

    A null text counts as empty, a null id comes first, and rows with one id stay separate records.
    The texts are shuffled once, for the order. Rows that share an id, or have none, are spread over tasks by
    their text. ``out_dir`` must be a folder that all executors share.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = chunk_tokenizer(tokenizer_path)
        end = np.array([end_id], tok.dtype).tobytes()
        width = tok.dtype.itemsize
        shard = TaskContext.get().partitionId()
        fs, root = open_filesystem(out_dir)
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:8]}.rec"
        file, offset, start, record = None, 0, 0, 0
        for batch in batches:
            if file is None:
                fs.create_dir(f"{root}/records", recursive=True)
                file = fs.open_output_stream(f"{root}/records/{name}")
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = tok.encode(text) + end
                framed = frame(struct.pack(DOC, doc_id is not None, doc_id or 0) + ids)
                file.write(framed)
                n = len(ids) // width
                rows.append((name, shard, record, doc_id, offset, len(framed), width, start, n))
                offset, start, record = offset + len(framed), start + n, record + 1
            if rows:
                yield _batch(rows)
        if file is not None:
            file.close()

    order = ("doc_id", F.xxhash64("text"))
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    ordered.mapInArrow(write, INDEX_SCHEMA).write.mode("errorifexists").parquet(f"{out_dir}/index")
    return spark.read.parquet(f"{out_dir}/index")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    fields = [f.strip().split(" ") for f in INDEX_SCHEMA.split(",")]
    columns = [pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=[n for n, _ in fields])


def read_token_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the records back: ``doc_id``, ``start`` (tokens of all records before it) and ``ids`` (binary uint32).

    Every checksum is verified. The index may be filtered or shuffled first with the same code path,
    because each record is read at its own offset.
    """
    index = spark.read.parquet(f"{out_dir}/index")
    # One row per file, so this window is as small as the number of write tasks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        index.groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    located = index.join(bases, "shard").select(
        "file", "offset", "length", "id_bytes", (F.col("base") + F.col("start_in_shard")).alias("start")
    )
    return located.mapInArrow(_record_reader(out_dir), "doc_id long, start long, ids binary")


def _record_reader(out_dir: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_filesystem(out_dir)
        name, file = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                rows = batch.slice(at, 1_000).to_pylist()
                doc_ids, ids = [], []
                for r in rows:
                    if r["file"] != name:
                        if file is not None:
                            file.close()
                        name = r["file"]
                        file = fs.open_input_file(f"{root}/records/{name}")
                    payload = unframe(file.read_at(r["length"], r["offset"]))
                    has_id, doc_id = struct.unpack_from(DOC, payload)
                    doc_ids.append(doc_id if has_id else None)
                    ids.append(np.frombuffer(payload, f"<u{r['id_bytes']}", offset=struct.calcsize(DOC)).astype("<u4").tobytes())
                starts = pa.array([r["start"] for r in rows], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), starts, pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"]
                )
        if file is not None:
            file.close()

    return read


def token_record_digests(records: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of records that were read back."""
    return records.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
