"""Removal of passages that an earlier document already has, by sorted suffixes of many documents at once.

A passage counts as repeated from 50 bytes on. Sorting whole documents column by column would take as many
rounds as the longest text has bytes, so the sorted collections hold only places that can matter:

1. Every 50-byte string has an anchor: the 20 bytes inside it whose hash comes first. Equal strings have equal
   anchors, at equal distance. Anchor keys that occur once need no further look.
2. The surroundings of the other anchors are aligned on them and sorted together, from the last column to the
   first. Each round inserts one symbol per document context: the symbols before the suffixes sorted so far,
   read in their order (the Burrows-Wheeler transform), give the next order by a stable sort. Neighbours in
   that order that share a prefix of 50 bytes are repeats, and the smallest document id among them keeps its copy.

The texts lie in volumes on shared files and are read in sequence three times. Between those passes only keys,
flags, contexts and verdicts travel, in packed columns, always in the order in which a volume lists its anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.llm.shingles import BASE, byte_tables, mixed, powers, text_slices
from flagwise.session import fresh_dir, materialize
from flagwise.sources.filesystem import open_filesystem

SPAN, ANCHOR = 50, 20
WINDOWS = SPAN - ANCHOR + 1  # places of an anchor inside a span, and so spans around an anchor
WIDTH = SPAN + WINDOWS - 1  # bytes of context around an anchor
PACKED = "part int, volume int, kind int, data binary"
PATH, FLAGS, REMOVED = 0, 1, 2


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor: its hash, its place, and the first and last 50-byte string that it stands for."""
    empty = np.zeros(0, np.int64)
    if len(data) < SPAN:
        return empty.astype(np.uint64), empty, empty, empty
    size = 1 << len(data).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values()[data] * powers(BASE, size)[: len(data)], out=sums[1:])
    hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(pow(BASE, -1, 1 << 64), size)[: len(data) - ANCHOR + 1])
    # The low half holds the place, so a minimum says where it is, and the leftmost wins a tie.
    first = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width * 2 <= WINDOWS:
        first = np.minimum(first[:-width], first[width:])
        width *= 2
    first = np.minimum(first[: len(first) - (WINDOWS - width)], first[WINDOWS - width :])
    inside = np.zeros(len(data) + 1, np.int8)
    whole = np.diff(offsets) >= SPAN
    np.add.at(inside, offsets[:-1][whole], 1)
    np.add.at(inside, offsets[1:][whole] - SPAN + 1, -1)
    spans = np.flatnonzero(np.cumsum(inside[: len(first)], dtype=np.int8))
    if not len(spans):
        return empty.astype(np.uint64), empty, empty, empty
    place = (first[spans] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return hashes[place[new]], place[new], spans[new], spans[np.append(new[1:], len(spans)) - 1]


def byte_values() -> np.ndarray:
    """A random number for each byte; unlike those for words, it tells upper from lower case."""
    return mixed(byte_tables()[0] + np.arange(256, dtype=np.uint64))


def read_volume(path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, bytes and text borders of a volume, in runs that are the same on each pass."""
    fs, name = open_filesystem(path)
    with fs.open_input_file(name) as f:
        for batch in pq.ParquetFile(f).iter_batches(batch_size=4096, columns=["id", "text"]):
            for row, data, offsets in text_slices(batch, 1):
                yield batch.column(0).slice(row, len(offsets) - 1), data, offsets


def by_part(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts anchors by the task that compares them, and where each task's share begins."""
    part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    return np.argsort(part, kind="stable"), np.searchsorted(np.sort(part), np.arange(parts + 1))


def packed(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int32(), pa.int32(), pa.binary())
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
    return pa.RecordBatch.from_arrays(columns, names=["part", "volume", "kind", "data"])


def received(batches: Iterator[pa.RecordBatch]) -> list[tuple[int, int, int, bytes]]:
    rows = [tuple(r.values()) for batch in batches for r in batch.to_pylist()]
    return sorted(rows, key=lambda r: (r[2], r[0], r[1]))


def send_keys(parts: int):
    """First pass over a volume: the keys of its anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, volume, _, path in received(batches):
            found = [anchors(data, offsets)[0] for _, data, offsets in read_volume(path.decode())]
            hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
            order, begin = by_part(hashes, parts)
            # Within one part, half of the hash is enough to pass over nearly all anchors that occur once.
            keys = hashes[order].astype(np.uint32)
            rows = [(p, volume, FLAGS, keys[a:b].tobytes()) for p, (a, b) in enumerate(zip(begin, begin[1:], strict=False)) if a < b]
            if rows:
                yield packed(rows)

    return run


def flag_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which of the keys occur more than once, as one bit each, in the order received."""
    rows = received(batches)
    if rows:
        keys = np.concatenate([np.frombuffer(r[3], np.uint32) for r in rows])
        ordered = np.sort(keys)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        flags = np.isin(keys, repeated, kind="sort")
        ends = np.cumsum([len(r[3]) // 4 for r in rows])
        yield packed(
            [(p, v, FLAGS, np.packbits(f).tobytes()) for (p, v, *_), f in zip(rows, np.split(flags, ends[:-1]), strict=True)]
        )


class Volume:
    """One volume on its second or third pass: its anchors with flags, and one entry per distinct context."""

    def __init__(self, rows: list[tuple[int, int, int, bytes]], parts: int):
        self.number, self.runs = rows[0][1], list(read_volume(rows[0][3].decode()))
        found = [anchors(data, offsets) for _, data, offsets in self.runs]
        self.run_of = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        hashes, self.place, self.first, self.last = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
        order, begin = by_part(hashes.astype(np.uint64), parts)
        flags = np.zeros(len(hashes), bool)
        for part, _, kind, data in rows:
            if kind == FLAGS:
                a, b = begin[part : part + 2]
                flags[order[a:b]] = np.unpackbits(np.frombuffer(data, np.uint8), count=b - a)
        self.ids = np.full(len(hashes), -1)
        has_id = np.zeros(len(hashes), bool)
        context = np.zeros(len(hashes), np.uint64)
        for k, (ids, data, offsets) in enumerate(self.runs):
            mine = self.run_of == k
            text = np.searchsorted(offsets, self.place[mine], "right") - 1
            self.ids[mine] = ids.fill_null(0).to_numpy()[text]
            has_id[mine] = ids.is_valid().to_numpy(zero_copy_only=False)[text]
            context[mine] = self._context_hash(data, mine)
        # Texts without an id have no place in the order of documents, so they neither lose nor claim a passage.
        self.flagged = np.flatnonzero(flags & has_id)
        ordered = self.flagged[np.lexsort((self.ids[self.flagged], context[self.flagged]))]
        new = np.append(True, context[ordered][1:] != context[ordered][:-1])[: len(ordered)]
        #: The flagged anchors that speak for a context (its smallest id), by part; and all others with theirs.
        self.speakers = ordered[new]
        self.others, self.speaker_of_other = ordered[~new], ordered[new][np.cumsum(new) - 1][~new]
        speaker_order, self.begin = by_part(hashes[self.speakers].astype(np.uint64), parts)
        self.speakers = self.speakers[speaker_order]

    def _context_hash(self, data: np.ndarray, mine: np.ndarray) -> np.ndarray:
        size = 1 << max(1, len(data)).bit_length()
        sums = np.append(np.uint64(0), np.cumsum(byte_values()[data] * powers(BASE, size)[: len(data)], dtype=np.uint64))
        first, end = self.first[mine], self.last[mine] + SPAN
        before = (self.place[mine] - first + WINDOWS * (end - first)).astype(np.uint64)
        return mixed((sums[end] - sums[first]) * powers(pow(BASE, -1, 1 << 64), size)[first] + before)

    def contexts(self) -> np.ndarray:
        """The bytes around each speaking anchor, aligned on it; zero outside the strings it stands for."""
        out = np.zeros((len(self.speakers), WIDTH), np.uint8)
        column = np.arange(WIDTH)
        for k, (_, data, _) in enumerate(self.runs):
            rows = np.flatnonzero(self.run_of[self.speakers] == k)
            s = self.speakers[rows]
            at = self.place[s, None] - (WINDOWS - 1) + column
            inside = (at >= self.first[s, None]) & (at < self.last[s, None] + SPAN)
            out[rows] = np.where(inside, data[np.clip(at, 0, max(0, len(data) - 1))], 0)
        return out


def send_contexts(parts: int):
    """Second pass over a volume: ids and contexts of the anchors that occur elsewhere too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := received(batches):
            v = Volume(rows, parts)
            s, text = v.speakers, v.contexts()
            low, high = ((c[s] - v.place[s] + WINDOWS - 1).astype(np.uint8) for c in (v.first, v.last))
            pack = zstandard.ZstdCompressor(level=1).compress
            for p, (a, b) in enumerate(zip(v.begin, v.begin[1:], strict=False)):
                if a < b:
                    columns = (v.ids[s[a:b]].tobytes(), low[a:b].tobytes(), high[a:b].tobytes(), text[a:b].tobytes())
                    yield packed([(p, v.number, REMOVED, pack(b"".join(columns)))])

    return run


def repeated_spans(ids: np.ndarray, low: np.ndarray, high: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each context, a bit for every 50-byte string in it that a smaller id has too.

    ``text`` has one context per row; strings begin in columns ``low`` to ``high``.
    """
    removed = np.zeros(len(ids), np.uint32)
    order = np.arange(len(ids))
    columns = np.ascontiguousarray(text.T)
    for column in range(WIDTH - 1, -1, -1):
        # Insert one symbol per context in front of the sorted suffixes.
        transform = columns[column][order]
        order = order[np.argsort(transform, kind="stable")]
        if column >= WINDOWS:
            continue
        here = order[(low[order] <= column) & (column <= high[order])]
        if len(here) < 2:
            continue
        spans = np.ascontiguousarray(text[here, column : column + SPAN]).view(f"V{SPAN}").ravel()
        new = np.append(True, spans[1:] != spans[:-1])
        smallest = np.minimum.reduceat(ids[here], np.flatnonzero(new))[np.cumsum(new) - 1]
        removed[here] |= (ids[here] > smallest).astype(np.uint32) << np.uint32(column)
    return removed


def compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if rows := received(batches):
        plain = [zstandard.ZstdDecompressor().decompress(r[3]) for r in rows]
        counts = [len(p) // (10 + WIDTH) for p in plain]
        cut = lambda a, b, t: np.concatenate([np.frombuffer(p[a * n : b * n], t) for p, n in zip(plain, counts, strict=True)])
        text = cut(10, 10 + WIDTH, np.uint8).reshape(-1, WIDTH)
        removed = repeated_spans(cut(0, 8, np.int64), cut(8, 9, np.uint8), cut(9, 10, np.uint8), text)
        split = np.split(removed, np.cumsum(counts)[:-1])
        yield packed([(p, v, REMOVED, r.tobytes()) for (p, v, *_), r in zip(rows, split, strict=True)])


def cut_passages(parts: int, whole_characters: bool):
    """Third pass over a volume: its texts without the repeated passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := received(batches):
            v = Volume(rows, parts)
            removed = np.zeros(len(v.place), np.uint32)
            for part, _, kind, data in rows:
                if kind == REMOVED:
                    removed[v.speakers[v.begin[part] : v.begin[part + 1]]] = np.frombuffer(data, np.uint32)
            # A context that a smaller id of this volume has as well is repeated from end to end.
            removed[v.others] = removed[v.speaker_of_other]
            removed[v.others[v.ids[v.others] > v.ids[v.speaker_of_other]]] = np.uint32(0xFFFFFFFF)
            for k, (ids, data, offsets) in enumerate(v.runs):
                yield _without(whole_characters, ids, data, offsets, *(c[v.run_of == k] for c in (v.place, v.first, v.last, removed)))

    return run


def _without(whole_characters: bool, ids: pa.Array, data: np.ndarray, offsets: np.ndarray, place, first, last, removed) -> pa.RecordBatch:
    steps = np.zeros(len(data) + 1, np.int32)
    for column in range(WINDOWS):
        start = place - (WINDOWS - 1) + column
        start = start[(first <= start) & (start <= last) & (removed >> np.uint32(column) & np.uint32(1) == 1)]
        steps[start] += 1
        steps[start + SPAN] -= 1
    gone = np.cumsum(steps[:-1]) > 0
    if whole_characters and gone.any():
        lead = (data & 0xC0) != 0x80
        lead[offsets[:-1][np.diff(offsets) > 0]] = True
        leads = np.flatnonzero(lead)
        gone = np.repeat(np.logical_or.reduceat(gone, leads), np.diff(np.append(leads, len(data))))
    begins = gone & ~np.append(False, gone[:-1])[: len(gone)]
    begins[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
    per_text = lambda mask: np.diff(np.append(0, np.cumsum(mask))[offsets])
    n_removed, lengths = per_text(gone), np.diff(offsets)
    ends = np.append(0, np.cumsum(lengths - n_removed)).astype(np.int32)
    kept = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone].tobytes())])
    columns = [ids, pa.array(lengths), pa.array(n_removed), pa.array(per_text(begins)), kept]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False
) -> DataFrame:
    """Remove each byte inside a 50-byte string that also starts in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans`` (runs
    removed) and ``kept`` (binary: the bytes that stay). Strings are judged on the input, not on what is left.
    Null counts as empty, texts without an id stay whole, and rows that repeat an id don't affect each other.
    With ``whole_characters``, a character that loses a byte goes completely, so that what stays is text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = fresh_dir(spark, "volumes")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts.write.option("compression", "zstd").parquet(store)
    paths = sorted(spark.read.schema("id long, text string").parquet(store).inputFiles())
    listed = [(0, v, PATH, bytearray(p.encode())) for v, p in enumerate(paths)]
    volumes = spark.createDataFrame(listed, PACKED)
    to_volumes = lambda rows: rows.repartitionById(max(1, len(paths)), "volume")
    to_parts = lambda rows: rows.repartitionById(parts, "part")

    keys = to_volumes(volumes).mapInArrow(send_keys(parts), PACKED)
    flags = volumes.union(materialize(to_parts(keys).mapInArrow(flag_repeats, PACKED), "flags"))
    contexts = to_volumes(flags).mapInArrow(send_contexts(parts), PACKED)
    verdicts = materialize(to_parts(contexts).mapInArrow(compare_contexts, PACKED), "verdicts")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return to_volumes(flags.union(verdicts)).mapInArrow(cut_passages(parts, whole_characters), schema)
