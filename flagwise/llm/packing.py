"""Best-fit packing of tokenized documents into training sequences, by linear grouping.

Only the number of pieces of each length decides how well they can be packed, and there are at most
``max_tokens`` lengths. So Spark counts the lengths, the driver plans over those counts, and Spark
places every piece by its rank among the pieces of its length. The plan's size does not depend on
the number of documents.

The plan: sort the large pieces and cut them into groups of equal cardinality, each rounded up to its
largest member. That leaves few sizes, for which combinations that fill a sequence best are chosen and
repeated as often as the groups allow. Real pieces then take the places of the rounded ones, and small
pieces go by best fit into the room that is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagwise.llm.chunk_tokenizer import chunk_tokenizer
from flagwise.session import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, lane int, lane_rank long"


def cut_lengths(n: int, max_tokens: int) -> list[int]:
    """Lengths of a document's pieces: all full, but for the first, which takes the remainder."""
    first = n % max_tokens
    return [first] * bool(first) + [max_tokens] * (n // max_tokens)


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece, with its checksum and its rank among this task's pieces of the same length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = chunk_tokenizer(tokenizer_path)
        end = np.array([end_id], tok.dtype).tobytes()
        lane, ranks = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.frombuffer(tok.encode(text) + end, tok.dtype).astype("<u4")
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids), max_tokens)):
                    crc = zlib.crc32(ids[start : start + length])
                    rows.append((doc_id, piece, start, length, crc, lane, ranks[length]))
                    ranks[length] += 1
                    start += length
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in PIECE_SCHEMA.split(", ")])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECE_SCHEMA)


def best_fill(sizes: list[int], counts: list[int], room: int) -> Counter:
    """How many of each size (by position) fill ``room`` best. Bit v of ``sums`` says that v can be reached."""
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for g, (size, count) in enumerate(zip(sizes, counts, strict=True)):
        for _ in range(min(count, room // size)):
            more = (sums | sums << size) & mask
            if more == sums:
                break
            steps.append((g, sums))
            sums = more
    total, chosen = sums.bit_length() - 1, Counter()
    for g, before in reversed(steps):
        if not before >> total & 1:
            chosen[g] += 1
            total -= sizes[g]
    return chosen


def linear_groups(counts: dict[int, int], n_groups: int) -> tuple[list[int], list[deque]]:
    """Groups of equal cardinality in descending length: their rounded-up sizes, and (length, count) runs of members."""
    per_group = max(1, -(-sum(counts.values()) // n_groups))
    sizes, members, room = [], [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                if not sizes or sizes[-1] != length:
                    sizes.append(length)
                    members.append(deque())
                room = per_group
            n = min(left, room)
            members[-1].append((length, n))
            left, room = left - n, room - n
    return sizes, members


class PackingPlan:
    """Where the pieces of each length go: runs of equal sequences, and the places in them."""

    def __init__(self, counts: dict[int, int], max_tokens: int, n_groups: int = 2048, small_share: float = 0.125):
        self.capacity, self.sequences = max_tokens, 0
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first rank, first sequence, pieces in each, offset
        self._rank: Counter = Counter()
        self._open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, how many)
        self._rooms: list[int] = []
        counts = {int(k): int(n) for k, n in counts.items() if n}
        small = int(max_tokens * small_share)
        self._pack_large({k: n for k, n in counts.items() if k > small}, n_groups)
        for length in sorted((k for k in counts if k <= small), reverse=True):
            self._best_fit(length, counts[length])

    def _put(self, length: int, first: int, sequences: int, each: int, offset: int, n: int) -> None:
        self.places.append((length, self._rank[length], first, each, offset))
        self._rank[length] += n

    def _leave(self, room: int, first: int, sequences: int) -> None:
        if room and sequences:
            if not self._open[room]:
                insort(self._rooms, room)
            self._open[room].append((first, sequences))

    def _pack_large(self, counts: dict[int, int], n_groups: int) -> None:
        sizes, members = linear_groups(counts, n_groups)
        left = [sum(n for _, n in m) for m in members]
        for g, size in enumerate(sizes):
            while left[g]:
                left[g] -= 1
                chosen = best_fill(sizes[g:], left[g:], self.capacity - size)
                left[g] += 1
                chosen[0] += 1
                times = min(left[g + k] // n for k, n in chosen.items())
                slots = []
                for k, n in chosen.items():
                    left[g + k] -= n * times
                    slots += [members[g + k]] * n
                self._substitute(slots, times)

    def _substitute(self, slots: list[deque], times: int) -> None:
        """Fill ``times`` sequences with real members; a new run of sequences starts where a length changes."""
        taken = []
        for queue in slots:
            need, runs = times, deque()
            while need:
                length, n = queue.popleft()
                if n > need:
                    queue.appendleft((length, n - need))
                    n = need
                runs.append((length, n))
                need -= n
            taken.append(runs)
        while times:
            n = min(runs[0][1] for runs in taken)
            offset = 0
            for runs in taken:
                length, have = runs.popleft()
                if have > n:
                    runs.appendleft((length, have - n))
                self._put(length, self.sequences, n, 1, offset, n)
                offset += length
            self._leave(self.capacity - offset, self.sequences, n)
            self.sequences, times = self.sequences + n, times - n

    def _best_fit(self, length: int, n: int) -> None:
        while n:
            at = bisect_left(self._rooms, length)
            if at == len(self._rooms):
                new = -(-n // (self.capacity // length))
                self._leave(self.capacity, self.sequences, new)
                self.sequences += new
                continue
            room = self._rooms[at]
            first, sequences = self._open[room].pop()
            if not self._open[room]:
                self._rooms.pop(at)
            each = min(room // length, n)
            used = min(sequences, n // each)
            self._put(length, first, used, each, self.capacity - room, used * each)
            self._leave(room - each * length, first, used)
            self._leave(room, first + used, sequences - used)
            n -= used * each


def pack_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into few sequences of at most ``max_tokens`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``. Only documents above ``max_tokens`` are cut. A null or empty text is its end token
    alone. Rows with a null or repeated id are packed like any other; an empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, max_tokens, end_id, id_col, text_col), "pieces")
    by_lane = pieces.groupBy("length", "lane").count()
    counts = {r["length"]: r["n"] for r in by_lane.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_lane.select("length", "lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(bases, ["length", "lane"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("lane_rank")).alias("rank")
    )
    return ranked.mapInArrow(
        _placer(PackingPlan(counts, max_tokens).places),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def _placer(places: list[tuple[int, int, int, int, int]]):
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 5)
    # Both parts of the key fit: lengths stay below 2^23, ranks below 2^40.
    keys = (table[:, 0] << 40) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
            row = table[np.searchsorted(keys, (length << 40) + rank, side="right") - 1]
            nth = rank - row[:, 1]
            columns = [*batch.columns[:5], pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return place
