"""Word shingles of whole texts as 64-bit hashes, computed over the bytes of an Arrow batch at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit number for each byte (one for both cases of A-Z), and which bytes are ASCII white space."""
    value = mixed(np.arange(1, 257, dtype=np.uint64))
    value[65:91] = value[97:123]
    white = np.zeros(256, bool)
    white[[32, *range(9, 14)]] = True
    return value, white


def text_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``most_bytes`` of text: the first row, the bytes, and where each text begins and ends.

    A text is never cut: one longer than ``most_bytes`` makes a run of its own. Null counts as empty.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each lower-cased word, and where the words of each text begin."""
    value, is_white = byte_tables()
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    size = 1 << n.bit_length()
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(value[data] * powers(BASE, size)[:n], out=sums[1:])
    white = is_white[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.append(True, white) | cut
    starts = np.flatnonzero(before[:n] & ~white)
    ends = np.flatnonzero((np.append(white, True) | cut)[1:] & ~white) + 1
    inverse = powers(pow(BASE, -1, 1 << 64), size)
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles (repeats included), and where those of each text begin.

    A text of one to four words has one shingle, its whole sequence; a text without words has none.
    """
    words, first = word_hashes(data, offsets)
    factor = powers(BASE, 8)[1:]
    n_words = np.diff(first)
    counts = np.where(n_words >= WORDS, n_words - WORDS + 1, np.minimum(n_words, 1))
    begin = np.append(0, np.cumsum(counts))
    at = np.repeat(first[:-1] - begin[:-1], counts) + np.arange(begin[-1])
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    length = np.repeat(np.minimum(n_words, WORDS), counts)
    total = length.astype(np.uint64)
    for k in range(WORDS):
        total = total + np.where(k < length, padded[at + k] * factor[k], np.uint64(0))
    return mixed(total), begin
