"""Byte-level BPE token ids of whole texts, with a memory of the chunks between spaces.

A byte-level tokenizer splits at single spaces before it merges, and the space belongs to the word
after it. The ids of a text are therefore the ids of its space-separated chunks, one after another,
and each distinct chunk is encoded once per worker. Chunks next to other white space would merge
with it, so a text that has any is encoded whole.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of this family of byte-level tokenizers.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ChunkTokenizer(dict):
    """Maps a chunk (text between two spaces) to the ids of a space and the chunk, as packed integers."""

    def __init__(self, path: str, max_chunks: int = 400_000):
        """``max_chunks`` bounds the memory: beyond it, the worker forgets all chunks and starts anew."""
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = byte_symbols()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(symbols.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.dtype = np.dtype("<u2" if max(ranks.values()) < 65_535 and len(ranks) + len(special) < 65_536 else "<u4")
        self._bpe = tiktoken.Encoding("chunks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._special = special
        self._whole = Tokenizer.from_file(path)
        self._max = max_chunks

    def _pack(self, text: str) -> bytes:
        if any(s in text for s in self._special):
            ids = self._whole.encode(text, add_special_tokens=False).ids
        else:
            ids = self._bpe.encode_ordinary(text)
        return np.array(ids, self.dtype).tobytes()

    def __missing__(self, chunk: str) -> bytes | None:
        alone = chunk and not chunk[0].isspace() and not chunk[-1].isspace()
        if len(self) >= self._max:
            self.clear()
        # None makes the join below fail, which sends the text down the whole-text path.
        ids = self[chunk] = self._pack(" " + chunk) if alone else None
        return ids

    def encode(self, text: str | None) -> bytes:
        """All token ids of ``text`` as packed little-endian integers of ``dtype``; null counts as empty."""
        if not text:
            return b""
        first, _, rest = text.partition(" ")
        if not rest or first[-1:].isspace() or not first:
            return self._pack(text)
        try:
            return self._pack(first) + b"".join(map(self.__getitem__, rest.split(" ")))
        except TypeError:
            return self._pack(text)


@lru_cache(maxsize=2)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """The tokenizer of this Python worker; it keeps its chunks from task to task."""
    return ChunkTokenizer(path)
