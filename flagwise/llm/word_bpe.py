"""Exact BPE encoding by backtracking over longest matches, and decoding by an offset table.

Merging pair by pair is not needed to find what BPE makes of a word. A sequence of vocabulary tokens is
the BPE encoding exactly when every two neighbours are compatible: no merge would have joined characters
across their border. So one Aho-Corasick pass lists the tokens that match at each place, the encoder takes
the longest compatible one, and steps back when it finds none. Each place is left behind at most once,
because a prefix has only one encoding, so the time grows in proportion to the word.

This is for tokenizers that lower-case, drop white space and mark the ends of words.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.llm.chunk_tokenizer import byte_symbols

NEVER = 1 << 60
END = "\x00"  # ends a word inside the matcher; byte-level vocabularies never hold this character


class Memory(dict):
    """What ``learn`` makes of texts, learnt anew when there are ``most`` of them; long ones are not remembered."""

    def __init__(self, learn: Callable, most: int):
        super().__init__()
        self._learn, self._most = learn, most

    def __missing__(self, text: str):
        if len(self) >= self._most:
            self.clear()
        value = self._learn(text)
        if len(text) < 100:
            self[text] = value
        return value


class WordBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str, max_chunks: int = 300_000, max_words: int = 700_000):
        """The limits bound how many chunks, and words and pairs, are remembered; beyond them they are learnt anew."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        self._split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._symbol = {b: s for s, b in byte_symbols().items()}
        self._merge_rank, self._parts = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self._merge_rank[pair] = rank
            self._parts.setdefault(whole, (*pair, rank))
        self._forms, self._matcher = {}, ahocorasick.Automaton()
        for token, i in vocab.items():
            if i in self._parts or len(token.removesuffix(suffix)) == 1:
                form = token.removesuffix(suffix) + END if token.endswith(suffix) else token
                self._forms[form] = i
                self._matcher.add_word(form, i)
        self._matcher.make_automaton()
        self._length = {i: len(form) for form, i in self._forms.items()}
        self._longest_form = max(self._length.values())
        #: For each token the longest other one that it begins with.
        self._shorter = {i: self._longest_within(form[:-1]) for form, i in self._forms.items()}
        # Decoding: all token texts in one string, and where each begins.
        texts = [""] * (max([*vocab.values(), *self._special.values()]) + 1)
        for token, i in (vocab | self._special).items():
            texts[i] = token
        self._texts, self._starts = "".join(texts), [0, *accumulate(map(len, texts))]
        self._max_pairs, self._pairs = max_words, {}
        self._words = Memory(lambda word: array("i", self.encode_word(word)).tobytes(), max_words)
        #: Packed ids and decoded text of what stands between two spaces; no token spans a space.
        self.chunks = Memory(self._chunk, max_chunks)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one edge of ``token`` while it grew, each with the merge that took it in."""
        edge, taken = [], NEVER
        while True:
            edge.append((token, taken))
            if token not in self._parts:
                return edge
            *halves, taken = self._parts[token]
            token = halves[side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves a border between these two tokens when their texts stand side by side."""
        pair = left << 32 | right
        known = self._pairs.get(pair)
        if known is None:
            if len(self._pairs) >= self._max_pairs:
                self._pairs.clear()
            known = self._pairs[pair] = self._border_holds(self._edge(left, 1), self._edge(right, 0))
        return known

    def _border_holds(self, a: list[tuple[int, int]], b: list[tuple[int, int]]) -> bool:
        while True:
            (x, x_taken), (y, y_taken) = a[-1], b[-1]
            across = self._merge_rank.get((x, y), NEVER)
            # Of equal merges, the leftmost happens first.
            if across < x_taken and across <= y_taken and across != NEVER:
                return False
            if x_taken == y_taken == NEVER:
                return True
            (a if x_taken <= y_taken else b).pop()

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, which holds neither white space nor a split point."""
        form = "".join(map(self._symbol.__getitem__, word.encode())) + END
        length, shorter, compatible = self._length, self._shorter, self.compatible
        ids, place = [], 0
        for end, token in self._matcher.iter_long(form):
            if end + 1 - length[token] != place or (ids and not compatible(ids[-1], token)):
                break
            ids.append(token)
            place = end + 1
        # Where the longest match was wrong, try shorter ones, and step back when none is left.
        token = self._longest(form, place)
        while place < len(form):
            while token is not None and ids and not compatible(ids[-1], token):
                token = shorter[token]
            if token is None:
                token = ids.pop()
                place -= length[token]
                token = shorter[token]
            else:
                ids.append(token)
                place += length[token]
                token = self._longest(form, place)
        return ids

    def _longest(self, form: str, place: int) -> int | None:
        """The longest token that matches at ``place``, if any."""
        rest = form[place : place + self._longest_form]
        return self._longest_within(rest[: self._matcher.longest_prefix(rest)])

    def _longest_within(self, text: str) -> int | None:
        while text and text not in self._forms:
            text = text[:-1]
        return self._forms.get(text)

    def _encode_part(self, text: str) -> bytes:
        # Lower case character by character: Python's lower() has a rule for Greek final letters of whole words.
        text = unicodedata.normalize("NFC", text)
        text = text.lower() if "Σ" not in text else "".join(map(str.lower, text))
        return b"".join(map(self._words.__getitem__, self._split.findall(text)))

    def encode(self, text: str | None) -> array:
        """Token ids of a whole text; special tokens that it spells out count as themselves."""
        ids = array("i")
        text = text or ""
        for part in self._special_pattern.split(text) if any(s in text for s in self._special) else (text,):
            if part in self._special:
                ids.append(self._special[part])
            else:
                ids.frombytes(self._encode_part(part))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The texts of the tokens, with a space between them."""
        texts, starts = self._texts, self._starts
        return " ".join([texts[starts[i] : starts[i + 1]] for i in ids])

    def _chunk(self, chunk: str) -> tuple[bytes, str | None]:
        ids = self.encode(chunk)
        return ids.tobytes(), self.decode(ids) if ids else None


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of this Python worker; it keeps what it has learnt from task to task."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id``, ``ids`` (array<int>) and ``decoded``.

    One row per input row, in no shuffle. A null or empty text has no ids and decodes to an empty text;
    null and repeated ids pass through.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                packed, decoded = [], []
                for text in part.column(1).to_pylist():
                    chunks = list(map(bpe.chunks.__getitem__, (text or "").split(" ")))
                    packed.append(b"".join([ids for ids, _ in chunks]))
                    decoded.append(" ".join([words for _, words in chunks if words]))
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(decoded)], names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 of the ids (decimal, one space between them) and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
