"""Corpus operators against plain Python on made-up rows: round trips, brute force and empty tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from flagwise.llm import exact_dedup, license_scan, line_dedup, near_dedup, packing, passage_dedup, quality_rules, token_records, tool_calls, word_bpe
from flagwise.llm.components import connected_components
from flagwise.session import fresh_dir

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_token_records_round_trip(spark, docs):
    out = fresh_dir(spark, "records")
    token_records.write_token_records(docs, out, BYTES)
    got = by_id(token_records.read_token_records(spark, out))
    tok, start = Tokenizer.from_file(BYTES), 0
    for doc_id, text in sorted(texts(docs), key=lambda r: (r[0] is not None, r[0])):
        ids = [*tok.encode(text, add_special_tokens=False).ids, 0]
        assert (got[doc_id].start, np.frombuffer(got[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_records_without_an_id_are_spread_over_files(spark):
    out = fresh_dir(spark, "records")
    rows = [(None, f"text {i}") for i in range(2_000)] + [(i, "text") for i in range(1_000)]
    merge_small = "spark.sql.adaptive.coalescePartitions.enabled"  # would put this little data into one file
    spark.conf.set(merge_small, "false")
    try:
        index = token_records.write_token_records(spark.createDataFrame(rows, "doc_id long, text string"), out, BYTES)
    finally:
        spark.conf.set(merge_small, "true")
    assert max(r["count"] for r in index.where("doc_id IS NULL").groupBy("file").count().collect()) < 1_000
    records = sorted(token_records.read_token_records(spark, out).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in records] == [None] * 2_000 + list(range(1_000))


def test_damaged_record_is_noticed():
    record = bytearray(token_records.frame(b"payload"))
    assert token_records.unframe(bytes(record)) == b"payload"
    record[14] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.unframe(bytes(record))


def test_packing_is_gapless_and_complete(docs):
    pieces = packing.pack_documents(docs, BYTES, max_tokens=64).toPandas()
    tok, ends = Tokenizer.from_file(BYTES), {}
    for _, p in pieces.sort_values(["sequence_id", "offset"]).iterrows():
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 64
    for doc_id, text in texts(docs):
        ids = np.array([*tok.encode(text, add_special_tokens=False).ids, 2], "<u4")
        mine = pieces[pieces.doc_id.isna() if doc_id is None else pieces.doc_id == doc_id].sort_values("piece")
        assert [zlib.crc32(ids[s : s + n]) for s, n in zip(mine.start, mine.length)] == mine.ids_crc32.tolist()
        assert mine.length.sum() == len(ids)


def test_plan_places_each_piece_once():
    counts = {n: 1 + n * 7 % 50 for n in range(1, 101)}
    plan = packing.PackingPlan(counts, 100)
    assert plan._rank == counts
    # As good as best fit with every piece on its own, in descending length.
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 100) - length)
    assert plan.sequences <= 1.005 * len(rooms)


def test_word_bpe_equals_the_library(docs):
    tok, bpe = Tokenizer.from_file(WORDS), word_bpe.WordBpe(WORDS)
    odd = ["ΑΣ aΣ", "aaaaaaaaaaaaaa", "é é", "<|startoftext|>x", "it's we'll 12½", "\u0085\x1c "]
    for text in odd + [t for _, t in texts(docs)]:
        ids = tok.encode(text, add_special_tokens=False).ids
        assert list(bpe.encode(text)) == ids
        assert bpe.decode(ids) == tok.decode(ids, skip_special_tokens=False)
    got = by_id(word_bpe.encode_documents(docs, WORDS))
    assert all(got[i].ids == tok.encode(t, add_special_tokens=False).ids for i, t in texts(docs))


def test_exact_duplicates(docs):
    got = by_id(exact_dedup.exact_duplicates(docs, bucket_bytes=1000))
    assert (got[2].keep_id, got[2].group_size, got[2].kept) == (1, 3, False)
    assert (got[None].keep_id, got[None].kept) == (1, False)
    assert [got[i].keep_id for i in (3, 6, 7, 8)] == [3, 6, 6, 8]
    for doc_id, text in texts(docs):
        assert got[doc_id].text_sha256 == hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text).encode()).hexdigest()


def test_near_duplicates(docs):
    got = by_id(near_dedup.near_duplicates(docs))
    assert [got[i].component_id for i in (1, 2, 3, 4, 5, 6, 9)] == [1, 1, 1, 4, 5, 6, 9]
    assert (got[1].n_shingles, got[7].n_shingles, got[9].n_shingles) == (116, 0, 1)
    assert got[None].kept and not got[3].kept


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r.id: r.component for r in connected_components(edges).collect()} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_passages_equal_brute_force(docs):
    got, first = by_id(passage_dedup.remove_repeated_passages(docs)), {}
    for doc_id, text in sorted((r for r in texts(docs) if r[0] is not None)):
        data = text.encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if first.setdefault(data[s : s + 50], doc_id) < doc_id:
                gone[s : s + 50] = b"\1" * 50
        row = got[doc_id]
        assert row.kept == bytes(b for b, g in zip(data, gone) if not g)
        assert (row.n_removed, row.n_spans) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))
    assert got[None].n_removed == 0


def test_line_chunks_keep_their_first_occurrence(spark):
    shared = "\n".join(f"Shared line number {i}." for i in range(200))
    rows = [(1, f"Own start.\n{shared}\nOwn end."), (2, f"Other start.\nMore.\n{shared}"), (3, None), (None, shared)]
    got = by_id(line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (got[1].text, got[3].text, got[None].text) == (rows[0][1], None, shared)
    assert got[2].n_removed_lines > 150 and got[2].text.startswith("Other start.")


def test_short_repeated_blocks_go_completely(spark):
    own = lambda name, n: [f"{name} has its own line {i}." for i in range(n)]
    rows = [(1, [*own("One", 3), "a", "b", *own("Uno", 2), "c", "d", "e", "x", "x", "x", "x"]), (2, ["b", *own("Two", 2), "a", "b", "", "", "c"])]
    rows += [(3, ["c", "d", "e", *own("Three", 4), "", ""]), (3, ["a", "b", "New text under an old id."])]
    table = spark.createDataFrame([(i, "\n".join(ls)) for i, ls in rows], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed_lines, r.text) for r in line_dedup.remove_repeated_chunks(table).collect())
    left = [rows[0][1][:-2], ["b", *own("Two", 2), "", "", "c"], [*own("Three", 4), "", ""], ["New text under an old id."]]
    assert got == sorted((i, len(ls) - len(k), "\n".join(k)) for (i, ls), k in zip(rows, left, strict=True))


def test_licenses(spark):
    rows = [(1, "Text.\nreleased under the MIT license"), (2, "The license of this car."), (3, None)]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(got[i].license, got[i].score) for i in (1, 2, 3)] == [("MIT", 1.0), (None, None), (None, None)]


def test_licenses_across_lines_and_inside_longer_ones(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\"), to deal"
    gpl = "it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version."
    texts = [
        f"MIT License\n\n# {grant}\nin the Software without restriction.", f"Text. {grant} in the Software.".replace("\n#", ""),
        f"/* This program is free software: you can redistribute it and/or modify\n * {gpl}", "Copyright 2021 Some Company. All rights reserved.",
        "The code of this package is released under the MIT License and may be used by all.", "All the rights of this person are reserved under the law.",
    ]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].license for i in range(6)] == ["MIT grant", "MIT grant", "GPL-3.0 header", "All rights reserved", "MIT", None]
    assert [(n.license, n.line) for n in got[0].notices] == [("MIT grant", 2)]


def test_variants_of_licenses_get_their_own_name(spark):
    gnu, cc = "It is licensed under the GNU {} License, version {}.", "This work is licensed under a Creative Commons {} 4.0 International License."
    texts = {
        gnu.format("Affero General Public", 3): "AGPL-3.0", gnu.format("General Public", 1): "GPL-1.0", gnu.format("Lesser General Public", 2.1): "LGPL-2.1",
        gnu.format("General Public", 2): "GPL-2.0", gnu.format("General Public", 3): "GPL-3.0", gnu.format("General Public", 7): "unknown",
        cc.format("Attribution"): "CC-BY-4.0 long", cc.format("Attribution-NonCommercial"): "CC-BY-NC-4.0 long",
        cc.format("Attribution-ShareAlike"): "CC-BY-SA-4.0 long", "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0", "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0", "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY-NC 3.0": "unknown", "word " * 200_000 + "Released under the MIT License": "MIT",
    }
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].license for i in range(len(texts))] == list(texts.values())


def test_quality(spark):
    prose = " ".join(f"Sentence {i} has its own words." for i in range(20))
    rows = [(1, prose), (2, " | ".join(f"menu{i}" for i in range(50))), (3, None), (4, "again and again and so on it goes. " * 9)]
    got = by_id(quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(got[i].kept, got[i].base_failed) for i in (1, 2, 3, 4)] == [(True, False), (False, False), (False, True), (False, True)]
    assert (got[4].n_repeat_words, got[3].n_words, got[2].n_symbols) == (72, 0, 49)


def test_tool_calls(spark):
    calls = [("c", "b", "add", '{"y": 2, "x": 1}', ["a"]), ("c", "a", "add", '{"x": "1"}', None), ("c", "l", "?", "{", ["l"])]
    calls = spark.createDataFrame(calls, "conv_id string, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([("c", "a", "3"), ("c", "z", "4")], "conv_id string, call_id string, content string")
    schemas = {"add": {"properties": {"x": {"type": "number"}, "y": {"type": "number"}}, "required": ["x", "y"]}}
    got = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert [(got[i].level, got[i].status) for i in "ablz"] == [(0, "answered"), (1, "unanswered"), (None, "unanswered"), (None, "no call")]
    assert got["b"].canonical == '{"arguments":{"x":1,"y":2},"id":"b","name":"add"}'
    assert (got["a"].problems, got["l"].problems) == (["x: not a number", "y: missing"], ["arguments: not JSON"])


def test_every_tool_call_is_kept(spark):
    # Made-up calls: two share an identifier, two have none, two have no conversation.
    calls = [("c", "a", "t", "1", ["b"]), ("c", "a", "t", "2", None), ("c", "b", "t", "3", ["z"]), ("c", "d", "t", "4", ["a"])]
    calls += [("c", None, "t", "5", ["d"]), ("c", None, "t", "6", None), (None, "a", "t", "7", ["a"]), (None, "a", "t", "8", None)]
    calls = spark.createDataFrame(calls, "conv_id string, call_id string, tool string, arguments string, needs array<string>")
    results = [("c", "a", "x"), ("c", "b", "y"), ("c", "b", "z"), ("c", None, "u"), (None, "a", "v")]
    results = spark.createDataFrame(results, "conv_id string, call_id string, content string")
    got = tool_calls.link_tool_calls(calls, results, {"t": {}}).collect()
    by_arguments = {r.canonical[13]: (r.level, r.number, r.n_calls, r.n_results, r.content) for r in got if r.canonical}
    assert by_arguments == {
        "1": (1, 1, 2, 1, "x"), "2": (0, 2, 2, 1, None), "3": (0, 1, 1, 2, "y"), "4": (2, 1, 1, 0, None),
        "5": (3, 1, 1, 0, None), "6": (0, 1, 1, 0, None), "7": (0, 1, 1, 0, None), "8": (0, 1, 1, 0, None),
    }
    assert sorted(r.content for r in got if r.status == "no call") == ["u", "v", "z"] and len(got) == 11


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.pack_documents(none, BYTES).count() == 0
    for operator in (
        exact_dedup.exact_duplicates, near_dedup.near_duplicates, passage_dedup.remove_repeated_passages,
        line_dedup.remove_repeated_chunks, license_scan.scan_licenses, quality_rules.quality_verdicts,
    ):
        assert operator(none).count() == 0
    assert word_bpe.encode_documents(none, WORDS).count() == 0
    out = fresh_dir(spark, "records")
    token_records.write_token_records(none, out, BYTES)
    assert token_records.read_token_records(spark, out).count() == 0
