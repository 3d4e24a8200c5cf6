"""Near-duplicate documents: SuperMinHash signatures, banding, verification and union-find.

SuperMinHash gives each shingle a random order of the signature's places and offers it to them one after
another, at growing values. Places are thus filled evenly, which lowers the variance against independent
hash functions, and a text is done as soon as every place holds a value below the next round's.

Texts that share a band of their signatures are candidates. Within such a bucket not every pair is compared:
all members meet a few pivots, links merge components, and only members of different components meet again,
with other pivots. A bucket of thousands of near copies is settled by its first pivot. Texts that share a band
but not a component go on in finer buckets: similar sets must share one of their rarest shingles, which unlike
texts around one common passage do not. Pivots multiply there until every pair was compared or is in one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.llm.components import connected_components
from flagwise.llm.shingles import BASE, mixed, powers, shingle_hashes, text_slices
from flagwise.session import materialize

# A pair at the threshold of 0.85 shares no band once in a million times; one at 0.3 shares one in 130.
BANDS, ROWS = 36, 7


def superminhash(hashes: np.ndarray, begin: np.ndarray, places: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``places`` values for each text; ``begin`` says where the shingles of each text start."""
    texts = len(begin) - 1
    out = np.full((texts, places), np.iinfo(np.uint64).max, np.uint64)
    text = np.repeat(np.arange(texts), np.diff(begin))
    order = None
    for step in range(places):
        if not len(text):
            break
        drawn = mixed(hashes + np.uint64(BASE * (step + 1) & 0xFFFFFFFFFFFFFFFF))
        pick = step + ((drawn & np.uint64(0xFFFF)) % np.uint64(places - step)).astype(np.int64)
        if order is None:
            place = pick
        else:
            rows = np.arange(len(order))
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        value = (np.uint64(step) << np.uint64(48)) | (drawn >> np.uint64(16))
        np.minimum.at(out.reshape(-1), text * places + place, value)
        # Early stop: later rounds only bring values from step + 1 on.
        open_text = out.max(axis=1) >= np.uint64(step + 1) << np.uint64(48)
        more = open_text[text]
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint8), (int(more.sum()), 1))
            order[np.arange(len(order)), pick[more]] = 0
        else:
            order = order[more]
        text, hashes = text[more], hashes[more]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band."""
    rows = signatures.reshape(len(signatures), BANDS, ROWS)
    return mixed((rows * powers(BASE, 8)[1 : ROWS + 1]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch, 1):
            hashes, begin = shingle_hashes(data, offsets)
            keys = band_keys(superminhash(hashes, begin)).view(np.int64)
            sets = [np.unique(hashes[a:b]) for a, b in zip(begin, begin[1:], strict=False)]
            columns = [
                batch.column(0).slice(row, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1)), BANDS).cast(pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "set_key", "bands"])


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch, 1):
            hashes, begin = shingle_hashes(data, offsets)
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(begin, begin[1:], strict=False)]
            ends = np.append(0, np.cumsum([len(s) for s in sets]))
            shingles = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), shingles], names=["id", "shingles"])


def rare_shingle_buckets(live: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The texts of ``live`` again, in one bucket for each of their rarest shingles.

    Sets with a similarity of ``percent`` differ in so few shingles that they share at least one of the rarest
    ``(100 - percent) % + 1`` of each, in any order that all sets follow; so no pair is lost. ``at`` is the place in
    that order: at the first shingle that two sets share, it bounds how many they can have in common.
    """
    texts = live.select("id", "n", "component").distinct()
    shingles = texts.join(sets, "id").select("id", "n", "component", F.explode("shingles").alias("bucket"))
    counts = shingles.groupBy("bucket").agg(F.count("*").alias("texts"))
    rarest = F.slice(
        F.sort_array(F.collect_list(F.struct("texts", "bucket"))), 1, F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1
    )
    ranked = shingles.join(counts, "bucket").groupBy("id", "n", "component").agg(rarest.alias("rarest"))
    placed = ranked.select(F.posexplode("rarest").alias("at", "r"), "id", "n", "component").where("r.texts > 1")
    return placed.select("r.bucket", "id", "n", "at", "component")


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id that links reach) and
    ``kept``. Words are separated by ASCII white space and A-Z is lower-cased. Texts without words, and rows
    without an id, are linked with nothing and kept. Rows that repeat an id count as one document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(rows.mapInArrow(sign, "id long, n long, set_key binary, bands array<long>"), "signatures")

    # Texts with equal sets form one class, and its smallest id stands for it.
    usable = signed.where("n > 0 AND id IS NOT NULL")
    classes = materialize(
        usable.groupBy("set_key").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands")),
        "classes",
    )
    members = classes.select(F.explode("bands").alias("bucket"), "id", "n")
    shared = members.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    live = materialize(members.join(shared, "bucket", "left_semi").withColumns({"component": F.col("id"), "at": F.lit(0)}), "buckets")
    wanted = live.select("id").distinct()
    sets = rows.join(wanted, "id", "left_semi").mapInArrow(shingle_sets, "id long, shingles array<long>")
    sets = materialize(sets.dropDuplicates(["id"]), "sets")

    links, pivots, by_band = None, 1, True
    while not live.isEmpty():
        slot = F.pmod(F.xxhash64("id", F.lit(pivots)), F.lit(pivots))
        chosen = (
            live.groupBy("bucket", slot.alias("slot"))
            .agg(F.min(F.struct("id", "n", "at", "component")).alias("pivot"))
            .groupBy("bucket")
            .agg(F.collect_list("pivot").alias("pivots"))
        )
        met = materialize(live.join(chosen, "bucket"), "met")
        # What follows the first shared shingle in both sets must suffice for the similarity.
        fits = lambda p: (p["component"] != F.col("component")) & (
            F.least(p["n"] - p["at"], F.col("n") - F.col("at")) * (100 + percent) >= (p["n"] + F.col("n")) * percent
        )
        pairs = met.select("id", F.explode(F.filter("pivots", fits)).alias("p")).select(
            F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")
        )
        both = pairs.distinct().join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
        common = F.size(F.array_intersect("sa", "sb"))
        found = both.where(common * 100 >= (F.size("sa") + F.size("sb") - common) * percent).select("a", "b")
        found = materialize(found, "links")
        if links is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            components = connected_components(links)
        rest = met.where(~F.exists("pivots", lambda p: p["id"] == F.col("id"))).drop("component", "pivots")
        rest = rest.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        unlike = rest.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
        live = materialize(rest.join(unlike, "bucket", "left_semi").select("bucket", "id", "n", "at", "component"), "buckets")
        if by_band and not live.isEmpty():
            by_band, live = False, materialize(rare_shingle_buckets(live, sets, percent), "buckets")
        else:
            pivots *= 8

    if links is None:
        classes = classes.withColumn("component", F.col("id"))
    else:
        classes = classes.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    grouped = signed.select("id", "n", "set_key").join(classes.select("set_key", "component"), "set_key", "left")
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return grouped.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
