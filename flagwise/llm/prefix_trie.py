"""A trie of all conversations by their first turns, built by van Emde Boas recursion.

Cutting the trie at half its depth leaves an upper trie and a forest of lower ones, each of which is cut again, until a
piece has a single level. So the level ``d`` is cut off in pieces of ``d & -d`` levels, the largest power of two in ``d``.

Downwards, the cuts name the prefixes: the name of a prefix is a digest of the name at the cut above and of the turns
since. One pass over the turns yields all names, because the digests of those stretches build on one another.
Upwards, the totals of the lower tries are grafted onto the upper ones. All pieces of one height are done in parallel, so
conversations of a thousand turns take ten rounds, and a node reaches only the levels of its own piece in each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.llm.columns import words
from flagwise.session import materialize

SALTS = 64  # shares of a node's members; a common first turn may have a third of all conversations


class Trie(NamedTuple):
    """``nodes`` has a row per node, ``ends`` a row per conversation with the node where it ends."""

    nodes: DataFrame
    ends: DataFrame


def digest(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


def name_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The name of the prefix that ends with each turn. Turns of a conversation follow each other in order."""
    conv, stretches, depth = None, [], 0  # levels, digest of their turns, name at their end
    for batch in batches:
        depths, names = [], []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
            if conv_id != conv or not depth:
                conv, stretches, depth = conv_id, [], 0
            depth += 1
            role, text = role.encode(), text.encode()
            levels, turns = 1, digest(len(role).to_bytes(8), role, text)
            while stretches and stretches[-1][0] == levels:
                turns = digest(stretches.pop()[1], turns)
                levels *= 2
            above = stretches[-1][2] if stretches else b""
            stretches.append((levels, turns, digest(above, turns, levels.to_bytes(8))))
            depths.append(depth)
            names.append(stretches[-1][2])
        columns = [batch.column(0), pa.array(depths, pa.int32()), pa.array(names, pa.binary()), batch.column(3)]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "depth", "name", "words"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    Turns are ordered by ``turn``, nulls first, then by role and text; a null role or text counts as empty. Rows without
    a ``conv_id`` are left out. ``conversations`` may name conversations without turns in ``conv_id``; they end at the root.

    ``nodes``: ``conv_id`` (smallest member) and ``depth`` identify a node; ``parent_conv_id``; ``n_convs``, its members;
    ``n_children``; ``n_leaves``, childless nodes in its subtree; and ``saved_tokens``, the words that its subtree saves by
    storing each shared turn once. ``ends``: ``node_conv_id``, ``depth`` and ``conv_id``. Without conversations both are empty.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    named = ordered.select("conv_id", "role", "text", F.size(words(F.col("text"))).alias("words"))
    members = materialize(named.mapInArrow(name_prefixes, "conv_id long, depth int, name binary, words int"), "prefixes")
    lengths = members.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")
        lengths = lengths.union(ids.select("conv_id", F.lit(0))).groupBy("conv_id").agg(F.max("depth").alias("depth"))
    lengths = materialize(lengths, "lengths")
    n_convs, first, height = lengths.agg(F.count("*"), F.min("conv_id"), F.max("depth")).first()

    # Each node is known by its smallest member from here on.
    members = members.withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)))
    same = [F.first(c).alias(c) for c in ("depth", "words")]
    shares = materialize(members.groupBy("name", "salt").agg(F.count("*").alias("n"), F.min("conv_id").alias("node"), *same), "shares")
    nodes = materialize(shares.groupBy("name").agg(F.sum("n").alias("n_convs"), F.min("node").alias("node"), *same), "nodes")
    owners = shares.select("name", "salt").join(nodes.select("name", "node"), "name")
    path = materialize(members.join(owners, ["name", "salt"]).select("conv_id", "depth", "node"), "paths")

    def on_path(df: DataFrame) -> DataFrame:
        """``df`` with the node of conversation ``node`` at depth ``at``, as ``above``."""
        return df.join(path.toDF("node", "at", "above"), ["node", "at"], "left").withColumn("above", F.coalesce("above", F.lit(first)))

    root = lengths.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("node")).where("n_convs > 0")
    root = root.select(F.lit(None).cast("long").alias("parent"), "node", F.lit(0).alias("depth"), "n_convs", F.lit(0).alias("words"))
    nodes = on_path(nodes.withColumn("at", F.col("depth") - 1)).select(F.col("above").alias("parent"), "node", "depth", "n_convs", "words").union(root)
    children = nodes.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["node", "depth"], "left").fillna(0, ["n_children"])
    own = {"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}
    nodes = materialize(nodes.withColumns(own), "own-totals")

    totals = ("leaves", "saved")
    grafted, levels = [nodes.select("node", "depth", *totals)], 1
    collected = lambda: reduce(DataFrame.union, grafted)
    while levels <= (height or 0):
        cut = F.col("depth").bitwiseAND(-F.col("depth")) == levels
        lower = collected().where(cut).groupBy("node", "depth").agg(*(F.sum(c).alias(c) for c in totals))
        reached = on_path(lower.withColumn("at", F.explode(F.sequence(F.col("depth") - levels, F.col("depth") - 1))))
        summed = reached.groupBy(F.col("above").alias("node"), F.col("at").alias("depth")).agg(*(F.sum(c).alias(c) for c in totals))
        grafted.append(materialize(summed, "grafted"))
        levels *= 2
    sums = collected().groupBy("node", "depth").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = on_path(lengths.select(F.col("conv_id").alias("node"), F.col("depth").alias("at")))
    return Trie(
        nodes.join(sums, ["node", "depth"]).select(
            F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"
        ),
        ends.select(F.col("above").alias("node_conv_id"), F.col("at").alias("depth"), F.col("node").alias("conv_id")),
    )
