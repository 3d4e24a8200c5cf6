"""Near-duplicate vectors: a subspace pigeonhole join, verified exactly.

Two unit vectors with a cosine of ``c`` lie at a squared distance of ``2 - 2c``. All vectors are turned by one random
rotation, which spreads what they have in common, and split into blocks of a few dimensions. Each block gets a share of
that squared distance in proportion to its dimensions. A similar pair can't exceed its share in every block, so pairs
that keep within one block's share are all that have to be compared in full.

In each block, a tree of cuts deals the vectors into small groups. A vector also visits the groups within reach of its
block's share, so a pair always meets where the first of the two is at home. A group that stays large, such as one of
thousands of near copies, is compared as pairs of chunks in many tasks. Pairs are never written out: tasks return the
number of links of each vector and enough links to keep their groups connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.llm.components import connected_components
from flagwise.session import materialize

BLOCK = 8  # dimensions
GROUP = 4096  # vectors that one task compares with as many others
SAMPLE = 20_000  # vectors that place the cuts; they decide on the sizes of the groups, not on the result
DEEPEST = 14  # levels of cuts; what is still larger goes to chunks
SLACK = 1e-9  # for rounding


def unit_rows(vectors: pa.Array, dims: int, kind: str) -> np.ndarray:
    """Vectors in their binary form, numbers of type ``kind``, as unit vectors filled up with zeros."""
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors, strict=True):
        values = np.frombuffer(v.as_buffer(), kind)
        row[: len(values)] = values
    out /= np.abs(out).max(axis=1, keepdims=True, initial=0)  # so that no square overflows
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as bytes without trailing zeros, which don't change any cosine; and a digest of it and its label."""
    for batch in batches:
        ids, labels, vectors = batch.columns
        numbers, ends = vectors.flatten().to_numpy(), np.append(0, np.cumsum(vectors.value_lengths().to_numpy()))
        # Adding zero turns -0 into 0.
        packed = [np.trim_zeros(numbers[a:b] + 0, "b").tobytes() for a, b in zip(ends, ends[1:], strict=False)]
        names = [label.encode() for label in labels.to_pylist()]
        keys = [hashlib.blake2b(v + n + len(n).to_bytes(4), digest_size=16).digest() for v, n in zip(packed, names, strict=True)]
        yield pa.RecordBatch.from_arrays([ids, labels, pa.array(keys, pa.binary()), pa.array(packed, pa.binary())], names=["id", "label", "key", "vector"])


def cut_tree(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The dimension and the place of each cut, level by level: at the median of the widest dimension."""
    dims, cuts = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
    inside = {0: points}
    for node in range(len(cuts)):
        here = inside.pop(node)
        if len(here):
            dims[node] = here.var(axis=0).argmax()
            cuts[node] = np.median(here[:, dims[node]])
        above = here[:, dims[node]] > cuts[node]
        inside[2 * node + 1], inside[2 * node + 2] = here[~above], here[above]
    return dims, cuts


def visits(points: np.ndarray, tree: tuple[np.ndarray, np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leaves within a squared distance of ``reach``: row, leaf, and whether the point lies inside."""
    dims, cuts = tree
    row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
    away, home = np.zeros(points.shape), np.ones(len(points), bool)
    for _ in range(len(cuts).bit_length()):
        dim, each = dims[node], np.arange(len(row))
        gap = points[row, dim] - cuts[node]
        beyond = away.copy()
        beyond[each, dim] = np.maximum(beyond[each, dim], gap**2)
        near = beyond.sum(axis=1) <= reach
        node = np.concatenate([2 * node + 1 + (gap > 0), (2 * node + 1 + (gap <= 0))[near]])
        row, away = np.concatenate([row, row[near]]), np.concatenate([away, beyond[near]])
        home = np.concatenate([home, np.zeros(near.sum(), bool)])
    return row, node - len(cuts), home


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the smallest row known to be connected with each row, after linking rows ``a`` with rows ``b``."""
    while True:
        while (root != root[root]).any():
            root = root[root]
        one, other = root[a], root[b]
        if (one == other).all():
            return root
        first = np.minimum(one, other)
        np.minimum.at(root, one, first)
        np.minimum.at(root, other, first)


@dataclass(frozen=True)
class Join:
    """What all tasks have to agree on."""

    least: float  # cosine
    kind: str  # of the numbers in a packed vector
    turn: np.ndarray
    shares: list[float]  # of the squared distance, by block
    trees: list[tuple[np.ndarray, np.ndarray]]

    def block(self, points: np.ndarray, block: int) -> np.ndarray:
        return points[:, block * BLOCK : (block + 1) * BLOCK]

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The groups that each vector visits, in every block."""
        for batch in batches:
            points = unit_rows(batch.column(1), len(self.turn), self.kind) @ self.turn
            for b, (tree, share) in enumerate(zip(self.trees, self.shares, strict=True)):
                row, leaf, home = visits(self.block(points, b), tree, share)
                columns = [batch.column(0).take(pa.array(row)), pa.array(leaf * len(self.trees) + b), pa.array(home)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "part", "home"])

    def near(self, left: np.ndarray, right: np.ndarray, b: int) -> np.ndarray:
        """Pairs that may keep within block ``b``'s share: one product yields half of the squared distances, below zero."""
        left, right = self.block(left, b), self.block(right, b)
        half = lambda points: -(points**2).sum(axis=1, keepdims=True) / 2
        left = np.hstack([left, half(left), np.ones((len(left), 1))]).astype(np.float32)
        right = np.hstack([right, np.ones((len(right), 1)), half(right)]).astype(np.float32)
        return left @ right.T >= -self.shares[b] / 2 - 1e-5  # for the short numbers

    def within(self, points: np.ndarray, one: np.ndarray, other: np.ndarray, b: int) -> np.ndarray:
        points = self.block(points, b)
        return ((points[one] - points[other]) ** 2).sum(axis=1) <= self.shares[b]

    def compare(self, group: pa.Table) -> pa.Table:
        """Links of the vectors at home in a group with all that visit it: their number, and a connected vector."""
        b = group["part"][0].as_py() % len(self.shares)
        units = unit_rows(group["vector"].combine_chunks(), len(self.turn), self.kind)
        # Rounded, so that every group finds the same distance for a pair.
        points, copies = (units @ self.turn).round(9), group["copies"].to_numpy()
        homes, visitors = (np.flatnonzero(group[c].to_numpy()) for c in ("is_home", "is_visitor"))
        linked, root = np.zeros(len(units), np.int64), np.arange(len(units))
        for start in range(0, len(homes), 64):
            rows = homes[start : start + 64]
            one, other = np.nonzero(self.near(points[rows], points[visitors], b))
            one, other = rows[one], visitors[other]
            alike = one != other
            for earlier in range(b):  # a pair counts in the first block that brings it together
                one, other = one[alike], other[alike]
                alike = ~self.within(points, one, other, earlier)
            one, other = one[alike], other[alike]
            alike = self.within(points, one, other, b)
            for i in range(0, len(one), 50_000):
                part = slice(i, i + 50_000)
                alike[part] &= np.einsum("ij,ij->i", units[one[part]], units[other[part]]) >= self.least
            np.add.at(linked, one[alike], copies[other[alike]])
            root = joined(root, one[alike], other[alike])
        found = pa.array(np.flatnonzero((linked > 0) | (root != np.arange(len(root)))))
        keys = group["key"].combine_chunks()
        return pa.table({"key": keys.take(found), "linked": linked[found], "other": keys.take(pa.array(root[found]))})


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of the same label whose cosine, in double precision, is ``cosine`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id that links reach) and ``kept`` (whether that is its own). Vectors that are null, empty or zero, or that hold a
    null, NaN or infinite component, and rows without a label or an id, link with nothing and are kept. A shorter
    vector counts as if zeros followed. Rows that repeat an id are vectors of their own. Other columns are ignored,
    and an empty table gives an empty one.
    """
    number = "float" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "double"
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast(f"array<{number}>").alias("v")
    )
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & ~odd & F.exists("v", lambda x: x != 0), F.lit(False))
    result = lambda df, links, component: df.select(
        F.col("id").alias("vec_id"), links.cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
    alone = result(rows.where(~usable), F.lit(0), F.col("id"))
    packed = materialize(rows.where(usable).mapInArrow(pack, "id long, label string, key binary, vector binary"), "vectors")
    # Exact copies are compared once.
    first = [F.first(c).alias(c) for c in ("label", "vector")]
    classes = materialize(packed.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), *first), "vector-classes")
    sizes = classes.groupBy("label").agg(F.count("*").alias("n"), F.max(F.length("vector")).alias("bytes"))
    total, largest, longest = sizes.agg(F.sum("n"), F.max("n"), F.max("bytes")).first()
    if not total:
        return alone

    kind = np.dtype("float32" if number == "float" else "float64")
    dims, depth = longest // kind.itemsize, min(DEEPEST, ceil(log2(max(1, largest / GROUP))))
    turn, starts = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0], range(0, dims, BLOCK)
    shares = [(2 - 2 * cosine) * min(BLOCK, dims - start) / dims + SLACK for start in starts]
    sample = classes.sample(min(1.0, SAMPLE / total), seed=1).select("vector").toArrow()["vector"].combine_chunks()
    points = unit_rows(sample, dims, kind.name) @ turn
    join = Join(cosine, kind.name, turn, shares, [cut_tree(points[:, start : start + BLOCK], depth) for start in starts])

    visited = materialize(classes.select("key", "vector").mapInArrow(join.place, "key binary, part long, home boolean"), "visits")
    visited = visited.join(classes.select("key", "label", "vector", "copies"), "key")
    chunks = F.ceil(F.count("*") / GROUP).cast("int").alias("chunks")
    crowds = visited.groupBy("label", "part").agg(chunks)
    chunk = F.pmod(F.xxhash64("key"), "chunks").cast("int")
    # Task (i, j) compares the vectors at home in chunk i with all of chunk j.
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    tasks = F.array_distinct(F.concat(
        F.transform(every, lambda i: i * F.col("chunks") + chunk),
        F.when(F.col("home"), F.transform(every, lambda j: chunk * F.col("chunks") + j)).otherwise(F.array().cast("array<int>")),
    ))
    dealt = visited.join(crowds, ["label", "part"]).select("*", F.explode(tasks).alias("task")).select(
        "label", "part", "task", "key", "vector", "copies",
        (F.col("home") & (F.floor(F.col("task") / F.col("chunks")) == chunk)).alias("is_home"),
        (F.col("task") % F.col("chunks") == chunk).alias("is_visitor"),
    )
    found = dealt.groupBy("label", "part", "task").applyInArrow(lambda group: join.compare(group), "key binary, linked long, other binary")
    found = materialize(found, "vector-links")

    components = connected_components(found.where("key <> other").select(F.col("key").alias("a"), F.col("other").alias("b")).distinct())
    links = found.groupBy("key").agg(F.sum("linked").alias("links"))
    grouped = classes.select("key", "id", "copies").join(links, "key", "left").join(components.toDF("key", "component"), "key", "left")
    grouped = materialize(grouped.withColumn("component", F.coalesce("component", "key")), "linked-classes")
    smallest = grouped.groupBy("component").agg(F.min("id").alias("smallest"))
    grouped = grouped.join(smallest, "component").select("key", "smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return result(packed.select("id", "key").join(grouped, "key"), F.col("links"), F.col("smallest")).unionByName(alone)
