"""Which columns identify a record, and which columns others determine.

The search goes through the column sets by size and skips what smaller sets settle. One exception rules a set out, and
most sets have many, so tasks first look for exceptions in an excerpt. For the sets that survive, all rows are grouped by
the most varied columns of the set. Only the groups whose rows differ can hold an exception, and those are few: the sets
are tested on their rows alone.

Values are compared by their 64-bit hash. For numbers and times it differs whenever they do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.session import materialize

#: How many rows a task searches at once, and for how many column sets.
BLOCK, SETS_PER_TASK = 100_000, 250
#: Rows of the excerpt for each of so many varied columns.
EXCERPT, VARIED = 200_000, 3
#: Rows grouped in one job, over all groupings, and rows of differing groups that are worth a table of their own.
GROUPED, FEW = 20_000_000, 2_000_000
#: Any two large odd numbers, to mix hashes with.
MULTIPLIERS = (6364136223846793005, 2862933555777941757)


def _hashed(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The hash of each value, in columns named by position, and last that of the whole row."""
    number = {f.name: f.dataType.typeName() in ("double", "float") for f in rows.schema}
    value = lambda c: F.col(f"`{c}`") + F.lit(0.0) if number[c] else F.col(f"`{c}`")  # makes -0 the same as 0
    hashed = rows.select(*(F.xxhash64(value(c)).alias(str(i)) for i, c in enumerate(columns)))
    return hashed.withColumn(str(len(columns)), F.xxhash64(*hashed.columns))


def _excerpt(hashed: DataFrame, varied: list[str], n_rows: int) -> DataFrame:
    """Records that share certain values of a varied column, as neighbours, for each of the most varied ones."""
    share = max(1, n_rows // EXCERPT)
    parts = []
    for c in varied[:VARIED]:
        some = hashed.where(F.pmod(c, F.lit(share)) == 0).limit(2 * EXCERPT).distinct()  # one value may hold most rows
        parts.append(some.repartitionByRange(8, c).sortWithinPartitions(c))
    return materialize(reduce(DataFrame.union, parts), "record-excerpt")


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of a task in arrays of bounded size, one line per column."""
    held, n = [], 0
    for batch in batches:
        held.append(np.stack([c.to_numpy() for c in batch.columns]))
        n += batch.num_rows
        if n >= BLOCK:
            yield np.concatenate(held, axis=1)
            held, n = [], 0
    if n:
        yield np.concatenate(held, axis=1)


def _mixed(block: np.ndarray, chosen: tuple[int, ...], multiplier: int) -> np.ndarray:
    """One number for the chosen columns of each row."""
    mixed = block[chosen[0]].copy()
    for c in chosen[1:]:
        mixed *= multiplier
        mixed += block[c]
    return mixed


def _neighbours(block: np.ndarray, chosen: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that agree in the chosen columns; they link all rows that do."""
    mixed = _mixed(block, chosen, MULTIPLIERS[0])
    ordered = np.sort(mixed)  # much faster than finding the order, which few sets need
    if not (ordered[1:] == ordered[:-1]).any():
        return np.empty(0, int), np.empty(0, int)
    order = np.argsort(mixed)
    same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    a, b = order[same], order[same + 1]
    agree = (block[list(chosen)][:, a] == block[list(chosen)][:, b]).all(axis=0)
    return a[agree], b[agree]


def _ruled_out(records: DataFrame, sets: list[tuple[int, ...]], exceptions: Callable) -> set:
    """What ``exceptions(block, set)`` finds in any task: pairs of a set's number and a column, or -1."""

    def search(first: int) -> Callable:
        part = dict(enumerate(sets[first : first + SETS_PER_TASK], first))

        def search_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = {i: set() for i in part}
            for block in _blocks(batches):
                for size in (1_000, 10_000, BLOCK * 2):  # most exceptions show in few rows
                    for i, chosen in part.items():
                        if -1 not in found[i]:
                            found[i] |= exceptions(block[:, :size], chosen, found[i])
                    if size >= block.shape[1]:
                        break
            pairs = [(i, c) for i, cs in found.items() for c in cs]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int32()) for k in (0, 1)], names=["i", "c"])

        return search_part

    parts = [records.mapInArrow(search(first), "i int, c int") for first in range(0, len(sets), SETS_PER_TASK)]
    return {tuple(r) for r in reduce(DataFrame.union, parts).distinct().collect()} if parts else set()


def _hold(rows: DataFrame, tests: list[tuple[int, tuple[int, ...], int]]) -> set[int]:
    """Numbers of the tests without an exception: a set and the column it determines, among the rows of a ``grouping``."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouping, *values = (c.to_numpy() for c in batch.columns)
            block = np.stack(values)
            for i, (own, chosen, value) in enumerate(tests):
                mine = block[:, grouping == own]
                # Two hashes of a record's group, and its value in the column that might be determined.
                columns = [np.full(mine.shape[1], i, np.int32), *(_mixed(mine, chosen, m) for m in MULTIPLIERS), mine[value]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["i", "h1", "h2", "v"])

    grouped = rows.mapInArrow(groups, "i int, h1 long, h2 long, v long").groupBy("i", "h1", "h2")
    wrong = grouped.agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low != high")
    return set(range(len(tests))) - {r.i for r in wrong.select("i").distinct().collect()}


def _confirmed(hashed: DataFrame, tests: list[tuple[tuple[int, ...], int]], varied: list[str], n_rows: int) -> list[tuple[tuple[int, ...], int]]:
    """The tests without an exception among all rows: a set and the column it determines.

    Rows that agree in a set agree in its two most varied columns. So these group the rows first, for all sets that have them.
    """
    by_columns: dict[tuple[str, ...], list] = {}
    for chosen, value in tests:
        by_columns.setdefault(tuple(sorted(map(str, chosen), key=varied.index)[:2]), []).append((chosen, value))
    groupings, found = list(by_columns.items()), []
    at_once = max(1, GROUPED // max(1, n_rows))
    for first in range(0, len(groupings), at_once):
        part = dict(enumerate(groupings[first : first + at_once]))
        keys = {g: F.xxhash64(F.lit(g), *by) for g, (by, _) in part.items()}
        values = {g: F.xxhash64(*sorted({str(v) for _, v in own})) for g, (_, own) in part.items()}
        entry = lambda g, **more: F.struct(F.lit(g).alias("grouping"), keys[g].alias("key"), *(c.alias(k) for k, c in more.items()))
        grouped = hashed.select(F.inline(F.array(*(entry(g, value=values[g]) for g in part)))).groupBy("grouping", "key")
        differ = grouped.agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).where("low != high")
        differ = materialize(differ.select("grouping", "key", "n"), "differing-groups")
        sizes = {r.grouping: r.n for r in differ.groupBy("grouping").agg(F.sum("n").alias("n")).collect()}
        few = [g for g, n in sizes.items() if n <= FEW]
        found += [t for g, (_, own) in part.items() if g not in sizes for t in own]
        if few:
            suspects = hashed.select("*", F.inline(F.array(*(entry(g) for g in few))))
            suspects = suspects.join(F.broadcast(differ.where(F.col("grouping").isin(few))), ["grouping", "key"], "left_semi")
            own = [(g, *t) for g in few for t in part[g][1]]
            found += [own[i][1:] for i in _hold(suspects.select("grouping", *hashed.columns), own)]
        for g in sizes.keys() - set(few):
            own = [(g, *t) for t in part[g][1]]
            found += [own[i][1:] for i in _hold(hashed.select(F.lit(g).alias("grouping"), "*"), own)]
    return sorted(found)


def _keys(excerpt: DataFrame, confirmed: Callable, n_columns: int, most: int) -> list[tuple[int, ...]]:
    """All minimal keys of up to ``most`` columns: the sets that determine the whole row."""

    def repeated(block: np.ndarray, chosen: tuple[int, ...], known: set) -> set:
        a, b = _neighbours(block, chosen)
        return {-1} if (block[-1][a] != block[-1][b]).any() else set()  # the excerpt may hold a record more than once

    keys = []
    for size in range(1, most + 1):
        sets = [s for s in combinations(range(n_columns), size) if not any(set(k) <= set(s) for k in keys)]
        out = {i for i, _ in _ruled_out(excerpt, sets, repeated)}
        keys += [s for s, _ in confirmed([(s, n_columns) for i, s in enumerate(sets) if i not in out])]
    return keys


def _dependencies(excerpt: DataFrame, confirmed: Callable, spread: list[bool], keys: list[tuple[int, ...]], most: int) -> list[tuple[tuple[int, ...], int]]:
    """Minimal sets of up to ``most`` columns, free of keys, with each column that they determine."""
    n_columns = len(spread)

    def varying(block: np.ndarray, chosen: tuple[int, ...], known: set) -> set:
        open_columns = [c for c in range(n_columns) if c not in known and c not in chosen]
        a, b = _neighbours(block, chosen)
        return {c for c in open_columns if (block[c][a] != block[c][b]).any()}

    found = []
    for size in range(1, most + 1):
        sets = [s for s in combinations(range(n_columns), size) if not any(set(k) <= set(s) for k in keys)]
        out = _ruled_out(excerpt, sets, varying)
        tests = [(s, c) for i, s in enumerate(sets) for c in range(n_columns) if c not in s and spread[c] and (i, c) not in out]
        found += confirmed([(s, c) for s, c in tests if not any(d == c and set(p) <= set(s) for p, d in found)])
    return found


def record_keys(rows: DataFrame, columns: list[str], key_size: int = 4, determining_size: int = 2) -> DataFrame:
    """``kind``, ``columns`` (joined by commas, in the given order) and ``determines``: one row per finding.

    A 'key' is a minimal set of up to ``key_size`` columns in which no two distinct rows agree. A 'dependency' is a minimal
    set of up to ``determining_size`` columns, free of keys, and another column that always agrees where the set does.
    Columns with one value are not worth a finding. Null equals null. If there are fewer than two distinct rows, each column
    is a key.
    """
    hashed, n = _hashed(rows, columns), len(columns)
    kinds = lambda c: F.struct(F.approx_count_distinct(c).alias("n"), (F.min(c) != F.max(c)).alias("spread"))
    n_rows, *seen = hashed.agg(F.count("*"), *(kinds(str(i)) for i in range(n))).first()
    varied = sorted(map(str, range(n)), key=lambda c: -seen[int(c)].n)
    excerpt = _excerpt(hashed, varied, n_rows)
    confirmed = lambda tests: _confirmed(hashed, tests, varied, n_rows)
    keys = _keys(excerpt, confirmed, n, key_size)
    name = lambda chosen: ",".join(columns[c] for c in chosen)
    found = [("key", name(k), None) for k in keys]
    found += [("dependency", name(s), columns[c]) for s, c in _dependencies(excerpt, confirmed, [s.spread for s in seen], keys, determining_size)]
    return rows.sparkSession.createDataFrame(found, "kind string, columns string, determines string")
