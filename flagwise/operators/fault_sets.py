"""Which fields go missing or wrong together, found without naming the patterns beforehand.

Each row's faults are the bits of one number. Trips are counted per number first, so the search runs over the few
combinations that occur. It is split by fault: one task looks for the sets in which that fault comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.functions.checks import in_code_set, whole_in_range
from flagwise.functions.rules import TRIP_RULES, TripRules
from flagwise.session import materialize


def wrong_values(rules: TripRules = TRIP_RULES) -> dict[str, Column]:
    """Columns that can hold wrong values, and when they do; null is missing, not wrong."""
    valid = {
        rules.vendor: in_code_set(rules.vendor, rules.valid_vendor_ids),
        rules.passenger_count: whole_in_range(rules.passenger_count, *rules.passenger_range),
        rules.ratecode: in_code_set(rules.ratecode, rules.valid_ratecode_ids),
        rules.pu_location: whole_in_range(rules.pu_location, *rules.zone_range),
        rules.do_location: whole_in_range(rules.do_location, *rules.zone_range),
    }
    wrong = {c: F.col(c).isNotNull() & ~ok for c, ok in valid.items()}
    return wrong | {c: F.coalesce(F.col(c) < 0, F.lit(False)) for c in (rules.fare, rules.total)}


def closed_sets(masks: np.ndarray, counts: np.ndarray, least: float, common: int, last: int) -> Iterator[tuple[int, int]]:
    """``common``, the faults that all rows share, and the larger sets found by asking for one more fault after ``last``."""
    yield common, int(counts.sum())
    for fault in range(last + 1, 63):
        bit = 1 << fault
        having = (masks & bit) != 0
        if common & bit or counts[having].sum() < least or not having.any():
            continue
        larger = int(np.bitwise_and.reduce(masks[having]))
        if (larger ^ common) & (bit - 1) == 0:  # else an earlier fault leads to this set
            yield from closed_sets(masks[having], counts[having], least, larger, fault)


def faults_found_together(trips: DataFrame, columns: list[str], share: float = 0.001, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Sets of two or more faults that at least ``share`` of all rows have, and to which no other fault belongs in all of them.

    A fault is a missing value in one of ``columns`` (unless the whole ``source_file`` lacks it) or a wrong value. Returns
    ``faults`` (in code-point order, joined by commas), ``rows`` with all of them, and ``any_rows`` with at least one.
    """
    missing = {f"missing {c}": F.isnull(c) for c in columns}
    faults = missing | {f"wrong {c}": wrong for c, wrong in wrong_values(rules).items()}
    bits = lambda flags: sum((F.when(flag, F.lit(1 << i)).otherwise(0) for i, flag in enumerate(flags)), F.lit(0).cast("long"))
    per_file = trips.groupBy("source_file", bits(faults.values()).alias("mask")).agg(F.count("*").alias("n"))
    per_file = materialize(per_file, "fault-masks")
    absent = per_file.groupBy("source_file").agg(F.bit_and("mask").bitwiseAND((1 << len(missing)) - 1).alias("absent"))
    masks = per_file.join(absent, "source_file").groupBy(F.expr("mask & ~absent").alias("mask")).agg(F.sum("n").alias("n"))
    masks = materialize(masks, "fault-combinations")
    total = masks.agg(F.sum("n")).first()[0] or 0

    members = lambda mask: F.filter(F.sequence(F.lit(0), F.lit(len(faults) - 1)), lambda i: F.getbit(mask, i) == 1)
    having = masks.select("mask", "n", F.explode(members("mask")).alias("fault"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        group, fault = rows["mask"].to_numpy(), int(rows["fault"].iloc[0])
        common, found = int(np.bitwise_and.reduce(group)), []
        if rows["n"].sum() >= share * total and common & ((1 << fault) - 1) == 0:
            found = [s for s in closed_sets(group, rows["n"].to_numpy(), share * total, common, fault) if s[0].bit_count() > 1]
        return pd.DataFrame(found, columns=["found", "rows"])

    sets = materialize(having.groupBy("fault").applyInPandas(search, "found long, rows long"), "fault-sets")
    # A row counts where its first fault of the set is.
    split = sets.select("found", "rows", F.explode(members("found")).alias("fault"))
    counted = split.join(having, "fault").where("mask & found & (shiftleft(1L, fault) - 1) = 0")
    names = F.lit(list(faults))
    named = F.array_join(F.array_sort(F.transform(members("found"), lambda i: F.get(names, i))), ",")
    return counted.groupBy("found", "rows").agg(F.sum("n").alias("any_rows")).select(named.alias("faults"), "rows", "any_rows")
