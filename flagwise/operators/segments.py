"""When a provider's flag rates changed: the best cut of a monthly series into runs with a steady rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.functions.rules import MAIN_FLAGS, TRIP_RULES, TripRules
from flagwise.operators.flags import add_main_flags

RUN_COST = 3.0  # times the logarithm of all rows: what another run has to gain to be worth it


def best_cut(rows: np.ndarray, hits: np.ndarray) -> list[int]:
    """The first place of each run in the cut with the least cost.

    A run costs twice the negative log-likelihood of its hits at their mean rate, plus ``RUN_COST * log(all rows)``. The best
    cut up to a place extends the best cut up to the start of its last run, so all starts are tried once for each place.
    """
    n, k = np.append(0, np.cumsum(rows)), np.append(0, np.cumsum(hits))
    least, start = np.zeros(len(n)), np.zeros(len(n), int)
    part = lambda some, total: some * np.log(np.where(some > 0, some, 1) / total)
    for end in range(1, len(n)):
        total, flagged = (n[end] - n[:end]).astype(float), (k[end] - k[:end]).astype(float)
        cost = least[:end] - 2 * (part(flagged, total) + part(total - flagged, total)) + RUN_COST * np.log(n[-1])
        start[end] = cost.argmin()
        least[end] = cost[start[end]]
    cuts, end = [], len(rows)
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def runs(months: pd.DataFrame) -> pd.DataFrame:
    """The runs of one provider and flag; ``months`` has a row for each month with trips."""
    months = months.sort_values("month").reset_index(drop=True)
    cuts = best_cut(months["rows"].to_numpy(), months["flagged_rows"].to_numpy())
    run = np.searchsorted(cuts, np.arange(len(months)), "right")
    out = months.groupby(run).agg(
        first_month=("month", "first"), last_month=("month", "last"), rows=("rows", "sum"), flagged_rows=("flagged_rows", "sum")
    )
    out.insert(0, "VendorID", months["VendorID"].iloc[0])
    out.insert(1, "flag", months["flag"].iloc[0])
    return out.assign(flagged_pct=out["flagged_rows"] / out["rows"] * 100)


def provider_flag_changes(trips: DataFrame, rules: TripRules = TRIP_RULES) -> DataFrame:
    """Runs of months in which a provider's rate of a main flag was steady; ``trips`` has the file's ``year`` and ``month``.

    Each run after a provider's first begins where the rate changed. Rows without a provider form a series of their own.
    Trips are counted per provider and month first, so the search for cuts sees a row a month, however many trips there are.
    """
    month = F.format_string("%04d-%02d", "year", "month").alias("month")
    counts = add_main_flags(trips, rules, with_any=False).groupBy(F.col(rules.vendor).cast("long").alias("VendorID"), month).agg(
        F.count("*").alias("rows"), *(F.count_if(f).alias(f) for f in MAIN_FLAGS)
    )
    flags = F.explode(F.array(*(F.struct(F.lit(f.removeprefix("flag_")).alias("flag"), F.col(f).alias("flagged_rows")) for f in MAIN_FLAGS)))
    series = counts.select("VendorID", "month", "rows", flags.alias("f")).select("VendorID", "month", "rows", "f.*")
    schema = "VendorID bigint, flag string, first_month string, last_month string, rows bigint, flagged_rows bigint, flagged_pct double"
    return series.groupBy("VendorID", "flag").applyInPandas(runs, schema)
