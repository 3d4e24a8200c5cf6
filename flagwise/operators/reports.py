"""Quality reports over flagged rows.

Only the per-file summary touches the rows: one aggregation whose partial
(map-side) phase reduces every task to one row per file before the shuffle,
so a file holding a third of all rows costs no more than any other. Every
other report is derived from that small table, or from the one-row totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagwise.functions.rounding import pct_half_up
from flagwise.functions.rules import CATEGORIES, HANDLING_PREFIX, REPORT_FLAGS


def _zero() -> Column:
    return F.lit(0.0)


def flag_counts(flags: tuple[str, ...] = REPORT_FLAGS) -> list[Column]:
    """``rows`` plus one ``count_if`` per flag, all bigint."""
    return [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(f)).alias(f) for f in flags]


def count_flags_by(flagged: DataFrame, keys: list[str | Column], flags: tuple[str, ...] = REPORT_FLAGS) -> DataFrame:
    return flagged.groupBy(*keys).agg(*flag_counts(flags))


def per_file_summary(flagged: DataFrame, file_list: DataFrame | None = None) -> DataFrame:
    """Rows and each flag count per monthly file.

    ``file_list`` (``file``, ``year``) adds files that arrived with zero rows:
    each listed file enters the same aggregation as one row of weight zero
    with every flag false. So there is no join and one shuffle, and a file
    listed twice still counts nothing extra.
    """
    rows = flagged.select(
        F.col("source_file").alias("file"), F.col("year").cast("int").alias("year"), F.lit(1).alias("w"), *REPORT_FLAGS
    )
    if file_list is not None:
        listed = file_list.select(
            "file", F.col("year").cast("int").alias("year"), F.lit(0).alias("w"), *[F.lit(False).alias(f) for f in REPORT_FLAGS]
        )
        rows = rows.unionByName(listed)
    counts = rows.groupBy("file", "year").agg(
        F.sum("w").cast("bigint").alias("rows"), *[F.count_if(F.col(f)).alias(f) for f in REPORT_FLAGS]
    )
    return counts.select("file", "year", "rows", *REPORT_FLAGS)


def dataset_totals(flagged: DataFrame) -> DataFrame:
    """One row: total rows and every flag count (a global aggregation of the rows)."""
    return flagged.agg(*flag_counts())


def totals_from_per_file(per_file: DataFrame) -> DataFrame:
    """The same one-row totals, summed from a per-file summary."""
    cols = ("rows",) + REPORT_FLAGS
    return per_file.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def per_year_summary(per_file: DataFrame) -> DataFrame:
    """Rows, flagged rows and the flagged share of each file year (null share for no rows)."""
    by_year = per_file.groupBy("year").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("flag_any").cast("bigint").alias("flagged")
    )
    return by_year.select(
        F.col("year").cast("int").alias("year"),
        "rows",
        "flagged",
        pct_half_up("flagged", "rows", 4).alias("flagged_pct"),
    )


def category_summary(totals: DataFrame) -> DataFrame:
    """Nine labelled, overlapping categories in fixed order, zero counts kept."""
    entries = [
        F.struct(
            F.lit(name).alias("category"),
            F.col(flag).cast("bigint").alias("rows"),
            pct_half_up(F.col(flag), F.col("rows"), 4, _zero()).alias("pct_of_dataset"),
            F.lit(HANDLING_PREFIX + suffix).alias("recommended_handling"),
        )
        for name, flag, suffix in CATEGORIES
    ]
    # ``totals`` is one row, so the exploded rows keep the array's order.
    return totals.select(F.inline(F.array(*entries)))


def clean_vs_flagged(totals: DataFrame) -> DataFrame:
    """Two rows: flagged rows (``flag_any``) and clean rows, with their shares."""
    flagged = F.col("flag_any").cast("bigint")
    clean = (F.col("rows") - F.col("flag_any")).cast("bigint")
    entries = [
        F.struct(
            F.lit("flagged_rows").alias("category"),
            flagged.alias("rows"),
            pct_half_up(flagged, F.col("rows"), 4, _zero()).alias("pct_of_dataset"),
        ),
        F.struct(
            F.lit("clean_rows").alias("category"),
            clean.alias("rows"),
            pct_half_up(clean, F.col("rows"), 4, _zero()).alias("pct_of_dataset"),
        ),
    ]
    return totals.select(F.inline(F.array(*entries)))


def run_summary(per_file: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """One-row overview of a run: files, year span, total, flagged and clean rows with shares.

    With a file list (``file``), only its files count for the number of files and the year span.
    """
    own_year = F.col("year")
    if listed is not None:
        per_file = per_file.join(listed.select("file", F.lit(True).alias("listed")), "file", "left")
        own_year = F.when(F.col("listed"), own_year)
    agg = per_file.agg(
        F.count(own_year).alias("files"),
        F.min(own_year).cast("int").alias("first_year"),
        F.max(own_year).cast("int").alias("last_year"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("flag_any"), F.lit(0)).cast("bigint").alias("flagged_rows"),
    )
    clean = (F.col("rows") - F.col("flagged_rows")).cast("bigint")
    return agg.select(
        "files",
        "first_year",
        "last_year",
        "rows",
        "flagged_rows",
        pct_half_up("flagged_rows", "rows", 4, _zero()).alias("flagged_pct"),
        clean.alias("clean_rows"),
        pct_half_up(clean, F.col("rows"), 4, _zero()).alias("clean_pct"),
    )


def worst_files(per_file: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` files with the highest flagged share, ranked exactly.

    The share is ordered as a decimal quotient with 18 places, which keeps two
    different shares apart whenever the product of the two files' row counts
    is below 10^18; ties are broken by file name. Files with no rows have no
    share and are left out. The window runs over one row per file.
    """
    ranked = per_file.filter(F.col("rows") > 0).select(
        "file",
        "rows",
        F.col("flag_any").alias("flagged"),
        (F.col("flag_any").cast("decimal(20,0)") / F.col("rows").cast("decimal(20,0)")).alias("share"),
    )
    w = Window.orderBy(F.col("share").desc(), F.col("file").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("rank", "file", "rows", "flagged", pct_half_up("flagged", "rows", 4).alias("flagged_pct"))
    )
