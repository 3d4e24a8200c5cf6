"""Landing-folder scope and file lineage.

A monthly audit reads only files named ``yellow_tripdata_<YYYY>-<MM>.parquet``
at the top of the landing folder. Other prefixes, other cases, subfolders and
partial uploads are ignored. The file year and month come from the name,
never from the trip timestamps, and a monthly name without a ``YYYY-MM``
ending is an error rather than a silent skip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHLY_PREFIX = "yellow_tripdata_"
MONTHLY_SUFFIX = ".parquet"


class NoMonthlyFilesError(ValueError):
    """Raised when a landing folder holds no monthly trip file."""


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_monthly_path(path: Column | str) -> Column:
    """True for top-level paths with the monthly prefix and suffix (case-sensitive)."""
    p = _c(path)
    return ~p.contains("/") & p.startswith(MONTHLY_PREFIX) & p.endswith(MONTHLY_SUFFIX)


def _bad_name(path: Column) -> Column:
    return F.raise_error(F.concat(F.lit("cannot read YYYY-MM from monthly file name: "), path))


# A monthly name ends with "YYYY-MM.parquet": the period is a fixed-width tail,
# so it is cut out by position and only that 7-character piece is checked.
_TAIL = len("YYYY-MM.parquet")


def has_period(path: Column | str) -> Column:
    """True when the name ends with ``YYYY-MM.parquet``."""
    p = _c(path)
    return p.endswith(MONTHLY_SUFFIX) & F.substring(p, -_TAIL, 7).rlike(r"^[0-9]{4}-[0-9]{2}$")


def _year_text(p: Column) -> Column:
    return F.substring(p, -_TAIL, 4)


def _month_text(p: Column) -> Column:
    return F.substring(p, -_TAIL + 5, 2)


def file_year(path: Column | str) -> Column:
    """Year from a monthly file name; raises for a name without the YYYY-MM ending."""
    p = _c(path)
    return F.when(has_period(p), _year_text(p).cast("int")).otherwise(_bad_name(p).cast("int"))


def file_month(path: Column | str) -> Column:
    """Month from a monthly file name (not range-checked); raises like ``file_year``."""
    p = _c(path)
    return F.when(has_period(p), _month_text(p).cast("int")).otherwise(_bad_name(p).cast("int"))


def with_file_period(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Attach ``year`` and ``month`` taken from the file name."""
    return df.withColumns({"year": file_year(path_col), "month": file_month(path_col)})


def monthly_rows(trips: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Rows of monthly files only; the prefix, suffix and no-subfolder tests reach the scan."""
    return trips.filter(is_monthly_path(path_col))


def validate_names(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Fail the job on a monthly name without a YYYY-MM ending, keeping every row otherwise."""
    p = F.col(path_col)
    return df.filter(F.when(~has_period(p), _bad_name(p)).otherwise(F.lit(True)))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail early when ``df`` is empty; reads at most one row."""
    if df.isEmpty():
        raise NoMonthlyFilesError(f"no monthly file found: {what}")
    return df


def monthly_file_list(deliveries: DataFrame, distinct: bool = True) -> DataFrame:
    """Monthly files of the landing log with their name year and month.

    Files that arrived with zero rows are on this list, which is why reports
    start from it rather than from the trip rows. A redelivered file appears
    once, unless ``distinct`` is off for a caller that tolerates repeats.
    """
    files = deliveries.filter(is_monthly_path("file_path")).select(F.col("file_path").alias("file"))
    if distinct:
        files = files.distinct()
    return files.withColumns({"year": file_year("file"), "month": file_month("file")})


def latest_deliveries(deliveries: DataFrame, monthly_only: bool = True) -> DataFrame:
    """One row per path: its latest delivery (largest ``delivered_at``, then largest id)."""
    src = deliveries.filter(is_monthly_path("file_path")) if monthly_only else deliveries
    latest = src.groupBy("file_path").agg(
        F.max(F.struct("delivered_at", "delivery_id", "size_bytes", "checksum_sha256")).alias("d")
    )
    return latest.select(
        "file_path",
        F.col("d.delivery_id").alias("delivery_id"),
        F.col("d.delivered_at").alias("delivered_at"),
        F.col("d.size_bytes").alias("size_bytes"),
        F.col("d.checksum_sha256").alias("checksum_sha256"),
    )


def landing_inventory(deliveries: DataFrame) -> DataFrame:
    """Classify every delivered object: monthly, ignored (and why) or badly named.

    ``is_latest`` marks the delivery no later delivery of the same path replaces.
    """
    p = F.col("file_path")
    status = (
        F.when(p.contains("/"), F.lit("ignored_subfolder"))
        .when(~(p.startswith(MONTHLY_PREFIX) & p.endswith(MONTHLY_SUFFIX)), F.lit("ignored_name"))
        .when(~has_period(p), F.lit("bad_name"))
        .otherwise(F.lit("monthly"))
    )
    monthly = status == "monthly"
    last = (
        deliveries.groupBy("file_path")
        .agg(F.max("delivered_at").alias("last_delivered_at"))
    )
    return (
        deliveries.join(last, "file_path", "left")
        .select(
            "delivery_id",
            "file_path",
            status.alias("status"),
            F.when(monthly, _year_text(p).cast("int")).alias("year"),
            F.when(monthly, _month_text(p).cast("int")).alias("month"),
            (F.col("delivered_at") >= F.col("last_delivered_at")).alias("is_latest"),
        )
    )
