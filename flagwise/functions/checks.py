"""Reusable column checks.

Both checks cast leniently to double first, so integer, floating and
numeric-string columns behave alike. Null, NaN, infinite, fractional and
unparseable values all fail, and neither check ever returns null: a quality
flag must be a plain true or false.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: Column | str) -> Column:
    """Lenient cast to double: values that do not parse become null instead of raising."""
    return _col(c).try_cast("double")


def is_whole(v: Column) -> Column:
    """True for finite whole numbers; ``v % 1`` keeps NaN as NaN, unlike ``floor``."""
    return v % F.lit(1.0) == F.lit(0.0)


def in_code_set(c: Column | str, codes: Iterable[int | float], integral: bool = False) -> Column:
    """Value is a whole number in the allowed code list (never null).

    ``integral`` says the column already has an integer type, so the value is
    compared as it is, without a cast.
    """
    if integral:
        return F.coalesce(_col(c).isin([int(x) for x in codes]), F.lit(False))
    v = as_double(c)
    return F.coalesce(v.isin([float(x) for x in codes]), F.lit(False))


def whole_in_range(c: Column | str, lo: int | float, hi: int | float, integral: bool = False) -> Column:
    """Value is a whole number inside the inclusive range [lo, hi] (never null).

    For a column of integer type (``integral``) only the range is tested.
    """
    if integral:
        x = _col(c)
        return F.coalesce((x >= F.lit(int(lo))) & (x <= F.lit(int(hi))), F.lit(False))
    v = as_double(c)
    inside = (v >= F.lit(float(lo))) & (v <= F.lit(float(hi))) & is_whole(v)
    return F.coalesce(inside, F.lit(False))


def any_of(columns: Iterable[Column | str]) -> Column:
    """Row-wise OR of boolean columns, with nulls read as false."""
    out = F.lit(False)
    for c in columns:
        out = out | F.coalesce(_col(c), F.lit(False))
    return out
