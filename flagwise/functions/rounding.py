"""Exact percentages with half-up rounding.

A double division followed by ``round`` can land on either side of a tie
(1.005 is stored as 1.00499...), and engines break such ties differently.
Reports instead compute ``part / whole * 100`` rounded half-up in exact
integer arithmetic and convert the result to a double once:

    round_half_up(100 * p / n, d) = ((2 * p * 100 * 10^d + n) div (2 * n)) / 10^d

The operands are ``decimal(38, 0)`` and ``div`` is Spark's exact integral
division, so counts far beyond a trillion rows neither overflow nor lose
precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pct_half_up(
    part: Column | str, whole: Column | str, places: int, when_zero: Column | None = None
) -> Column:
    """``part / whole * 100`` rounded half-up to ``places`` decimals, as a double.

    ``when_zero`` is returned when ``whole`` is zero or null (null by default).
    """
    p = _c(part).cast(_WIDE)
    n = _c(whole).cast(_WIDE)
    numerator = p * F.lit(2 * 100 * 10**places).cast(_WIDE) + n
    denominator = F.lit(2).cast(_WIDE) * n
    # Counts are non-negative, so truncating division is a floor here.
    quotient = F.call_function("div", numerator, F.when(n > 0, denominator))
    value = quotient.cast("double") / F.lit(float(10**places))
    fallback = when_zero if when_zero is not None else F.lit(None).cast("double")
    return F.when(n.isNull() | (n == 0), fallback).otherwise(value)
