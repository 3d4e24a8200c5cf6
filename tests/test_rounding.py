"""Exact half-up percentages, including ties that float rounding gets wrong."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from flagwise.functions.rounding import pct_half_up

# (part, whole, places)
CASES = [
    (1, 3200, 4),  # 0.03125 exactly: half-up gives 0.0313
    (1, 8, 2),  # 12.5
    (201, 20000, 2),  # 1.005 exactly: half-up gives 1.01
    (1, 3, 4),
    (2, 3, 2),
    (0, 7, 4),
    (7, 7, 4),
    (123456789, 987654321, 4),
    (5, 400000, 4),  # 0.00125: half-up gives 0.0013
]


def exact(part: int, whole: int, places: int) -> float:
    q = Fraction(part * 100, whole) * 10**places
    return float((q + Fraction(1, 2)).__floor__()) / 10**places


@pytest.mark.parametrize("part,whole,places", CASES)
def test_half_up_matches_exact_arithmetic(spark, part, whole, places):
    df = spark.createDataFrame([(part, whole)], "p bigint, n bigint")
    got = df.select(pct_half_up("p", "n", places).alias("v")).collect()[0].v
    assert got == exact(part, whole, places)


def test_zero_whole_gives_null_or_the_given_value(spark):
    df = spark.createDataFrame([(0, 0)], "p bigint, n bigint")
    row = df.select(pct_half_up("p", "n", 4).alias("a"), pct_half_up("p", "n", 4, F.lit(0.0)).alias("b")).collect()[0]
    assert row.a is None and row.b == 0.0
