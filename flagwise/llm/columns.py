"""Small column helpers for text rules that stay inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also when ``use`` reads it for every array element."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """What stands between ASCII white space."""
    return F.filter(F.split(text, WHITE), lambda w: w != "")


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")
