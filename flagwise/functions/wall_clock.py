"""Arithmetic on wall-clock times. They have no zone, so the session's time zone must play no part."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_START = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros(column: str) -> Column:
    """Microseconds from the start of 1970 to the time in ``column``."""
    return F.expr(f"timestampdiff(MICROSECOND, {_START}, `{column}`)")


def at_minute(column: str) -> Column:
    """The time ``column`` minutes after the start of 1970."""
    return F.expr(f"timestampadd(MINUTE, CAST(`{column}` AS INT), {_START})")
