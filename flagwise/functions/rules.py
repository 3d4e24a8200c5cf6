"""The trip-record rule profile: domain constants and flag names.

Everything the trip rules need is data here, so a different feed can reuse
the same checks and reports with another profile.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Provider codes of the yellow-taxi feed that are valid.
VALID_VENDOR_IDS = (1, 2, 6, 7)
# Rate codes that are valid; 99 means "unknown" but is an allowed code.
VALID_RATECODE_IDS = (1, 2, 3, 4, 5, 6, 99)
# Inclusive range of a valid passenger count.
PASSENGER_COUNT_RANGE = (1, 6)
# Inclusive range of taxi zone ids; 264 and 265 are placeholders but valid.
TAXI_ZONE_RANGE = (1, 265)

# Clock-fallback date (end of daylight saving time, New York) per file year.
# Deliberately an explicit table: a year without an entry has no fallback date,
# so its reversed trips are never read as clock-change trips.
DST_FALLBACK_DATES = {
    2021: dt.date(2021, 11, 7),
    2022: dt.date(2022, 11, 6),
    2023: dt.date(2023, 11, 5),
    2024: dt.date(2024, 11, 3),
    2025: dt.date(2025, 11, 2),
}

# The eight main rules; a row is "flagged" when any of them holds.
MAIN_FLAGS = (
    "flag_negative_money",
    "flag_null_pattern",
    "flag_invalid_vendor_id",
    "flag_invalid_passenger_count",
    "flag_invalid_ratecode_id",
    "flag_invalid_location_id",
    "flag_equal_time",
    "flag_reverse_time",
)

# Sub-flags that refine a main rule and are reported but never re-added to flag_any.
SUB_FLAGS = (
    "flag_invalid_pu_location_id",
    "flag_invalid_do_location_id",
    "flag_dst_fallback",
    "flag_reverse_time_non_dst",
)

ROLLUP_FLAG = "flag_any"

# All thirteen flags in report order.
REPORT_FLAGS = MAIN_FLAGS + SUB_FLAGS + (ROLLUP_FLAG,)

# Code columns that get evidence columns and compact storage types.
CODE_COLUMNS = ("VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID")

# Category report: (category, flag counted, handling suffix after "keep + flag as ").
CATEGORIES = (
    ("null_pattern", "flag_null_pattern", "structured missingness"),
    ("invalid_vendor_id", "flag_invalid_vendor_id", "invalid provider code"),
    ("invalid_passenger_count", "flag_invalid_passenger_count", "invalid passenger count"),
    ("invalid_ratecode_id", "flag_invalid_ratecode_id", "invalid rate code"),
    ("invalid_location_id", "flag_invalid_location_id", "invalid taxi zone reference"),
    ("negative_money", "flag_negative_money", "vendor-specific monetary pattern"),
    ("equal_time", "flag_equal_time", "structured timestamp anomaly"),
    ("reverse_time_dst_like", "flag_dst_fallback", "DST-like time ambiguity"),
    ("reverse_time_non_dst", "flag_reverse_time_non_dst", "structured non-DST time anomaly"),
)
HANDLING_PREFIX = "keep + flag as "


@dataclass(frozen=True)
class TripRules:
    """Column names and constants of one rule profile; every field can be overridden."""

    vendor: str = "VendorID"
    passenger_count: str = "passenger_count"
    ratecode: str = "RatecodeID"
    store_and_fwd: str = "store_and_fwd_flag"
    pu_location: str = "PULocationID"
    do_location: str = "DOLocationID"
    fare: str = "fare_amount"
    total: str = "total_amount"
    pickup: str = "tpep_pickup_datetime"
    dropoff: str = "tpep_dropoff_datetime"
    valid_vendor_ids: tuple[int, ...] = VALID_VENDOR_IDS
    valid_ratecode_ids: tuple[int, ...] = VALID_RATECODE_IDS
    passenger_range: tuple[int, int] = PASSENGER_COUNT_RANGE
    zone_range: tuple[int, int] = TAXI_ZONE_RANGE
    dst_fallback_dates: dict[int, dt.date] = field(default_factory=lambda: dict(DST_FALLBACK_DATES))


TRIP_RULES = TripRules()
