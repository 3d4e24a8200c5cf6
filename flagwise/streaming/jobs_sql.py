"""DuckDB SQL for the streaming jobs: their final state after the
whole trip table has streamed in equals these batch queries."""

from flagwise.plans.audit_sql import FILE_COUNTS_OF_ROWS, ROWS_WITH_FLAG_ANY
from flagwise.plans.diagnostic_sql import NULL_PATTERN_COUNTS_BY_YEAR_VENDOR

STREAMING_TRIP_AUDIT = FILE_COUNTS_OF_ROWS
STREAMING_FLAGGED_SINK = ROWS_WITH_FLAG_ANY
STREAMING_NULL_PATTERN_BY_VENDOR = NULL_PATTERN_COUNTS_BY_YEAR_VENDOR
