"""DuckDB SQL stating what each job in ``diagnostic_jobs`` returns, used by the tests.

Approximate jobs (fare quantiles, distinct routes) have no entry: their
tests compare them with exact answers within the stated error instead.
"""

from flagwise.plans.audit_sql import FLAGGED_TRIPS_CTE, MONTHLY_TRIPS_CTE, _pct

_MAIN = (
    "flag_negative_money",
    "flag_null_pattern",
    "flag_invalid_vendor_id",
    "flag_invalid_passenger_count",
    "flag_invalid_ratecode_id",
    "flag_invalid_location_id",
    "flag_equal_time",
    "flag_reverse_time",
)

_NULL_PATTERN = "(passenger_count IS NULL AND RatecodeID IS NULL AND store_and_fwd_flag IS NULL)"

# Joint missingness per file year and provider.
NULL_PATTERN_VENDOR_DIAGNOSTIC = f"""
WITH {MONTHLY_TRIPS_CTE},
c AS (SELECT year, CAST(VendorID AS BIGINT) AS VendorID, CAST(count(*) AS BIGINT) AS rows,
      CAST(count_if({_NULL_PATTERN}) AS BIGINT) AS null_pattern_rows FROM m GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, VendorID, rows, null_pattern_rows,
  {_pct('null_pattern_rows', 'rows', 2)} AS null_pct_within_vendor FROM c
"""

# Provider codes per file year, 'null' first.
VENDORS_BY_YEAR = f"""
WITH {MONTHLY_TRIPS_CTE},
d AS (SELECT DISTINCT year, CAST(VendorID AS BIGINT) AS v FROM m),
y AS (SELECT year, bool_or(v IS NULL) AS has_null,
      string_agg(CAST(v AS VARCHAR), ',' ORDER BY v) FILTER (WHERE v IS NOT NULL) AS listed FROM d GROUP BY year)
SELECT CAST(year AS INTEGER) AS year,
  CASE WHEN has_null AND listed IS NOT NULL THEN 'null,' || listed WHEN has_null THEN 'null' ELSE listed END AS vendors
FROM y
"""

# Each provider's share of all jointly-missing rows.
NULL_PATTERN_VENDOR_SHARE = f"""
WITH {MONTHLY_TRIPS_CTE},
c AS (SELECT CAST(VendorID AS BIGINT) AS VendorID, CAST(count_if({_NULL_PATTERN}) AS BIGINT) AS null_pattern_rows
      FROM m GROUP BY 1),
t AS (SELECT *, sum(null_pattern_rows) OVER () AS total FROM c)
SELECT VendorID, null_pattern_rows, {_pct('null_pattern_rows', 'total', 2)} AS pct_of_all_null_pattern FROM t
"""

# Joint missingness per file month and provider.
NULL_PATTERN_BY_VENDOR_MONTH = f"""
WITH {MONTHLY_TRIPS_CTE}
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(VendorID AS BIGINT) AS VendorID,
  CAST(count(*) AS BIGINT) AS rows, CAST(count_if({_NULL_PATTERN}) AS BIGINT) AS null_pattern_rows
FROM m GROUP BY 1, 2, 3
"""

# Main flag counts per file year and provider.
VENDOR_YEAR_FLAG_MATRIX = f"""
WITH {FLAGGED_TRIPS_CTE}
SELECT CAST(year AS INTEGER) AS year, CAST(VendorID AS BIGINT) AS VendorID, CAST(count(*) AS BIGINT) AS rows,
  {", ".join(f"CAST(count_if({c}) AS BIGINT) AS {c}" for c in _MAIN)},
  CAST(count_if(flag_any) AS BIGINT) AS flag_any
FROM f GROUP BY 1, 2
"""

# First and last file, files and rows per provider.
VENDOR_FIRST_LAST_SEEN = f"""
WITH {MONTHLY_TRIPS_CTE}
SELECT CAST(VendorID AS BIGINT) AS VendorID, min(source_file) AS first_file, max(source_file) AS last_file,
  CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows
FROM m GROUP BY 1
"""

# Negative money per provider and payment type.
NEGATIVE_MONEY_BY_VENDOR_PAYMENT = f"""
WITH {FLAGGED_TRIPS_CTE},
c AS (SELECT CAST(VendorID AS BIGINT) AS VendorID, CAST(payment_type AS BIGINT) AS payment_type,
      CAST(count(*) AS BIGINT) AS rows, CAST(count_if(flag_negative_money) AS BIGINT) AS negative_rows
      FROM f GROUP BY 1, 2)
SELECT VendorID, payment_type, rows, negative_rows, {_pct('negative_rows', 'rows', 4)} AS negative_pct FROM c
"""

# Trailing three-month flagged share per provider.
ROLLING_FLAGGED_SHARE_BY_VENDOR = f"""
WITH {FLAGGED_TRIPS_CTE},
c AS (SELECT CAST(VendorID AS BIGINT) AS VendorID, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
      CAST(count(*) AS BIGINT) AS rows, CAST(count_if(flag_any) AS BIGINT) AS flagged FROM f GROUP BY 1, 2, 3),
w AS (SELECT *,
  sum(flagged) OVER (PARTITION BY VendorID ORDER BY year * 12 + month RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS sf,
  sum(rows) OVER (PARTITION BY VendorID ORDER BY year * 12 + month RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS sr
  FROM c)
SELECT VendorID, year, month, rows, flagged, {_pct('sf', 'sr', 4)} AS rolling_pct FROM w
"""

# Distinct raw provider and rate codes with validity.
CHECK_CODE_SET = f"""
WITH {MONTHLY_TRIPS_CTE},
s AS (SELECT 'VendorID' AS "column", TRY_CAST(VendorID AS DOUBLE) AS value FROM m
      UNION ALL SELECT 'RatecodeID', TRY_CAST(RatecodeID AS DOUBLE) FROM m)
SELECT "column", value, CAST(count(*) AS BIGINT) AS rows,
  coalesce(CASE WHEN "column" = 'VendorID' THEN value IN (1, 2, 6, 7)
                ELSE value IN (1, 2, 3, 4, 5, 6, 99) END, false) AS is_valid
FROM s GROUP BY 1, 2
"""

# Distinct raw passenger counts and zones with range check.
CHECK_WHOLE_RANGE = f"""
WITH {MONTHLY_TRIPS_CTE},
s AS (SELECT 'passenger_count' AS "column", TRY_CAST(passenger_count AS DOUBLE) AS value FROM m
      UNION ALL SELECT 'PULocationID', TRY_CAST(PULocationID AS DOUBLE) FROM m
      UNION ALL SELECT 'DOLocationID', TRY_CAST(DOLocationID AS DOUBLE) FROM m)
SELECT "column", value, CAST(count(*) AS BIGINT) AS rows,
  coalesce(value = floor(value) AND NOT isinf(value) AND
    CASE WHEN "column" = 'passenger_count' THEN value BETWEEN 1 AND 6 ELSE value BETWEEN 1 AND 265 END, false)
    AS in_range
FROM s GROUP BY 1, 2
"""

# Invalid raw code values with rows and file span.
INVALID_CODE_VALUE_COUNTS = f"""
WITH {FLAGGED_TRIPS_CTE},
s AS (SELECT 'VendorID' AS "column", v_vendor AS value, source_file FROM f WHERE flag_invalid_vendor_id
      UNION ALL SELECT 'passenger_count', v_pc, source_file FROM f WHERE flag_invalid_passenger_count
      UNION ALL SELECT 'RatecodeID', v_rate, source_file FROM f WHERE flag_invalid_ratecode_id
      UNION ALL SELECT 'PULocationID', v_pu, source_file FROM f WHERE flag_invalid_pu_location_id
      UNION ALL SELECT 'DOLocationID', v_do, source_file FROM f WHERE flag_invalid_do_location_id)
SELECT "column", value, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
  min(source_file) AS first_file, max(source_file) AS last_file
FROM s GROUP BY 1, 2
"""

# Raw store-and-forward values.
STORE_AND_FWD_VALUE_PROFILE = f"""
WITH {MONTHLY_TRIPS_CTE}
SELECT store_and_fwd_flag AS value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(length(store_and_fwd_flag) AS INTEGER) AS length
FROM m GROUP BY 1
"""

_PROFILED = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Null counts per file and column.
COLUMN_NULL_PROFILE = f"""
WITH {MONTHLY_TRIPS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT source_file AS file, '{c}' AS \"column\", CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS nulls FROM m GROUP BY source_file"
    for c in _PROFILED
)

# Exact repeated rows per file.
DUPLICATE_RECORDS_BY_FILE = f"""
WITH {MONTHLY_TRIPS_CTE},
d AS (SELECT source_file, count(*) AS copies FROM m GROUP BY ALL_COLUMNS)
SELECT source_file AS file, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows, CAST(max(copies) AS BIGINT) AS max_copies
FROM d GROUP BY source_file
""".replace(
    "GROUP BY ALL_COLUMNS",
    "GROUP BY source_file, " + ", ".join(_PROFILED),
)

# Pickups before, after or outside the file month.
FILE_MONTH_MISMATCH = f"""
WITH {MONTHLY_TRIPS_CTE}
SELECT source_file AS file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime < make_timestamp(year, month, 1, 0, 0, 0)) AS BIGINT)
    AS earlier_rows,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime >= make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH)
    AS BIGINT)
    AS later_rows,
  CAST(count_if(tpep_pickup_datetime IS NULL) AS BIGINT) AS null_pickup_rows
FROM m GROUP BY source_file
"""

# Rows and flags by calendar month of pickup.
PICKUP_MONTH_FLAG_TREND = f"""
WITH {FLAGGED_TRIPS_CTE}
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(flag_any) AS BIGINT) AS flagged, CAST(count_if(flag_null_pattern) AS BIGINT) AS null_pattern
FROM f GROUP BY 1, 2
"""

# Time anomalies by pickup hour.
FLAG_RATE_BY_PICKUP_HOUR = f"""
WITH {MONTHLY_TRIPS_CTE}
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime = tpep_dropoff_datetime) AS BIGINT) AS equal_time,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime > tpep_dropoff_datetime) AS BIGINT) AS reverse_time
FROM m GROUP BY 1
"""

_SHORT = [c.removeprefix("flag_") for c in _MAIN]

# Pairwise co-occurrence of main flags.
FLAG_COOCCURRENCE = f"""
WITH {FLAGGED_TRIPS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{sa}' AS flag_a, '{sb}' AS flag_b, CAST(count_if({a} AND {b}) AS BIGINT) AS rows FROM f"
    for sa, a in zip(_SHORT, _MAIN)
    for sb, b in zip(_SHORT, _MAIN)
)

# Row counts per combination of main flags on flagged rows.
FLAG_COMBINATION_COUNTS = f"""
WITH {FLAGGED_TRIPS_CTE}
SELECT {", ".join(_MAIN)}, CAST(count(*) AS BIGINT) AS rows FROM f WHERE flag_any GROUP BY ALL
"""

# Per year and flag: count and change from the previous year present.
YEAR_OVER_YEAR_FLAG_CHANGE = f"""
WITH {FLAGGED_TRIPS_CTE},
long AS (
  {" UNION ALL ".join(f"SELECT year, '{c}' AS flag, CAST(count_if({c}) AS BIGINT) AS rows FROM f GROUP BY year"
                      for c in _MAIN + ("flag_any",))}),
w AS (SELECT *, lag(rows) OVER (PARTITION BY flag ORDER BY year) AS prev_rows FROM long)
SELECT CAST(year AS INTEGER) AS year, flag, rows, prev_rows, rows - prev_rows AS change FROM w
"""

# Flagged share per pickup zone with its names.
FLAG_RATE_BY_PICKUP_ZONE = f"""
WITH {FLAGGED_TRIPS_CTE},
c AS (SELECT CAST(PULocationID AS BIGINT) AS PULocationID, CAST(count(*) AS BIGINT) AS rows,
      CAST(count_if(flag_any) AS BIGINT) AS flagged FROM f GROUP BY 1)
SELECT c.PULocationID, z.borough, z.zone, c.rows, c.flagged, {_pct('c.flagged', 'c.rows', 4)} AS flagged_pct
FROM c LEFT JOIN taxi_zones z ON z.location_id = c.PULocationID
"""

# Zone ids unknown to the zone table.
ZONE_LOOKUP_VALIDATION = f"""
WITH {MONTHLY_TRIPS_CTE},
s AS (SELECT 'pickup' AS side, CAST(PULocationID AS BIGINT) AS value, source_file FROM m
      UNION ALL SELECT 'dropoff', CAST(DOLocationID AS BIGINT), source_file FROM m)
SELECT side, value, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM s WHERE value IS NULL OR value NOT IN (SELECT location_id FROM taxi_zones)
GROUP BY 1, 2
"""

# Trips and flagged trips per borough pair.
BOROUGH_FLOW_FLAGS = f"""
WITH {FLAGGED_TRIPS_CTE}
SELECT pz.borough AS pu_borough, dz.borough AS do_borough, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(flag_any) AS BIGINT) AS flagged
FROM f LEFT JOIN taxi_zones pz ON pz.location_id = f.PULocationID
       LEFT JOIN taxi_zones dz ON dz.location_id = f.DOLocationID
GROUP BY 1, 2
"""

# Joint missingness per file year and provider, counts only.
NULL_PATTERN_COUNTS_BY_YEAR_VENDOR = f"""
WITH {MONTHLY_TRIPS_CTE}
SELECT CAST(year AS INTEGER) AS year, CAST(VendorID AS BIGINT) AS VendorID, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if({_NULL_PATTERN}) AS BIGINT) AS null_pattern_rows
FROM m GROUP BY 1, 2
"""
