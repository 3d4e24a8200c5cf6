"""DuckDB SQL stating what each audit job in ``audit_jobs`` returns.

Each constant states, over the raw tables registered as views under their
table names, what the job of the same name returns. The tests run both and
compare the results, so a misreading of a rule has to be made twice, in two
languages, to go unnoticed.
"""

# Monthly rows with file year and month taken from the name.
MONTHLY_TRIPS_CTE = r"""
m AS (
  SELECT *,
    CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS year,
    CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) AS month
  FROM trip_records
  WHERE strpos(source_file, '/') = 0
    AND starts_with(source_file, 'yellow_tripdata_')
    AND ends_with(source_file, '.parquet')
)"""

# Monthly rows with the thirteen flags.
FLAGGED_TRIPS_CTE = (
    MONTHLY_TRIPS_CTE
    + r""",
v AS (
  SELECT *,
    TRY_CAST(VendorID AS DOUBLE) AS v_vendor,
    TRY_CAST(passenger_count AS DOUBLE) AS v_pc,
    TRY_CAST(RatecodeID AS DOUBLE) AS v_rate,
    TRY_CAST(PULocationID AS DOUBLE) AS v_pu,
    TRY_CAST(DOLocationID AS DOUBLE) AS v_do,
    CASE year
      WHEN 2021 THEN DATE '2021-11-07' WHEN 2022 THEN DATE '2022-11-06'
      WHEN 2023 THEN DATE '2023-11-05' WHEN 2024 THEN DATE '2024-11-03'
      WHEN 2025 THEN DATE '2025-11-02' END AS fallback
  FROM m
),
g AS (
  SELECT *,
    coalesce(fare_amount < 0 OR total_amount < 0, false) AS flag_negative_money,
    (RatecodeID IS NULL AND passenger_count IS NULL AND store_and_fwd_flag IS NULL) AS flag_null_pattern,
    NOT coalesce(v_vendor IN (1, 2, 6, 7), false) AS flag_invalid_vendor_id,
    NOT coalesce(v_pc BETWEEN 1 AND 6 AND v_pc = floor(v_pc), false) AS flag_invalid_passenger_count,
    NOT coalesce(v_rate IN (1, 2, 3, 4, 5, 6, 99), false) AS flag_invalid_ratecode_id,
    NOT coalesce(v_pu BETWEEN 1 AND 265 AND v_pu = floor(v_pu), false) AS flag_invalid_pu_location_id,
    NOT coalesce(v_do BETWEEN 1 AND 265 AND v_do = floor(v_do), false) AS flag_invalid_do_location_id,
    coalesce(tpep_pickup_datetime = tpep_dropoff_datetime, false) AS flag_equal_time,
    coalesce(tpep_pickup_datetime > tpep_dropoff_datetime, false) AS flag_reverse_time,
    coalesce(tpep_pickup_datetime > tpep_dropoff_datetime
      AND CAST(tpep_pickup_datetime AS DATE) = fallback
      AND CAST(tpep_dropoff_datetime AS DATE) = fallback
      AND hour(tpep_pickup_datetime) = 1 AND hour(tpep_dropoff_datetime) = 1, false) AS flag_dst_fallback
  FROM v
),
f AS (
  SELECT *,
    (flag_invalid_pu_location_id OR flag_invalid_do_location_id) AS flag_invalid_location_id,
    (flag_reverse_time AND NOT flag_dst_fallback) AS flag_reverse_time_non_dst,
    (flag_negative_money OR flag_null_pattern OR flag_invalid_vendor_id OR flag_invalid_passenger_count
      OR flag_invalid_ratecode_id OR flag_invalid_pu_location_id OR flag_invalid_do_location_id
      OR flag_equal_time OR flag_reverse_time) AS flag_any
  FROM g
)"""
)

# Distinct monthly files of the landing log.
FILE_LIST_CTE = r"""
files AS (
  SELECT DISTINCT file_path AS file,
    CAST(regexp_extract(file_path, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS year
  FROM file_deliveries
  WHERE strpos(file_path, '/') = 0
    AND starts_with(file_path, 'yellow_tripdata_')
    AND ends_with(file_path, '.parquet')
)"""

FLAG_ORDER = (
    "flag_negative_money",
    "flag_null_pattern",
    "flag_invalid_vendor_id",
    "flag_invalid_passenger_count",
    "flag_invalid_ratecode_id",
    "flag_invalid_location_id",
    "flag_equal_time",
    "flag_reverse_time",
    "flag_invalid_pu_location_id",
    "flag_invalid_do_location_id",
    "flag_dst_fallback",
    "flag_reverse_time_non_dst",
    "flag_any",
)

_COUNTS = ",\n  ".join(f"CAST(count_if({c}) AS BIGINT) AS {c}" for c in FLAG_ORDER)
_ZERO_FILLED = ",\n  ".join(f"CAST(coalesce(c.{c}, 0) AS BIGINT) AS {c}" for c in FLAG_ORDER)


def _pct(part: str, whole: str, places: int, zero: str = "NULL") -> str:
    """Exact half-up percentage, the same integer formula the jobs use."""
    scale = 2 * 100 * 10**places
    return (
        f"CASE WHEN coalesce({whole}, 0) = 0 THEN {zero} ELSE "
        f"CAST((CAST({part} AS HUGEINT) * {scale} + {whole}) // (2 * CAST({whole} AS HUGEINT)) AS DOUBLE)"
        f" / {float(10**places)} END"
    )


# Rows and flag counts per monthly file; zero-row files from the landing log included.
PER_FILE_SUMMARY = f"""
WITH {FLAGGED_TRIPS_CTE},
{FILE_LIST_CTE.strip()},
c AS (SELECT source_file AS file, year, CAST(count(*) AS BIGINT) AS rows,
  {_COUNTS}
  FROM f GROUP BY source_file, year)
SELECT coalesce(files.file, c.file) AS file, CAST(coalesce(c.year, files.year) AS INTEGER) AS year,
  CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
  {_ZERO_FILLED}
FROM files FULL OUTER JOIN c ON files.file = c.file
"""

# Total rows and every flag count.
DATASET_TOTALS = f"""
WITH {FLAGGED_TRIPS_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows,
  {_COUNTS}
FROM f
"""

# Rows, flagged rows and flagged share per file year.
PER_YEAR_SUMMARY = f"""
WITH p AS ({PER_FILE_SUMMARY}),
y AS (SELECT year, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(flag_any) AS BIGINT) AS flagged FROM p GROUP BY year)
SELECT CAST(year AS INTEGER) AS year, rows, flagged, {_pct('flagged', 'rows', 4)} AS flagged_pct FROM y
"""

# Nine overlapping categories with counts, shares and handling text.
CATEGORY_SUMMARY = f"""
WITH t AS ({DATASET_TOTALS}),
cats(ord, category, suffix) AS (VALUES
  (1, 'null_pattern', 'structured missingness'),
  (2, 'invalid_vendor_id', 'invalid provider code'),
  (3, 'invalid_passenger_count', 'invalid passenger count'),
  (4, 'invalid_ratecode_id', 'invalid rate code'),
  (5, 'invalid_location_id', 'invalid taxi zone reference'),
  (6, 'negative_money', 'vendor-specific monetary pattern'),
  (7, 'equal_time', 'structured timestamp anomaly'),
  (8, 'reverse_time_dst_like', 'DST-like time ambiguity'),
  (9, 'reverse_time_non_dst', 'structured non-DST time anomaly')),
x AS (
  SELECT ord, category, suffix, t.rows AS total,
    CASE category
      WHEN 'null_pattern' THEN flag_null_pattern
      WHEN 'invalid_vendor_id' THEN flag_invalid_vendor_id
      WHEN 'invalid_passenger_count' THEN flag_invalid_passenger_count
      WHEN 'invalid_ratecode_id' THEN flag_invalid_ratecode_id
      WHEN 'invalid_location_id' THEN flag_invalid_location_id
      WHEN 'negative_money' THEN flag_negative_money
      WHEN 'equal_time' THEN flag_equal_time
      WHEN 'reverse_time_dst_like' THEN flag_dst_fallback
      ELSE flag_reverse_time_non_dst END AS n
  FROM cats, t)
SELECT category, CAST(n AS BIGINT) AS rows, {_pct('n', 'total', 4, '0.0')} AS pct_of_dataset,
  'keep + flag as ' || suffix AS recommended_handling
FROM x ORDER BY ord
"""

# Flagged and clean rows with shares.
CLEAN_VS_FLAGGED = f"""
WITH t AS ({DATASET_TOTALS}),
x AS (SELECT 1 AS ord, 'flagged_rows' AS category, flag_any AS n, rows AS total FROM t
      UNION ALL SELECT 2, 'clean_rows', rows - flag_any, rows FROM t)
SELECT category, CAST(n AS BIGINT) AS rows, {_pct('n', 'total', 4, '0.0')} AS pct_of_dataset FROM x ORDER BY ord
"""

# One-row overview of the run.
RUN_SUMMARY = f"""
WITH p AS ({PER_FILE_SUMMARY}),
a AS (SELECT CAST(count(*) AS BIGINT) AS files, CAST(min(year) AS INTEGER) AS first_year,
  CAST(max(year) AS INTEGER) AS last_year, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows,
  CAST(coalesce(sum(flag_any), 0) AS BIGINT) AS flagged_rows FROM p)
SELECT files, first_year, last_year, rows, flagged_rows, {_pct('flagged_rows', 'rows', 4, '0.0')} AS flagged_pct,
  CAST(rows - flagged_rows AS BIGINT) AS clean_rows, {_pct('rows - flagged_rows', 'rows', 4, '0.0')} AS clean_pct
FROM a
"""

# The ten files with the highest flagged share.
WORST_FILES_TOP10 = f"""
WITH {FLAGGED_TRIPS_CTE},
c AS (SELECT source_file AS file, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(flag_any) AS BIGINT) AS flagged
      FROM f GROUP BY source_file),
r AS (SELECT *, row_number() OVER (ORDER BY CAST(flagged AS DOUBLE) / rows DESC, file) AS rnk FROM c)
SELECT CAST(rnk AS INTEGER) AS rank, file, rows, flagged, {_pct('flagged', 'rows', 4)} AS flagged_pct
FROM r WHERE rnk <= 10
"""

TRIP_COLUMNS = (
    "source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, "
    "tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, "
    "cbd_congestion_fee"
)


def _rule(cols: str, flag: str) -> str:
    return f"WITH {FLAGGED_TRIPS_CTE}\nSELECT {cols}, {flag} FROM f\n"


# One row per monthly row with the listed columns and one flag.
FLAG_NEGATIVE_MONEY = _rule("source_file, fare_amount, total_amount", "flag_negative_money")
FLAG_NULL_PATTERN = _rule("source_file, passenger_count, RatecodeID, store_and_fwd_flag", "flag_null_pattern")
FLAG_INVALID_VENDOR_ID = _rule("source_file, VendorID", "flag_invalid_vendor_id")
FLAG_INVALID_PASSENGER_COUNT = _rule("source_file, passenger_count", "flag_invalid_passenger_count")
FLAG_INVALID_RATECODE_ID = _rule("source_file, RatecodeID", "flag_invalid_ratecode_id")
FLAG_INVALID_PU_LOCATION_ID = _rule("source_file, PULocationID", "flag_invalid_pu_location_id")
FLAG_INVALID_DO_LOCATION_ID = _rule("source_file, DOLocationID", "flag_invalid_do_location_id")
FLAG_INVALID_LOCATION_ID = _rule("source_file, PULocationID, DOLocationID", "flag_invalid_location_id")
FLAG_EQUAL_TIME = _rule("source_file, tpep_pickup_datetime, tpep_dropoff_datetime", "flag_equal_time")
FLAG_REVERSE_TIME = _rule("source_file, tpep_pickup_datetime, tpep_dropoff_datetime", "flag_reverse_time")
FLAG_DST_FALLBACK = _rule(
    "source_file, year, tpep_pickup_datetime, tpep_dropoff_datetime", "flag_dst_fallback"
)
FLAG_REVERSE_TIME_NON_DST = _rule(
    "source_file, year, tpep_pickup_datetime, tpep_dropoff_datetime", "flag_reverse_time_non_dst"
)
FLAG_ANY = _rule(
    "source_file, VendorID, passenger_count, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, "
    "fare_amount, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime",
    "flag_any",
)

# Reversed trips in hour 1 of the file year's fallback date.
DST_FALLBACK_TRIPS = f"""
WITH {FLAGGED_TRIPS_CTE}
SELECT source_file, year, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime FROM f WHERE flag_dst_fallback
"""

# All monthly rows, unchanged.
SCAN_MONTHLY_FILES = f"WITH {MONTHLY_TRIPS_CTE}\nSELECT {TRIP_COLUMNS} FROM m\n"

# File, year and month of each monthly row.
FILE_LINEAGE = f"WITH {MONTHLY_TRIPS_CTE}\nSELECT source_file, year, month FROM m\n"

# Monthly rows with no main flag.
CLEAN_TRIP_VIEW = f"WITH {FLAGGED_TRIPS_CTE}\nSELECT {TRIP_COLUMNS}, year, month FROM f WHERE NOT flag_any\n"

_EVIDENCE = """
  CASE WHEN flag_invalid_vendor_id THEN v_vendor END AS raw_invalid_VendorID,
  CASE WHEN flag_invalid_passenger_count THEN v_pc END AS raw_invalid_passenger_count,
  CASE WHEN flag_invalid_ratecode_id THEN v_rate END AS raw_invalid_RatecodeID,
  CASE WHEN flag_invalid_pu_location_id THEN v_pu END AS raw_invalid_PULocationID,
  CASE WHEN flag_invalid_do_location_id THEN v_do END AS raw_invalid_DOLocationID"""

# Raw codes with the raw value of each invalid one.
KEEP_INVALID_EVIDENCE = f"""
WITH {FLAGGED_TRIPS_CTE}
SELECT source_file, VendorID, passenger_count, RatecodeID, PULocationID, DOLocationID,{_EVIDENCE}
FROM f
"""

_NARROWED = """
  CASE WHEN v_vendor > -1 AND v_vendor < 256 THEN CAST(trunc(v_vendor) AS SMALLINT) END AS VendorID,
  CASE WHEN v_pc > -1 AND v_pc < 256 THEN CAST(trunc(v_pc) AS SMALLINT) END AS passenger_count,
  CASE WHEN v_rate > -1 AND v_rate < 256 THEN CAST(trunc(v_rate) AS SMALLINT) END AS RatecodeID,
  CASE WHEN v_pu > -1 AND v_pu < 65536 THEN CAST(trunc(v_pu) AS INTEGER) END AS PULocationID,
  CASE WHEN v_do > -1 AND v_do < 65536 THEN CAST(trunc(v_do) AS INTEGER) END AS DOLocationID"""

# The five codes in compact integer types.
NARROW_CODE_TYPES = f"""
WITH {FLAGGED_TRIPS_CTE}
SELECT source_file,{_NARROWED}
FROM f
"""

# Every monthly row with flags, evidence and narrowed codes.
FLAGGED_TRIP_EXPORT = f"""
WITH {FLAGGED_TRIPS_CTE},
n AS (SELECT *,{_NARROWED.replace(" AS VendorID", " AS n_vendor").replace(" AS passenger_count", " AS n_pc")
      .replace(" AS RatecodeID", " AS n_rate").replace(" AS PULocationID", " AS n_pu")
      .replace(" AS DOLocationID", " AS n_do")},{_EVIDENCE} FROM f)
SELECT source_file, n_vendor AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, n_pc AS passenger_count,
  trip_distance, n_rate AS RatecodeID, store_and_fwd_flag, n_pu AS PULocationID, n_do AS DOLocationID,
  payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  congestion_surcharge, airport_fee, cbd_congestion_fee, year, month,
  {", ".join(FLAG_ORDER)},
  raw_invalid_VendorID, raw_invalid_passenger_count, raw_invalid_RatecodeID, raw_invalid_PULocationID,
  raw_invalid_DOLocationID
FROM n
"""

# Per-file counts of files with rows (what a stream over the trip rows sees).
FILE_COUNTS_OF_ROWS = f"""
WITH {FLAGGED_TRIPS_CTE}
SELECT source_file AS file, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows,
  {_COUNTS}
FROM f GROUP BY source_file, year
"""

# Monthly rows with file year, month and flag_any.
ROWS_WITH_FLAG_ANY = f"WITH {FLAGGED_TRIPS_CTE}\nSELECT {TRIP_COLUMNS}, year, month, flag_any FROM f\n"
