"""DuckDB SQL stating what each job in ``schema_jobs`` returns, used by the tests."""

_MONTHLY = "strpos(file_path, '/') = 0 AND starts_with(file_path, 'yellow_tripdata_') AND ends_with(file_path, '.parquet')"

# Footer rows of each monthly file's latest delivery.
FOOTERS_CTE = f"""
latest AS (
  SELECT file_path, arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id
  FROM file_deliveries WHERE {_MONTHLY} GROUP BY file_path),
fc AS (SELECT DISTINCT delivery_id, position, column_name, type_name FROM file_columns),
ft AS (SELECT l.file_path AS file, CAST(fc.position AS INTEGER) AS position, fc.column_name AS "column",
       fc.type_name AS type FROM latest l JOIN fc USING (delivery_id))"""

# Columns and types per file, baseline marked.
SCHEMA_CATALOG = f"""
WITH {FOOTERS_CTE}
SELECT file, position, "column", type, file = (SELECT min(file) FROM ft) AS is_baseline FROM ft
"""

# Distinct column names in first-seen order.
SCHEMA_COLUMN_UNION = f"""
WITH {FOOTERS_CTE},
firsts AS (SELECT "column", min(file) AS first_file FROM ft GROUP BY 1),
pos AS (SELECT f."column", f.first_file, min(ft.position) AS p FROM firsts f
        JOIN ft ON ft."column" = f."column" AND ft.file = f.first_file GROUP BY 1, 2)
SELECT "column", first_file, CAST(row_number() OVER (ORDER BY first_file, p) - 1 AS INTEGER) AS union_position
FROM pos
"""

# Missing, extra and retyped columns per file.
SCHEMA_DRIFT_REPORT = f"""
WITH {FOOTERS_CTE},
files AS (SELECT file, CAST(count(*) AS INTEGER) AS n_columns FROM ft GROUP BY file),
cols AS (SELECT DISTINCT "column" FROM ft),
base AS (SELECT "column", type FROM ft WHERE file = (SELECT min(file) FROM ft)),
missing AS (SELECT f.file, c."column" FROM files f, cols c
            WHERE NOT EXISTS (SELECT 1 FROM ft WHERE ft.file = f.file AND ft."column" = c."column"))
SELECT m.file, f.n_columns, 'missing' AS kind, m."column", b.type AS baseline_type, CAST(NULL AS VARCHAR) AS file_type
FROM missing m JOIN files f USING (file) LEFT JOIN base b USING ("column")
UNION ALL
SELECT ft.file, f.n_columns, 'extra', ft."column", NULL, ft.type
FROM ft JOIN files f USING (file) WHERE ft."column" NOT IN (SELECT "column" FROM base)
UNION ALL
SELECT ft.file, f.n_columns, 'retyped', ft."column", b.type, ft.type
FROM ft JOIN files f USING (file) JOIN base b USING ("column") WHERE ft.type <> b.type
"""

# Type changes against the previous file holding the column.
SCHEMA_TYPE_CHANGES = f"""
WITH {FOOTERS_CTE},
s AS (SELECT "column", file, type, lag(file) OVER w AS previous_file, lag(type) OVER w AS previous_type
      FROM ft WINDOW w AS (PARTITION BY "column" ORDER BY file))
SELECT "column", file, previous_file, previous_type, type FROM s
WHERE previous_file IS NOT NULL AND type <> previous_type
"""

# Files whose fee column must be renamed.
UNIFY_COLUMN_NAMES = f"""
WITH {FOOTERS_CTE},
s AS (SELECT file, bool_or("column" = 'Airport_fee') AS has_old, bool_or("column" = 'airport_fee') AS has_new
      FROM ft GROUP BY file)
SELECT file, 'Airport_fee' AS from_column, 'airport_fee' AS to_column FROM s WHERE has_old AND NOT has_new
"""

# Optional fee columns each file lacks.
BACKFILL_MISSING_COLUMNS = f"""
WITH {FOOTERS_CTE},
s AS (SELECT file, bool_or("column" IN ('airport_fee', 'Airport_fee')) AS has_fee,
      bool_or("column" = 'cbd_congestion_fee') AS has_cbd FROM ft GROUP BY file)
SELECT file, 'airport_fee' AS "column", 'double' AS added_type FROM s WHERE NOT has_fee
UNION ALL
SELECT file, 'cbd_congestion_fee', 'double' FROM s WHERE NOT has_cbd
"""

# One common type per column.
UNION_DRIFTED_FILES = f"""
WITH {FOOTERS_CTE},
n AS (SELECT CASE WHEN "column" = 'Airport_fee' THEN 'airport_fee' ELSE "column" END AS "column", file, type FROM ft),
g AS (SELECT "column", CAST(count(DISTINCT file) AS BIGINT) AS n_files,
      list_sort(list_distinct(list(type))) AS types FROM n GROUP BY 1)
SELECT "column", n_files, array_to_string(types, ',') AS types_seen,
  CASE
    WHEN len(types) = 1 THEN types[1]
    WHEN list_bool_and(list_transform(types, lambda t: t IN ('int32', 'int64', 'double')))
      THEN CASE WHEN list_contains(types, 'double') THEN 'double'
                WHEN list_contains(types, 'int64') THEN 'int64' ELSE 'int32' END
    WHEN list_bool_and(list_transform(types, lambda t: t IN ('string', 'large_string'))) THEN 'string'
    WHEN list_bool_and(list_transform(types, lambda t: t IN ('timestamp[us]', 'timestamp[ns]'))) THEN 'timestamp[us]'
  END AS unified_type
FROM g
"""

# Every delivered object classified.
LANDING_FILE_INVENTORY = r"""
WITH c AS (
  SELECT delivery_id, file_path, delivered_at,
    CASE WHEN strpos(file_path, '/') > 0 THEN 'ignored_subfolder'
         WHEN NOT (starts_with(file_path, 'yellow_tripdata_') AND ends_with(file_path, '.parquet')) THEN 'ignored_name'
         WHEN NOT regexp_matches(file_path, '\d{4}-\d{2}\.parquet$') THEN 'bad_name'
         ELSE 'monthly' END AS status
  FROM file_deliveries)
SELECT delivery_id, file_path, status,
  CASE WHEN status = 'monthly' THEN CAST(regexp_extract(file_path, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) END AS year,
  CASE WHEN status = 'monthly' THEN CAST(regexp_extract(file_path, '(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) END AS month,
  delivered_at >= max(delivered_at) OVER (PARTITION BY file_path) AS is_latest
FROM c
"""

# Months without a delivered file.
MONTH_COMPLETENESS_CHECK = f"""
WITH m AS (
  SELECT DISTINCT CAST(regexp_extract(file_path, '(\\d{{4}})-(\\d{{2}})\\.parquet$', 1) AS INTEGER) * 12
       + CAST(regexp_extract(file_path, '(\\d{{4}})-(\\d{{2}})\\.parquet$', 2) AS INTEGER) - 1 AS idx
  FROM file_deliveries WHERE {_MONTHLY} AND regexp_matches(file_path, '\\d{{4}}-\\d{{2}}\\.parquet$')),
s AS (SELECT unnest(range(min(idx), max(idx) + 1)) AS idx FROM m)
SELECT CAST(idx // 12 AS INTEGER) AS year, CAST(idx % 12 + 1 AS INTEGER) AS month
FROM s WHERE idx NOT IN (SELECT idx FROM m)
"""

# Monthly files without trip rows.
ZERO_ROW_FILES = f"""
SELECT file_path AS file, max(delivered_at) AS delivered_at FROM file_deliveries
WHERE {_MONTHLY} AND file_path NOT IN (SELECT DISTINCT source_file FROM trip_records)
GROUP BY file_path
"""

# Deliveries the next incremental audit must process.
INCREMENTAL_AUDIT_NEW_DELIVERIES = f"""
WITH d AS (SELECT * FROM file_deliveries WHERE {_MONTHLY}),
r AS (SELECT delivery_id, bool_or(status = 'succeeded') AS succeeded FROM audit_runs GROUP BY delivery_id),
x AS (SELECT d.*, coalesce(r.succeeded, false) AS succeeded, r.delivery_id IS NOT NULL AS touched
      FROM d LEFT JOIN r USING (delivery_id)),
latest AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY delivered_at DESC, delivery_id DESC) = 1)
SELECT l.file_path, l.delivery_id, l.delivered_at,
  CASE WHEN EXISTS (SELECT 1 FROM x WHERE x.file_path = l.file_path AND x.succeeded AND x.delivered_at < l.delivered_at)
       THEN 'replaced' WHEN l.touched THEN 'retry' ELSE 'new' END AS reason
FROM latest l WHERE NOT l.succeeded
"""
