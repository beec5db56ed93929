"""Reference SQL (DuckDB dialect) for the counts and totals, built on the shared report fragments."""

from loadwright.plans.report_sql import BEST_FIRST, CLEANED_LINES, REBUILT, REPORT_LINES, STORED, STORED_TABLE

_FOLD = "lower(rtrim(Record, ' '))"
_WEEKS = """weeks AS (
  SELECT CAST(w AS DATE) AS week FROM generate_series(TIMESTAMP '2023-01-07', TIMESTAMP '2024-12-28', INTERVAL 7 DAY) t(w)
  WHERE CAST(w AS DATE) IN (SELECT week FROM files WHERE week IS NOT NULL))"""

ROWS_UPLOADED = f"""WITH {REPORT_LINES}, {_WEEKS}
SELECT weeks.week, CAST(count(report.file_id) AS BIGINT) AS rows
FROM weeks LEFT JOIN report ON report.week = weeks.week GROUP BY weeks.week"""

DUPLICATES_REMOVED = f"""WITH {REPORT_LINES}, {STORED_TABLE}, {_WEEKS},
per_week AS (
  SELECT weeks.week, {{'k': {_FOLD}}} AS k FROM weeks, stored
  UNION ALL SELECT week, {{'k': {_FOLD}}} FROM report WHERE week IN (SELECT week FROM weeks))
SELECT week, count(*) AS before, count(DISTINCT k) AS after, count(*) - count(DISTINCT k) AS removed
FROM per_week GROUP BY week"""

LOAD_COUNTS_PER_FILE = f"""WITH {CLEANED_LINES},
per_file AS (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE week IS NOT NULL AND accepted AND line_ok) AS loaded,
         count(DISTINCT Record) FILTER (WHERE week IS NOT NULL AND accepted AND line_ok) AS keys
  FROM keyed GROUP BY file_id)
SELECT f.file_id, f.week, coalesce(lines, 0) AS lines, coalesce(loaded, 0) AS loaded,
       coalesce(lines, 0) - coalesce(loaded, 0) AS set_aside, coalesce(keys, 0) AS keys,
       coalesce(loaded, 0) - coalesce(keys, 0) AS repeats
FROM files f LEFT JOIN per_file USING (file_id)"""

WEEKLY_ACCOUNT_TOTALS = f"""WITH {REBUILT}
SELECT Account, CAST(ShipDate + CAST((6 - dayofweek(ShipDate)) AS INTEGER) AS DATE) AS week,
       count(*) AS lines, CAST(coalesce(sum(Shipped), 0) AS BIGINT) AS shipped,
       CAST(coalesce(sum(ExtPrice), 0) AS DECIMAL(28,2)) AS ext_price,
       CAST(coalesce(sum(ExtCost), 0) AS DECIMAL(28,2)) AS ext_cost
FROM rebuilt WHERE ShipDate IS NOT NULL GROUP BY ALL"""

WEEKLY_RECONCILIATION = f"""WITH {REPORT_LINES}, {STORED_TABLE}, {_WEEKS},
rows_in AS (SELECT NULL::BIGINT AS file_id, NULL::INTEGER AS line_no, NULL::DATE AS week, id, {STORED} FROM stored
            UNION ALL SELECT file_id, line_no, week, NULL::BIGINT, {STORED} FROM report),
kept AS (SELECT * FROM rows_in QUALIFY row_number() OVER (PARTITION BY {_FOLD}
           ORDER BY {BEST_FIRST}, file_id NULLS LAST, line_no NULLS LAST, id NULLS LAST) = 1)
SELECT weeks.week,
       (SELECT count(*) FROM report r WHERE r.week = weeks.week) AS loaded,
       (SELECT count(*) FROM kept k WHERE k.week = weeks.week) AS kept,
       (SELECT count(*) FROM report r WHERE r.week = weeks.week) - (SELECT count(*) FROM kept k WHERE k.week = weeks.week)
         AS superseded
FROM weeks"""

STREAM_FILE_COUNTS = f"""WITH {CLEANED_LINES},
per_file AS (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE week IS NOT NULL AND accepted AND line_ok) AS loaded,
         count(DISTINCT Record) FILTER (WHERE week IS NOT NULL AND accepted AND line_ok) AS keys
  FROM keyed GROUP BY file_id)
SELECT f.file_id, f.week, lines, loaded, lines - loaded AS set_aside, keys, loaded - keys AS repeats
FROM files f JOIN per_file USING (file_id)"""

STORE_WEEK_GAPS = f"""WITH {REPORT_LINES},
loaded AS (SELECT lower(rtrim(Account, ' ')) AS store, week, coalesce(max(Shipped), 0) > 0 AS shipped FROM report GROUP BY ALL),
regular AS (SELECT store, count(*) FILTER (WHERE shipped) AS weeks_shipped FROM loaded WHERE store IS NOT NULL GROUP BY store
            HAVING 2 * weeks_shipped > (SELECT count(DISTINCT week) FROM loaded))
SELECT store, week, weeks_shipped FROM regular, (SELECT DISTINCT week FROM loaded) w
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.store = regular.store AND l.week = w.week)"""
