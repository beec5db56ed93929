"""Reference SQL (DuckDB dialect) for jobs that compare, undo or migrate the stored table."""

from loadwright.plans.replay_sql import SETTLED
from loadwright.plans.report_sql import BEST_FIRST, COLUMN_HEADERS, REPORT_LINES, STORED, STORED_TABLE

_FOLD = "lower(rtrim(Record, ' '))"
_BEST = f"QUALIFY row_number() OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST}) = 1"

TABLE_WITHOUT_WEEK = f"""WITH {REPORT_LINES}, {STORED_TABLE}
SELECT {STORED} FROM (SELECT {STORED} FROM stored
                      UNION ALL SELECT {STORED} FROM report WHERE week <> DATE '2023-01-07') {_BEST}"""

_PARTS = "string_split(key, '.')"
_TAKEN = "Record, Account, Invoice, Item"

TABLE_ON_EXPORT_KEYS = f"""WITH {REPORT_LINES}, {STORED_TABLE},
keys AS (SELECT DISTINCT {_FOLD} AS key FROM (SELECT Record FROM stored UNION ALL SELECT Record FROM report)),
forms AS (
  SELECT key, list_aggregate(list_transform(
           CASE WHEN len({_PARTS}) = 4 AND {_PARTS}[2] = '0' THEN [{_PARTS}[1], {_PARTS}[3], {_PARTS}[4]] ELSE {_PARTS} END,
           lambda p: CASE WHEN regexp_full_match(p, '[0-9]+') THEN coalesce(nullif(ltrim(p, '0'), ''), '0') ELSE p END),
         'string_agg', '.') AS form FROM keys),
donors AS (
  SELECT form, {_TAKEN} FROM report r JOIN forms f ON {_FOLD} = f.key
  QUALIFY row_number() OVER (PARTITION BY form
    ORDER BY Record NULLS LAST, Account NULLS LAST, Invoice NULLS LAST, Item NULLS LAST) = 1),
moved AS (
  SELECT s.* REPLACE (CASE WHEN d.form IS NULL THEN s.Record ELSE d.Record END AS Record,
                      CASE WHEN d.form IS NULL THEN s.Account ELSE d.Account END AS Account,
                      CASE WHEN d.form IS NULL THEN s.Invoice ELSE d.Invoice END AS Invoice,
                      CASE WHEN d.form IS NULL THEN s.Item ELSE d.Item END AS Item)
  FROM stored s LEFT JOIN forms f ON lower(rtrim(s.Record, ' ')) = f.key
  LEFT JOIN donors d ON d.form = f.form AND f.key NOT IN (SELECT {_FOLD} FROM report))
SELECT {STORED} FROM (SELECT {STORED} FROM moved UNION ALL SELECT {STORED} FROM report) {_BEST}"""

REQUESTED_AND_REBUILT = f"""WITH {SETTLED},
report AS (SELECT {STORED} FROM keyed WHERE week IS NOT NULL AND accepted AND line_ok),
older AS (SELECT {_FOLD} AS key, {STORED} FROM (
  SELECT {STORED} FROM stored, turn WHERE cleaned = 1000000000
  UNION ALL SELECT {STORED} FROM settled, turn WHERE cleaned < 1000000000
  UNION ALL SELECT {STORED} FROM run_lines, turn WHERE cleaned = 1000000000 OR ord >= cleaned) {_BEST}),
newer AS (SELECT {_FOLD} AS key, {STORED} FROM (SELECT {STORED} FROM stored UNION ALL SELECT {STORED} FROM report) {_BEST}),
gone AS (SELECT * FROM older EXCEPT ALL SELECT * FROM newer),
came AS (SELECT * FROM newer EXCEPT ALL SELECT * FROM older)
SELECT key, CASE WHEN EXISTS (SELECT 1 FROM newer n WHERE n.key IS NOT DISTINCT FROM g.key) THEN 'changed_from' ELSE 'removed' END AS change,
       {STORED} FROM gone g
UNION ALL
SELECT key, CASE WHEN EXISTS (SELECT 1 FROM older o WHERE o.key IS NOT DISTINCT FROM c.key) THEN 'changed_to' ELSE 'added' END,
       {STORED} FROM came c"""

_CARRIED = " + ".join(f"CAST(list_contains(headers, '{h}') OR list_contains(headers, '{n}') AS INTEGER)" for h, n in COLUMN_HEADERS)
_KNOWN = ", ".join(f"'{name}'" for pair in COLUMN_HEADERS for name in pair)
_WRITTEN = r"week ending ([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})( \([0-9]+\))?[.]csv"

TABLE_WITH_RECOVERED_FILES = f"""WITH {REPORT_LINES}, {STORED_TABLE},
readable AS (
  SELECT file_id FROM files
  WHERE regexp_full_match(lower(name), '{_WRITTEN}')
    AND try_strptime(regexp_replace(lower(name), '{_WRITTEN}', '\\1-\\2-\\3'), '%m-%d-%Y') IS NOT NULL
    AND (accepted OR {_CARRIED} = 12
         AND len(list_filter(headers, lambda h: h NOT IN ({_KNOWN}, 'Record', 'Notes'))) = 1))
SELECT {STORED} FROM (SELECT {STORED} FROM stored
                      UNION ALL SELECT {STORED} FROM keyed WHERE line_ok AND file_id IN (SELECT file_id FROM readable)) {_BEST}"""
