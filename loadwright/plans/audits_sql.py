"""Reference SQL (DuckDB dialect) for the audits, built on the shared report fragments."""

from loadwright.plans.report_sql import BEST_FIRST, CLEANED_LINES, FILES, REPORT_LINES, STORED, STORED_TABLE

_FOLD = "lower(rtrim(Record, ' '))"
_CELLS = ("invoice_no, invoice_date, store, customer_no, dc_item_no, brand_item_no, brand_item_description, "
          "qty_ordered, qty_shipped, average_unit_price, average_unit_cost, ext_price, ext_cost, notes")

_TAGGED = f"""{REPORT_LINES}, {STORED_TABLE},
tagged AS (
  SELECT id, NULL::BIGINT AS file_id, NULL::INTEGER AS line_no, {STORED} FROM stored
  UNION ALL SELECT NULL::BIGINT, file_id, line_no, {STORED} FROM report
)"""

SUPERSEDED_ROWS = f"""WITH {_TAGGED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST},
                                          id NULLS LAST, file_id NULLS LAST, line_no NULLS LAST) AS rank FROM tagged)
SELECT id, file_id, line_no, CAST(rank AS INTEGER) AS rank, {STORED} FROM ranked WHERE rank >= 2"""

CREDITS_NEVER_NETTED = f"""WITH {_TAGGED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST},
                                          id NULLS LAST, file_id NULLS LAST, line_no NULLS LAST) AS rank,
                     first_value(Shipped) OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST},
                                          id NULLS LAST, file_id NULLS LAST, line_no NULLS LAST) AS kept_shipped
           FROM tagged)
SELECT id, file_id, line_no, Record, Shipped, kept_shipped FROM ranked WHERE rank >= 2 AND Shipped < 0"""

RANK_WITHIN_RECORD = f"""WITH {STORED_TABLE}
SELECT id, Record, Shipped,
       CAST(row_number() OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST}, id) AS INTEGER) AS RowNum
FROM stored"""

SORT_BY_SHIPPED = f"""WITH {STORED_TABLE}
SELECT row_number() OVER (ORDER BY Shipped DESC NULLS LAST, id) AS pos, id, {STORED} FROM stored"""

HISTORY_REPEATED_KEYS = f"""WITH {STORED_TABLE}
SELECT {_FOLD} AS key, count(*) AS rows, list_sort(list(id)) AS ids,
       count(DISTINCT {{'r': ({STORED})}}) = 1 AS identical,
       coalesce(list_sort(list(DISTINCT Shipped) FILTER (WHERE Shipped IS NOT NULL)), []::SMALLINT[]) AS shipped_values
FROM stored GROUP BY {_FOLD} HAVING count(*) >= 2"""

MISSING_KEY_PARTS = f"""WITH {_TAGGED}
SELECT id, file_id, line_no, Record,
       list_filter([CASE WHEN Account IS NULL OR Account = 'nan' THEN 'Account' END,
                    CASE WHEN Invoice IS NULL OR Invoice = 'nan' THEN 'Invoice' END,
                    CASE WHEN Item IS NULL OR Item = 'nan' THEN 'Item' END], lambda x: x IS NOT NULL) AS parts
FROM tagged
WHERE coalesce(list_contains(string_split(Record, '.'), 'nan'), false)
   OR Account IS NULL OR Account = 'nan' OR Invoice IS NULL OR Invoice = 'nan' OR Item IS NULL OR Item = 'nan'"""

FOLDED_KEY_CONFLICTS = f"""WITH {_TAGGED}
SELECT {_FOLD} AS key, list_sort(list(DISTINCT Record) FILTER (WHERE Record IS NOT NULL)) AS variants,
       count(*) AS rows
FROM tagged GROUP BY {_FOLD} HAVING count(DISTINCT Record) >= 2"""

PRODUCT_DESCRIPTION_CONFLICTS = f"""WITH {_TAGGED}
SELECT Product, list_sort(list(DISTINCT Description)) AS variants,
       count(DISTINCT lower(trim(regexp_replace(Description, '\\s+', ' ', 'g')))) AS folded_variants
FROM tagged WHERE Product IS NOT NULL AND Description IS NOT NULL
GROUP BY Product HAVING count(DISTINCT Description) >= 2"""

DOT_CUT_COLLISIONS = f"""WITH {CLEANED_LINES}
SELECT Record, list_sort(list(DISTINCT regexp_replace(dc_item_no, '[.]0$', ''))
                         FILTER (WHERE dc_item_no IS NOT NULL)) AS raw_items, count(*) AS lines
FROM keyed WHERE week IS NOT NULL AND accepted AND line_ok
GROUP BY Record HAVING count(DISTINCT regexp_replace(dc_item_no, '[.]0$', '')) >= 2"""

_NORMAL = """array_to_string(list_transform(
  CASE WHEN len(string_split(K, '.')) = 4 AND string_split(K, '.')[2] = '0'
       THEN [string_split(K, '.')[1], string_split(K, '.')[3], string_split(K, '.')[4]]
       ELSE string_split(K, '.') END,
  lambda p: CASE WHEN regexp_full_match(p, '[0-9]+') THEN coalesce(nullif(ltrim(p, '0'), ''), '0') ELSE p END), '.')"""

HISTORY_KEY_DRIFT = f"""WITH {REPORT_LINES}, {STORED_TABLE},
s AS (SELECT DISTINCT Record AS stored, {_NORMAL.replace('K', 'Record')} AS form FROM stored WHERE Record IS NOT NULL),
e AS (SELECT DISTINCT Record AS exported, {_NORMAL.replace('K', 'Record')} AS form FROM report)
SELECT stored, exported, s.form FROM s JOIN e ON s.form = e.form WHERE stored <> exported"""

STRIP_LEADING_ZEROS = f"""WITH {REPORT_LINES},
z AS (SELECT file_id, line_no, Account,
        {", ".join(f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN coalesce(nullif(ltrim({c}, '0'), ''), '0') ELSE {c} END AS {c}" for c in ("Invoice", "Customer", "Item", "Product"))}
      FROM report)
SELECT file_id, line_no, concat_ws('.', coalesce(Account, 'nan'), coalesce(Invoice, 'nan'), coalesce(Item, 'nan')) AS Record,
       Invoice, Customer, Item, Product FROM z"""

WITHIN_FILE_REPEATS = f"""SELECT file_id, CAST(min(line_no) AS INTEGER) AS first_line, count(*) AS copies, {_CELLS}
FROM export_lines GROUP BY file_id, {_CELLS} HAVING count(*) >= 2"""

_CELL_LIST = _CELLS.split(", ")
RESENT_EXPORTS = f"""WITH {FILES},
copies AS (SELECT file_id, file_path, row_number() OVER (PARTITION BY file_path ORDER BY received_at, file_id) AS copy
           FROM files),
pairs AS (SELECT a.file_path, a.file_id AS first_file, b.file_id AS later_file
          FROM copies a JOIN copies b ON a.file_path = b.file_path AND a.copy = 1 AND b.copy > 1),
a AS (SELECT p.file_path, p.first_file, p.later_file, l.* FROM pairs p JOIN export_lines l ON l.file_id = p.first_file),
b AS (SELECT p.file_path, p.first_file, p.later_file, l.* FROM pairs p JOIN export_lines l ON l.file_id = p.later_file),
j AS (SELECT coalesce(a.file_path, b.file_path) AS file_path, coalesce(a.first_file, b.first_file) AS first_file,
             coalesce(a.later_file, b.later_file) AS later_file, coalesce(a.line_no, b.line_no) AS line_no,
             CASE WHEN a.line_no IS NULL OR b.line_no IS NULL THEN 14 ELSE
               {" + ".join(f"CAST(a.{c} IS DISTINCT FROM b.{c} AS INTEGER)" for c in _CELL_LIST)} END AS column_count
      FROM a FULL JOIN b ON a.later_file = b.later_file AND a.line_no = b.line_no)
SELECT file_path, first_file, later_file, CAST(line_no AS INTEGER) AS line_no, CAST(column_count AS INTEGER) AS column_count
FROM j WHERE column_count > 0"""

LATE_ARRIVING_FILES = f"""WITH {FILES},
c AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY received_at, file_id) AS copy FROM files)
SELECT file_id, file_path, week, timezone('UTC', received_at) AS received_at,
       CAST(floor(epoch_us(received_at - CAST(week AS TIMESTAMP)) / 86400000000.0) AS INTEGER) AS days_late,
       copy > 1 AS resent
FROM c WHERE week IS NOT NULL AND (received_at > CAST(week AS TIMESTAMP) + INTERVAL 7 DAY OR copy > 1)"""

LATE_INVOICE_LINES = f"""WITH {REPORT_LINES}
SELECT file_id, line_no, Record, ShipDate, week,
       CAST(CASE WHEN ShipDate < week - INTERVAL 6 DAY THEN ShipDate - CAST(week - INTERVAL 6 DAY AS DATE)
                 ELSE ShipDate - week END AS INTEGER) AS days_off
FROM report WHERE ShipDate < week - INTERVAL 6 DAY OR ShipDate > week"""

MISSING_WEEKS = f"""WITH {FILES},
d AS (SELECT DISTINCT split_part(split_part(file_path, 'exports/', -1), '/', 1) AS dc FROM files
      WHERE contains(file_path, 'exports/')),
weeks AS (SELECT CAST(w AS DATE) AS week FROM generate_series(TIMESTAMP '2023-01-07', TIMESTAMP '2024-12-28',
                                                                 INTERVAL 7 DAY) t(w)),
f AS (SELECT split_part(split_part(file_path, 'exports/', -1), '/', 1) AS dc, week, accepted FROM files
      WHERE week IS NOT NULL AND contains(file_path, 'exports/'))
SELECT d.dc, weeks.week,
       CASE WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.dc = d.dc AND f.week = weeks.week) THEN 'no_file'
            ELSE 'bad_header' END AS reason
FROM d, weeks
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.dc = d.dc AND f.week = weeks.week AND f.accepted)"""

_CORRECTIONS = f"""{REPORT_LINES}, {STORED_TABLE},
rep AS (SELECT r.*, f.received_at FROM report r JOIN files f USING (file_id)),
kept AS (SELECT {_FOLD} AS key, Shipped AS kept_shipped FROM
          (SELECT {STORED} FROM stored UNION ALL SELECT {STORED} FROM report)
         QUALIFY row_number() OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST}) = 1),
per_key AS (
  SELECT {_FOLD} AS key, count(DISTINCT file_id) AS files,
         arg_min_null(Shipped, (received_at, file_id, line_no)) AS first_shipped,
         arg_max_null(Shipped, (received_at, file_id, line_no)) AS last_shipped
  FROM rep GROUP BY {_FOLD} HAVING count(DISTINCT file_id) >= 2),
corrections AS (SELECT per_key.key, files, first_shipped, last_shipped, kept_shipped
                FROM per_key LEFT JOIN kept USING (key))"""

KEY_CORRECTIONS = f"""WITH {_CORRECTIONS} SELECT * FROM corrections"""

DOWNWARD_CORRECTIONS_IGNORED = f"""WITH {_CORRECTIONS}
SELECT *, CAST(kept_shipped - last_shipped AS INTEGER) AS difference FROM corrections
WHERE last_shipped IS NOT NULL AND last_shipped < kept_shipped"""

EXT_AMOUNT_MISMATCHES = f"""WITH {REPORT_LINES},
g AS (SELECT file_id, line_no, Record,
             CAST(ExtPrice - UnitPrice * Shipped AS DECIMAL(28,2)) AS price_gap,
             CAST(ExtCost - UnitCost * Shipped AS DECIMAL(28,2)) AS cost_gap
      FROM report)
SELECT * FROM g WHERE abs(price_gap) > 0.01 OR abs(cost_gap) > 0.01"""
