"""Reference SQL (DuckDB dialect) for the loads, built on the shared report fragments."""

from loadwright.plans.report_sql import BEST_FIRST, REPORT_LINES, STORED, STORED_TABLE

_WEEK = "DATE '2023-01-07'"
_FOLD = "lower(rtrim(Record, ' '))"

MERGE_REPORTS = f"""WITH {REPORT_LINES}, {STORED_TABLE},
rows_in AS (SELECT {STORED} FROM stored UNION ALL SELECT {STORED} FROM report WHERE week = {_WEEK})
SELECT {STORED} FROM rows_in
QUALIFY row_number() OVER (PARTITION BY Record ORDER BY {BEST_FIRST}) = 1"""

APPEND_LOAD = f"""WITH {REPORT_LINES}, {STORED_TABLE},
rows_in AS (SELECT {STORED} FROM stored UNION ALL SELECT {STORED} FROM report WHERE week = {_WEEK})
SELECT {STORED} FROM rows_in
QUALIFY row_number() OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST}) = 1"""

OVERWRITE_LOAD = f"""WITH {REPORT_LINES}, {STORED_TABLE},
cleaned_again AS (
  SELECT Record, split_part(Invoice, '.', 1) AS Invoice, ShipDate, Account, split_part(Customer, '.', 1) AS Customer,
         split_part(Item, '.', 1) AS Item, split_part(Product, '.', 1) AS Product, Description, Ordered, Shipped,
         UnitPrice, UnitCost, ExtPrice, ExtCost FROM stored),
rows_in AS (SELECT {STORED} FROM cleaned_again UNION ALL SELECT {STORED} FROM report WHERE week = {_WEEK})
SELECT {STORED} FROM rows_in
QUALIFY row_number() OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST}) = 1"""

TABLE_DEDUP = f"""WITH {STORED_TABLE}
SELECT {STORED} FROM stored
QUALIFY row_number() OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST}) = 1"""

INCREMENTAL_APPEND_LOAD = f"""WITH {REPORT_LINES}, {STORED_TABLE},
deduped AS (SELECT {STORED} FROM stored QUALIFY row_number() OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST}) = 1),
rows_in AS (SELECT {STORED} FROM deduped UNION ALL SELECT {STORED} FROM report WHERE week = {_WEEK})
SELECT {STORED} FROM rows_in
QUALIFY row_number() OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST}) = 1"""

KEEP_BEST_PER_RECORD = f"""WITH {REPORT_LINES}
SELECT file_id, line_no, {STORED} FROM report WHERE week = {_WEEK}
QUALIFY row_number() OVER (PARTITION BY Record ORDER BY {BEST_FIRST}, file_id, line_no) = 1"""

UNION_BY_NAME = f"""WITH {REPORT_LINES}, {STORED_TABLE}
SELECT id, NULL::BIGINT AS file_id, NULL::INTEGER AS line_no, {STORED} FROM stored
UNION ALL
SELECT NULL::BIGINT, file_id, line_no, {STORED} FROM report WHERE week = {_WEEK}"""

TABLE_APPEND = f"""WITH {REPORT_LINES}, {STORED_TABLE}
SELECT {STORED} FROM stored UNION ALL SELECT {STORED} FROM report WHERE week = {_WEEK}"""

ID_TO_INDEX = f"""WITH {REPORT_LINES}, {STORED_TABLE}
SELECT id AS "index", NULL::BIGINT AS file_id, NULL::INTEGER AS line_no, {STORED} FROM stored
UNION ALL
SELECT NULL::BIGINT, file_id, line_no, {STORED} FROM report WHERE week = {_WEEK}"""

TYPED_TABLE_CREATE = f"""WITH {STORED_TABLE}
SELECT {STORED} FROM stored"""
