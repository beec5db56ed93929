"""Reference SQL (DuckDB dialect) for the report jobs, over the raw tables by name.

These restate each job's result from the typed rules, independently of the
Spark expressions, and the tests compare the two. CLEANED_LINES is the shared
part: every export line with its cleaned cells, validity flags and file facts.
"""

MISSING = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
           "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
TOKEN = r"^[\s\v]*([^\s\v]+)"


def _miss(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({MISSING}))"


def _money(c: str) -> str:
    tok = f"regexp_extract(replace(replace(replace(replace({c}, '$', ''), ')', ''), ',', ''), '(', '-'), '{TOKEN}', 1)"
    return (f"CASE WHEN regexp_full_match({tok}, '{NUMBER}') "
            f"THEN try_cast(printf('%.2f', try_cast({tok} AS DOUBLE)) AS DECIMAL(18,2)) END")


def _qty(c: str) -> str:
    tok = f"regexp_extract(split_part(replace(replace(replace({c}, ')', ''), ',', ''), '(', '-'), '.', 1), '{TOKEN}', 1)"
    return f"CASE WHEN regexp_full_match({tok}, '[+-]?[0-9]+') THEN try_cast({tok} AS SMALLINT) END"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({c}, '%m/%d/%Y')::DATE "
            f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
            f"THEN try_strptime({c}, '%m-%d-%Y')::DATE "
            f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END")


def _ident(c: str) -> str:
    return f"CASE WHEN NOT {_miss(c)} THEN split_part({c}, '.', 1) END"


COLUMN_HEADERS = [("Invoice #", "Invoice"), ("Invoice Date", "ShipDate"), ("Store", "Account"),
                  ("Customer #", "Customer"), ("DC Item #", "Item"), ("Brand Item #", "Product"),
                  ("Brand Item Description", "Description"), ("Qty Ordered", "Ordered"),
                  ("Qty Shipped", "Shipped"), ("Average Unit Price", "UnitPrice"),
                  ("Average Unit Cost", "UnitCost"), ("Ext Price", "ExtPrice"), ("Ext Cost", "ExtCost")]

ACCEPTED = " AND ".join(f"(list_contains(headers, '{h}') OR list_contains(headers, '{n}'))"
                        for h, n in COLUMN_HEADERS)

# One row per export file: its week (NULL unless the name is exactly 'Week Ending MM-DD-YYYY.csv')
# and whether its headers carry all 13 columns.
FILES = f"""
files AS (
  SELECT file_id, file_path, received_at, headers,
         regexp_extract(file_path, '[^/]*$') AS name,
         CASE WHEN regexp_full_match(regexp_extract(file_path, '[^/]*$'),
                                     'Week Ending [0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}[.]csv')
              THEN try_strptime(substr(regexp_extract(file_path, '[^/]*$'), 13, 10), '%m-%d-%Y')::DATE
         END AS week,
         coalesce({ACCEPTED}, false) AS accepted
  FROM export_files
)"""

_CELLS = {
    "Invoice": ("invoice_no", _ident("invoice_no"), "true"),
    "ShipDate": ("invoice_date", f"CASE WHEN NOT {_miss('invoice_date')} THEN {_date('invoice_date')} END",
                 f"{_miss('invoice_date')} OR {_date('invoice_date')} IS NOT NULL"),
    "Account": ("store", f"CASE WHEN NOT {_miss('store')} THEN store END",
                f"{_miss('store')} OR length(store) <= 16"),
    "Customer": ("customer_no", _ident("customer_no"),
                 f"{_miss('customer_no')} OR length(split_part(customer_no, '.', 1)) <= 32"),
    "Item": ("dc_item_no", _ident("dc_item_no"),
             f"{_miss('dc_item_no')} OR length(split_part(dc_item_no, '.', 1)) <= 32"),
    "Product": ("brand_item_no", _ident("brand_item_no"),
                f"{_miss('brand_item_no')} OR length(split_part(brand_item_no, '.', 1)) <= 32"),
    "Description": ("brand_item_description",
                    f"CASE WHEN NOT {_miss('brand_item_description')} THEN brand_item_description END", "true"),
    "Ordered": ("qty_ordered", f"CASE WHEN NOT {_miss('qty_ordered')} THEN {_qty('qty_ordered')} END",
                f"{_miss('qty_ordered')} OR {_qty('qty_ordered')} IS NOT NULL"),
    "Shipped": ("qty_shipped", f"CASE WHEN NOT {_miss('qty_shipped')} THEN {_qty('qty_shipped')} END",
                f"{_miss('qty_shipped')} OR {_qty('qty_shipped')} IS NOT NULL"),
    "UnitPrice": ("average_unit_price",
                  f"CASE WHEN NOT {_miss('average_unit_price')} THEN {_money('average_unit_price')} END",
                  f"{_miss('average_unit_price')} OR {_money('average_unit_price')} IS NOT NULL"),
    "UnitCost": ("average_unit_cost",
                 f"CASE WHEN NOT {_miss('average_unit_cost')} THEN {_money('average_unit_cost')} END",
                 f"{_miss('average_unit_cost')} OR {_money('average_unit_cost')} IS NOT NULL"),
    "ExtPrice": ("ext_price", f"CASE WHEN NOT {_miss('ext_price')} THEN {_money('ext_price')} END",
                 f"{_miss('ext_price')} OR {_money('ext_price')} IS NOT NULL"),
    "ExtCost": ("ext_cost", f"CASE WHEN NOT {_miss('ext_cost')} THEN {_money('ext_cost')} END",
                f"{_miss('ext_cost')} OR {_money('ext_cost')} IS NOT NULL"),
}

_VALUES = ",\n    ".join(f"{expr} AS {name}" for name, (_, expr, _) in _CELLS.items())
_OKS = ",\n    ".join(f"({ok}) AS ok_{name}" for name, (_, _, ok) in _CELLS.items())

# Every export line with cleaned cells, per-cell validity, Record, and its file's week and headers.
CLEANED_LINES = f"""{FILES},
cleaned AS (
  SELECT l.*, f.week, f.accepted, f.received_at,
    {_VALUES},
    {_OKS}
  FROM export_lines l LEFT JOIN files f USING (file_id)
),
keyed AS (
  SELECT *, concat_ws('.', coalesce(Account, 'nan'), coalesce(Invoice, 'nan'), coalesce(Item, 'nan')) AS Record,
         ({' AND '.join(f'ok_{n}' for n in _CELLS)}) AS line_ok
  FROM cleaned
)"""

STORED = ("Record, Invoice, ShipDate, Account, Customer, Item, Product, Description, Ordered, Shipped, "
          "UnitPrice, UnitCost, ExtPrice, ExtCost")
TIES = ("Record, Invoice, ShipDate, Account, Customer, Item, Product, Description, Ordered, "
        "UnitPrice, UnitCost, ExtPrice, ExtCost")
BEST_FIRST = "Shipped DESC NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in TIES.split(", "))

# Valid lines of usable week files: the rows every load appends.
REPORT_LINES = f"""{CLEANED_LINES},
report AS (
  SELECT file_id, line_no, week, {STORED} FROM keyed
  WHERE week IS NOT NULL AND accepted AND line_ok
)"""

# The stored table in declared types, money rounded to cents from the stored double.
STORED_TABLE = """
stored AS (
  SELECT id, Record, Invoice, ShipDate, Account, Customer, Item, Product, Description, Ordered, Shipped,
         try_cast(printf('%.2f', UnitPrice) AS DECIMAL(18,2)) AS UnitPrice,
         try_cast(printf('%.2f', UnitCost) AS DECIMAL(18,2)) AS UnitCost,
         try_cast(printf('%.2f', ExtPrice) AS DECIMAL(18,2)) AS ExtPrice,
         try_cast(printf('%.2f', ExtCost) AS DECIMAL(18,2)) AS ExtCost
  FROM invoice_history
)"""

LOAD_REPORT = f"""WITH {REPORT_LINES}
SELECT file_id, line_no, {STORED} FROM report WHERE week = DATE '2023-01-07'"""

FULL_REBUILD_FROM_EXPORTS = f"""WITH {REPORT_LINES}, {STORED_TABLE},
rows_in AS (SELECT {STORED} FROM stored UNION ALL SELECT {STORED} FROM report)
SELECT {STORED} FROM rows_in
QUALIFY row_number() OVER (PARTITION BY lower(rtrim(Record, ' ')) ORDER BY {BEST_FIRST}) = 1"""

# The table rebuilt from history and all exports, for SQL that goes on from it.
REBUILT = f"""{REPORT_LINES}, {STORED_TABLE},
rebuilt AS (SELECT {STORED} FROM (SELECT {STORED} FROM stored UNION ALL SELECT {STORED} FROM report)
            QUALIFY row_number() OVER (PARTITION BY lower(rtrim(Record, ' ')) ORDER BY {BEST_FIRST}) = 1)"""

INVALID_VALUES = f"""WITH {CLEANED_LINES},
cells AS (
  SELECT file_id, line_no, Record, c.column, c.value, c.reason FROM keyed,
  LATERAL (SELECT unnest([
    {", ".join(f"CASE WHEN NOT ok_{n} THEN {{'column': '{n}', 'value': {src}, 'reason': '{'too_long' if n in ('Account', 'Customer', 'Item', 'Product') else 'unparseable'}'}} END" for n, (src, _, _) in _CELLS.items())}
  ]) AS c)
  WHERE week IS NOT NULL AND accepted
)
SELECT file_id, line_no, Record, "column", value, reason FROM cells WHERE "column" IS NOT NULL"""

_SOURCES = {n: src for n, (src, _, _) in _CELLS.items()}

WEEKLY_EXPORT_SELECT = f"""WITH {FILES},
weeks AS (SELECT CAST(w AS DATE) AS week FROM generate_series(TIMESTAMP '2023-01-07', TIMESTAMP '2024-12-28',
                                                                 INTERVAL 7 DAY) t(w))
SELECT weeks.week, f.file_id, f.file_path, timezone('UTC', f.received_at) AS received_at
FROM weeks LEFT JOIN files f ON f.week = weeks.week"""

EXPORT_FILE_CATALOG = f"""WITH {FILES}
SELECT file_id,
       CASE WHEN contains(file_path, 'exports/') THEN split_part(split_part(file_path, 'exports/', -1), '/', 1) END AS dc,
       name, week,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY received_at, file_id) AS INTEGER) AS copy,
       (week IS NOT NULL AND accepted) AS usable
FROM files"""

CLEAN_MONEY = f"""WITH {CLEANED_LINES}
SELECT file_id, line_no, c.column, c.raw, c.amount, c.valid FROM keyed, LATERAL (SELECT unnest([
  {{'column': 'average_unit_price', 'raw': average_unit_price, 'amount': UnitPrice, 'valid': ok_UnitPrice}},
  {{'column': 'average_unit_cost', 'raw': average_unit_cost, 'amount': UnitCost, 'valid': ok_UnitCost}},
  {{'column': 'ext_price', 'raw': ext_price, 'amount': ExtPrice, 'valid': ok_ExtPrice}},
  {{'column': 'ext_cost', 'raw': ext_cost, 'amount': ExtCost, 'valid': ok_ExtCost}}]) AS c)"""

CLEAN_QUANTITY = f"""WITH {CLEANED_LINES}
SELECT file_id, line_no, c.column, c.raw, c.quantity, c.valid FROM keyed, LATERAL (SELECT unnest([
  {{'column': 'qty_ordered', 'raw': qty_ordered, 'quantity': Ordered, 'valid': ok_Ordered}},
  {{'column': 'qty_shipped', 'raw': qty_shipped, 'quantity': Shipped, 'valid': ok_Shipped}}]) AS c)"""

CLEAN_IDENTIFIER = f"""WITH {CLEANED_LINES}
SELECT file_id, line_no, c.column, c.raw, c.value, c.valid FROM keyed, LATERAL (SELECT unnest([
  {{'column': 'invoice_no', 'raw': invoice_no, 'value': Invoice, 'valid': true}},
  {{'column': 'customer_no', 'raw': customer_no, 'value': Customer, 'valid': ok_Customer}},
  {{'column': 'dc_item_no', 'raw': dc_item_no, 'value': Item, 'valid': ok_Item}},
  {{'column': 'brand_item_no', 'raw': brand_item_no, 'value': Product, 'valid': ok_Product}}]) AS c)"""

CLEAN_SHIP_DATE = f"""WITH {CLEANED_LINES}
SELECT file_id, line_no, invoice_date AS raw, ShipDate AS ship_date, ok_ShipDate AS valid FROM keyed"""

RECORD_KEY = f"""WITH {CLEANED_LINES}
SELECT file_id, line_no, Record FROM keyed"""

CONFORM_TYPES = f"""WITH {CLEANED_LINES}
SELECT file_id, line_no, Record, Invoice,
       CASE WHEN ok_ShipDate THEN ShipDate END AS ShipDate,
       CASE WHEN ok_Account THEN Account END AS Account,
       CASE WHEN ok_Customer THEN Customer END AS Customer,
       CASE WHEN ok_Item THEN Item END AS Item,
       CASE WHEN ok_Product THEN Product END AS Product,
       Description, Ordered, Shipped, UnitPrice, UnitCost, ExtPrice, ExtCost
FROM keyed"""

QUARANTINED_LINES = f"""WITH {CLEANED_LINES},
tagged AS (
  SELECT *, CASE WHEN week IS NULL THEN 'no_week' WHEN NOT coalesce(accepted, false) THEN 'bad_header'
                 WHEN NOT line_ok THEN 'invalid_value' END AS reason
  FROM keyed
)
SELECT file_id, line_no, reason,
       CASE WHEN reason = 'invalid_value' THEN list_filter([
         {", ".join(f"CASE WHEN NOT ok_{n} THEN '{n}' END" for n in _CELLS)}], lambda x: x IS NOT NULL)
       ELSE []::VARCHAR[] END AS bad_columns,
       invoice_no, invoice_date, store, customer_no, dc_item_no, brand_item_no, brand_item_description,
       qty_ordered, qty_shipped, average_unit_price, average_unit_cost, ext_price, ext_cost, notes
FROM tagged WHERE reason IS NOT NULL"""

PREVIEW = f"""WITH {REPORT_LINES}
SELECT file_id, line_no, {STORED} FROM report WHERE week = DATE '2023-01-07' ORDER BY file_id, line_no LIMIT 5"""

TABLE_SCAN = f"""WITH {STORED_TABLE}
SELECT * FROM stored"""

SANITIZE = f"""WITH {STORED_TABLE}
SELECT id, Record, split_part(Invoice, '.', 1) AS Invoice, ShipDate, Account,
       split_part(Customer, '.', 1) AS Customer, split_part(Item, '.', 1) AS Item,
       split_part(Product, '.', 1) AS Product, Description, Ordered, Shipped,
       UnitPrice, UnitCost, ExtPrice, ExtCost
FROM stored"""

CSV_EXPORT_SCAN = "SELECT " + ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}" if c in ("file_id", "line_no") else f"nullif({c}, '') AS {c}"
    for c in ("file_id", "line_no", "invoice_no", "invoice_date", "store", "customer_no", "dc_item_no",
              "brand_item_no", "brand_item_description", "qty_ordered", "qty_shipped", "average_unit_price",
              "average_unit_cost", "ext_price", "ext_cost", "notes")) + " FROM export_lines"

SQL_QUERY_STORE_SUMMARY = f"""WITH {STORED_TABLE}
SELECT Account, count(*) AS rows, sum(Shipped) AS shipped, sum(ExtPrice) AS ext_price
FROM stored WHERE Shipped >= 1 GROUP BY Account"""
