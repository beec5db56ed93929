"""Reference SQL (DuckDB dialect) for the header checks, over export_files."""

_MAP = [("Invoice #", "Invoice"), ("Invoice Date", "ShipDate"), ("Store", "Account"),
        ("Customer #", "Customer"), ("DC Item #", "Item"), ("Brand Item #", "Product"),
        ("Brand Item Description", "Description"), ("Qty Ordered", "Ordered"),
        ("Qty Shipped", "Shipped"), ("Average Unit Price", "UnitPrice"),
        ("Average Unit Cost", "UnitCost"), ("Ext Price", "ExtPrice"), ("Ext Cost", "ExtCost")]
_CASE = "CASE h " + " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in _MAP) + " ELSE h END"
_NAMES = "[" + ", ".join(f"'{b}'" for _, b in _MAP) + "]"

HEADER_MAP = f"""SELECT file_id, CAST(pos AS INTEGER) AS position, h AS header, {_CASE} AS name
FROM (SELECT file_id, unnest(headers) AS h, generate_subscripts(headers, 1) AS pos FROM export_files)"""

_CHECKED = f"""checked AS (
  SELECT file_id, list_filter({_NAMES}, lambda n: NOT list_contains(mapped, n)) AS missing,
         list_filter(mapped, lambda n: NOT list_contains({_NAMES[:-1]}, 'Record'], n)) AS unknown
  FROM (SELECT file_id, list_transform(headers, lambda h: {_CASE}) AS mapped FROM export_files)
)"""

REQUIRED_COLUMNS = f"""WITH {_CHECKED}
SELECT file_id, missing, unknown, len(missing) = 0 AS accepted FROM checked"""

REPAIR_COLUMN = f"""WITH {_CHECKED}
SELECT file_id,
       CASE WHEN len(missing) = 1 AND len(unknown) = 1 THEN unknown[1] END AS repaired_from,
       CASE WHEN len(missing) = 1 AND len(unknown) = 1 THEN missing[1] END AS repaired_to,
       len(missing) = 0 OR (len(missing) = 1 AND len(unknown) = 1) AS accepted
FROM checked"""
