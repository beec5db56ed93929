"""The declarative contract of the stored invoice table and of the weekly export.

Everything else in the package is driven from these tables: which export
column feeds which stored column, which cleaner applies, the length limits,
and the order used to pick the surviving row of a key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str          # stored column name
    header: str | None  # header the weekly export writes for it (None: derived)
    source: str | None  # column of the export_lines table that carries it
    kind: str          # key | identifier | date | text | quantity | money
    spark_type: T.DataType
    max_length: int | None = None


# The 14 stored columns, in stored order, with the export header each one comes from.
FIELDS: tuple[Field, ...] = (
    Field("Record", None, None, "key", T.StringType()),
    Field("Invoice", "Invoice #", "invoice_no", "identifier", T.StringType()),
    Field("ShipDate", "Invoice Date", "invoice_date", "date", T.DateType()),
    Field("Account", "Store", "store", "text", T.StringType(), 16),
    Field("Customer", "Customer #", "customer_no", "identifier", T.StringType(), 32),
    Field("Item", "DC Item #", "dc_item_no", "identifier", T.StringType(), 32),
    Field("Product", "Brand Item #", "brand_item_no", "identifier", T.StringType(), 32),
    Field("Description", "Brand Item Description", "brand_item_description", "text", T.StringType()),
    Field("Ordered", "Qty Ordered", "qty_ordered", "quantity", T.ShortType()),
    Field("Shipped", "Qty Shipped", "qty_shipped", "quantity", T.ShortType()),
    Field("UnitPrice", "Average Unit Price", "average_unit_price", "money", T.DecimalType(18, 2)),
    Field("UnitCost", "Average Unit Cost", "average_unit_cost", "money", T.DecimalType(18, 2)),
    Field("ExtPrice", "Ext Price", "ext_price", "money", T.DecimalType(18, 2)),
    Field("ExtCost", "Ext Cost", "ext_cost", "money", T.DecimalType(18, 2)),
)

BY_NAME = {f.name: f for f in FIELDS}
STORED_COLUMNS: tuple[str, ...] = tuple(f.name for f in FIELDS)
# The 13 columns an export must carry (everything but the derived key).
EXPORT_FIELDS: tuple[Field, ...] = tuple(f for f in FIELDS if f.header is not None)
REQUIRED_NAMES: tuple[str, ...] = tuple(f.name for f in EXPORT_FIELDS)
HEADER_TO_NAME: dict[str, str] = {f.header: f.name for f in EXPORT_FIELDS}

# Raw cell columns of one export line, in file order (notes only when a file has it).
RAW_COLUMNS: tuple[str, ...] = tuple(f.source for f in EXPORT_FIELDS) + ("notes",)
SOURCE_TO_NAME: dict[str, str] = {f.source: f.name for f in EXPORT_FIELDS}

KEY_PARTS: tuple[str, ...] = ("Account", "Invoice", "Item")
RANK_COLUMN = "Shipped"
# Tie-breakers after the largest Shipped: every other stored column, in stored order.
TIE_BREAKERS: tuple[str, ...] = tuple(c for c in STORED_COLUMNS if c != RANK_COLUMN)

# Cell texts read as a missing value (the CSV reader's default NA tokens).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Text written in place of a missing part inside the Record key.
MISSING_KEY_PART = "nan"

STORED_SCHEMA = T.StructType([T.StructField(f.name, f.spark_type, True) for f in FIELDS])


def stored_ddl() -> str:
    """The stored table as a DDL column list."""
    return ", ".join(f"`{f.name}` {f.spark_type.simpleString()}" for f in FIELDS)
