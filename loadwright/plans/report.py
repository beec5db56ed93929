"""From raw export lines to clean, typed, keyed invoice lines.

Cells arrive as text under the column their position in the file carries.
`clean_lines` converts every cell with the contract's rule in one projection
(no shuffle, no Python per row) and records, per line, the stored names of the
cells that cannot be loaded. Everything about one week's report, invalid
values and set-aside lines is a filter or an explode over that projection.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.contract import EXPORT_FIELDS, FIELDS, RAW_COLUMNS, STORED_COLUMNS
from loadwright.functions.cleaning import add_cleaned, cached_columns, clean_cell, identifier, money, quantity, ship_date
from loadwright.functions.keys import record_key
from loadwright.operators.sizing import PUSHDOWN_VALUE_LIMIT, column_in, restrict_to_keys
from loadwright.session import store
from loadwright.sources.exports import DEFAULT_WEEK, as_date, file_facts, require_week_files
from loadwright.sources.tables import read_table

LINE_ID = ("file_id", "line_no")
REPORT_COLUMNS = LINE_ID + STORED_COLUMNS


class InvalidValuesError(ValueError):
    """A load was told to fail on invalid values and met some."""


class RejectedHeadersError(ValueError):
    """A load met an export file whose headers lack required columns."""


def _line_columns() -> dict:
    bad = [F.when(~F.col(f"{f.name}__ok"),
                  F.struct(F.lit(f.name).alias("column"), F.col(f.source).alias("value"),
                           F.lit("too_long" if f.max_length else "unparseable").alias("reason")))
           for f in EXPORT_FIELDS]
    line_ok = F.lit(True)
    for f in EXPORT_FIELDS:
        line_ok = line_ok & F.col(f"{f.name}__ok")
    return {"Record": record_key("Account", "Invoice", "Item"), "line_ok": line_ok,
            "bad_cells": F.filter(F.array(*bad), lambda x: x.isNotNull())}


def cell_rules() -> list[tuple[str, str, str, int | None]]:
    """Name, kind, raw column and length limit of each export column, as add_cleaned takes them."""
    return [(f.name, f.kind, f.source, f.max_length) for f in EXPORT_FIELDS]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Every export line with its 13 cleaned columns, Record, and its invalid cells.

    Adds `line_ok` (every cell can be loaded) and `bad_cells`: one struct
    (column, value, reason) per cell that cannot be loaded, in stored order;
    reason is 'unparseable' or 'too_long'. Raw cells are kept so that reports
    can show them.
    """
    out = add_cleaned(lines, cell_rules()).withColumns(cached_columns(_line_columns))
    out = out.drop(*[f"{f.name}__ok" for f in EXPORT_FIELDS])
    # Counting lines read and lines valid here also keeps later filters on line_ok above this
    # point: Catalyst does not push a filter through an observation, so it reads the flag
    # instead of running every parser a second time below the projections.
    return out.observe(f"cleaned_lines_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("lines"),
                       F.count_if("line_ok").alias("valid"))


def report_columns(df: DataFrame) -> DataFrame:
    """The report's columns in the declared types and order."""
    types = {f.name: f.spark_type for f in FIELDS}
    return df.select(F.col("file_id").cast("bigint"), F.col("line_no").cast("int"),
                     *[F.col(c).cast(types[c]).alias(c) for c in STORED_COLUMNS])


def accepted_week_files(files: DataFrame, week: str | dt.date | None = None) -> DataFrame:
    """Catalog rows of files a load can use: a week in the name and accepted headers."""
    cat = file_facts(files).where(F.col("usable"))
    if week is not None:
        cat = cat.where(F.col("week") == F.lit(as_date(week)))
    return cat


def lines_of_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Export lines of the given catalog rows, with the file's week attached.

    The file table is small next to the lines; Spark's size estimate makes
    this a broadcast join and falls back to a sort-merge join beyond its
    threshold.
    """
    lines = read_table(spark, folder, "export_lines")
    return lines.join(files.select("file_id", "week"), "file_id")


def lines_of_ids(spark: SparkSession, folder: str, file_ids: list[int]) -> DataFrame:
    """Export lines of a short list of files, pruned in the scan by an IN filter."""
    lines = read_table(spark, folder, "export_lines")
    if len(file_ids) <= PUSHDOWN_VALUE_LIMIT:
        return lines.where(column_in("file_id", file_ids))
    ids = spark.createDataFrame([(i,) for i in file_ids], "file_id bigint")
    return lines.join(ids, "file_id", "left_semi")


def valid_lines(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("line_ok"))


def week_lines(spark: SparkSession, folder: str, week: str | dt.date = DEFAULT_WEEK, on_invalid: str = "set_aside",
               on_bad_header: str = "set_aside", repair: bool = False) -> DataFrame:
    """The cleaned lines of one week's export files, invalid ones included.

    Files with rejected headers contribute nothing (or raise, with
    on_bad_header='raise'). With on_invalid='raise', a line that cannot be
    loaded raises at once. repair accepts a file whose one unknown header
    stands for its one missing column.
    """
    for option, value in (("on_invalid", on_invalid), ("on_bad_header", on_bad_header)):
        if value not in ("set_aside", "raise"):
            raise ValueError(f"{option} must be 'set_aside' or 'raise', not {value!r}")
    week_files = require_week_files(spark, folder, week, repair)
    rejected = [f for f in week_files if not f.accepted]
    if on_bad_header == "raise" and rejected:
        detail = "; ".join(f"{r.file_path}: missing {', '.join(r.missing)}" for r in rejected)
        raise RejectedHeadersError(f"export files lack required columns: {detail}")
    ids = [f.file_id for f in week_files if f.accepted]
    cleaned = clean_lines(lines_of_ids(spark, folder, ids).withColumn("week", F.lit(as_date(week))))
    if on_invalid == "raise":
        raise_on_invalid(cleaned)
    return cleaned


def load_report(spark: SparkSession, folder: str, week: str | dt.date = DEFAULT_WEEK,
                on_invalid: str = "set_aside", on_bad_header: str = "set_aside",
                repair: bool = False) -> DataFrame:
    """One week's export files as clean, typed, keyed invoice lines; repeats stay.

    Lines with an invalid cell are left out (or the load fails before anything
    is written, with on_invalid='raise'). The options are those of week_lines.
    """
    return report_columns(valid_lines(week_lines(spark, folder, week, on_invalid, on_bad_header, repair)))


def raise_on_invalid(cleaned: DataFrame) -> None:
    sample = invalid_cells(cleaned).limit(20).collect()
    if sample:
        detail = "; ".join(f"file {r.file_id} line {r.line_no} {r.column}={r.value!r} ({r.reason})"
                           for r in sample)
        raise InvalidValuesError(f"export lines hold values that cannot be loaded: {detail}")


def accepted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The valid lines of every file with accepted headers, cleaned and stored once for several readers."""
    files = file_facts(read_table(spark, folder, "export_files")).where("accepted")
    lines = restrict_to_keys(read_table(spark, folder, "export_lines"), files, "file_id")
    return store(valid_lines(clean_lines(lines)).select(*REPORT_COLUMNS), "accepted-lines")


def all_weeks_report(spark: SparkSession, folder: str, with_week: bool = False, accepted: DataFrame | None = None) -> DataFrame:
    """load_report rows of every week (all usable files, resends included).

    with_week adds the week-ending date of each line's file. Pass accepted_lines
    where they were stored already.
    """
    files = accepted_week_files(read_table(spark, folder, "export_files"))
    if accepted is None:
        cleaned = valid_lines(clean_lines(lines_of_files(spark, folder, files)))
    else:
        cleaned = accepted.join(files.select("file_id", "week"), "file_id")
    out = cleaned.select(F.col("file_id").cast("bigint"), F.col("line_no").cast("int"),
                         *[F.col(f.name).cast(f.spark_type).alias(f.name) for f in FIELDS],
                         *(["week"] if with_week else []))
    return out


def invalid_cells(cleaned: DataFrame) -> DataFrame:
    """One row per invalid cell: file_id, line_no, Record, column, value, reason."""
    return (cleaned.where(F.size("bad_cells") > 0)
            .select("file_id", "line_no", "Record", F.inline("bad_cells"))
            .select(F.col("file_id").cast("bigint"), F.col("line_no").cast("int"), "Record",
                    "column", "value", "reason"))


def invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every value in lines of usable week files that cannot be loaded, with the reason."""
    files = accepted_week_files(read_table(spark, folder, "export_files"))
    return invalid_cells(clean_lines(lines_of_files(spark, folder, files)))


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line a load would not load, whole, with why.

    reason is the first that applies of 'no_week' (the file name gives no
    week), 'bad_header' (required columns missing) and 'invalid_value';
    bad_columns lists the stored names of invalid cells for the last.
    """
    cat = file_facts(read_table(spark, folder, "export_files")).select("file_id", "week", "accepted")
    lines = read_table(spark, folder, "export_lines")
    # The catalog has one row per file: far smaller than the lines, joined on file_id.
    joined = lines.join(cat, "file_id", "left")
    cleaned = clean_lines(joined)
    reason = (F.when(F.col("week").isNull(), "no_week")
              .when(~F.coalesce(F.col("accepted"), F.lit(False)), "bad_header")
              .when(F.size("bad_cells") > 0, "invalid_value"))
    bad_cols = F.when(reason == "invalid_value", F.transform("bad_cells", lambda x: x["column"])) \
        .otherwise(F.array().cast("array<string>"))
    return (cleaned.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.col("file_id").cast("bigint"), F.col("line_no").cast("int"), "reason",
                    bad_cols.alias("bad_columns"), *RAW_COLUMNS))


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line, of every file, in the 14 declared types; NULL where a cell fails.

    Record is built before lengths are checked; over-long values become NULL.
    """
    lines = read_table(spark, folder, "export_lines")
    cleaned = add_cleaned(lines, cell_rules()).withColumn("Record", record_key("Account", "Invoice", "Item"))
    return report_columns(cleaned.withColumns({f.name: F.when(F.col(f"{f.name}__ok"), F.col(f.name)) for f in EXPORT_FIELDS}))


def clean_column_report(spark: SparkSession, folder: str, sources: tuple[str, ...], rule,
                        value_name: str, value_type: str) -> DataFrame:
    """One row per (line, column) for the given raw columns: raw text, cleaned value, valid."""
    lines = read_table(spark, folder, "export_lines")
    parts = []
    for src in sources:
        value, ok = rule(src)
        parts.append(F.struct(F.lit(src).alias("column"), F.col(src).alias("raw"),
                              value.cast(value_type).alias(value_name), ok.alias("valid")))
    return (lines.select(F.col("file_id").cast("bigint"), F.col("line_no").cast("int"),
                         F.inline(F.array(*parts))))


MONEY_SOURCES = ("average_unit_price", "average_unit_cost", "ext_price", "ext_cost")
QUANTITY_SOURCES = ("qty_ordered", "qty_shipped")
IDENTIFIER_SOURCES = ("invoice_no", "customer_no", "dc_item_no", "brand_item_no")


def clean_money(spark: SparkSession, folder: str) -> DataFrame:
    """The four money columns of every line as exact cents, with validity."""
    return clean_column_report(spark, folder, MONEY_SOURCES, money, "amount", "decimal(18,2)")


def clean_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Both quantity columns of every line as 16-bit whole numbers, with validity."""
    return clean_column_report(spark, folder, QUANTITY_SOURCES, quantity, "quantity", "smallint")


def clean_identifier(spark: SparkSession, folder: str) -> DataFrame:
    """The four identifier columns cut at the first '.', with the length check."""
    limits = {f.source: f.max_length for f in EXPORT_FIELDS}
    return clean_column_report(spark, folder, IDENTIFIER_SOURCES,
                               lambda s: identifier(s, limits[s]), "value", "string")


def clean_ship_date(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice date of every line parsed into a date, with validity."""
    lines = read_table(spark, folder, "export_lines")
    value, ok = ship_date("invoice_date")
    return lines.select(F.col("file_id").cast("bigint"), F.col("line_no").cast("int"),
                        F.col("invoice_date").alias("raw"), value.alias("ship_date"), ok.alias("valid"))


def record_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """The key Account.Invoice.Item of every export line ('nan' for a missing part)."""
    lines = read_table(spark, folder, "export_lines")
    account = clean_cell("text", "store")[0]
    invoice = clean_cell("identifier", "invoice_no")[0]
    item = clean_cell("identifier", "dc_item_no")[0]
    return lines.select(F.col("file_id").cast("bigint"), F.col("line_no").cast("int"),
                        record_key(account, invoice, item).alias("Record"))


def preview(spark: SparkSession, folder: str, week: str | dt.date = DEFAULT_WEEK, rows: int = 5) -> DataFrame:
    """The first rows of one week's report by file_id then line_no: a repeatable preview."""
    return load_report(spark, folder, week).orderBy("file_id", "line_no").limit(rows)
