"""Loading export files that were passed over because of how their name or one header was written.

A weekly load takes only files named `Week Ending MM-DD-YYYY.csv` whose headers
carry every column. Many of the others can still be read without a guess: the
date in the name lacks a zero or has a copy's number behind it, or one header
is misspelt. `recover_files` finds them, loads them into the table like any
other export, and says of each remaining file why it stays out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.contract import STORED_COLUMNS
from loadwright.operators.sizing import BROADCAST_ROW_LIMIT, restrict_to_keys
from loadwright.plans.loads import full_rebuild_from_exports
from loadwright.plans.report import clean_lines, valid_lines
from loadwright.plans.runs import LoadResult, apply_load, keep_invalid
from loadwright.session import materialize, scratch_path, store
from loadwright.sinks.tables import publish, read_stored
from loadwright.sources.exports import file_facts, mapped_headers, missing_names, unknown_names
from loadwright.sources.tables import read_table

# The week-ending date in any case, with one or two digits for month and day, and perhaps a copy's number.
READABLE_NAME = r"(?i)^week ending ([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})( \([0-9]+\))?\.csv\z"
NOTES = "Notes"


@dataclass(frozen=True)
class Recovery:
    """The load (None if no file could be repaired), the repaired files and those still left out.

    recovered: file_id, file_path, week, name_repaired, and the header that was
    read as another column (NULL where the headers were right). left_out:
    file_id, file_path, no_week (the name gives no date) and the missing columns.
    """

    load: LoadResult | None
    recovered: DataFrame
    left_out: DataFrame


def readable_week(name: Column) -> Column:
    """The week-ending date that a file name was meant to give, NULL where it gives none."""
    date = F.concat_ws("-", *[F.regexp_extract(name, READABLE_NAME, part) for part in (1, 2, 3)])
    return F.when(name.rlike(READABLE_NAME), F.try_to_date(date, "M-d-yyyy"))


def file_repairs(files: DataFrame) -> DataFrame:
    """The files that a load passes over, each with its possible repair; `repaired` tells whether it then loads.

    A header is replaced only where exactly one column is missing and exactly
    one header is unknown, the optional notes apart.
    """
    mapped = mapped_headers("headers")
    out = (file_facts(files).where(~F.col("usable"))
           .withColumns({"name_repaired": F.col("week").isNull(), "week": readable_week(F.col("name")),
                         "missing": missing_names(mapped), "_unknown": F.filter(unknown_names(mapped), lambda name: name != NOTES)}))
    one_each = ~F.col("accepted") & (F.size("missing") == 1) & (F.size("_unknown") == 1)
    out = out.withColumns({"header": F.when(one_each, F.get("_unknown", F.lit(0))), "read_as": F.when(one_each, F.get("missing", F.lit(0)))})
    loads = F.col("week").isNotNull() & (F.col("accepted") | F.col("header").isNotNull())
    return out.select("file_id", "file_path", "week", "name_repaired", "header", "read_as", "missing", loads.alias("repaired"))


def recover_files(spark: SparkSession, exports: str, root: str) -> Recovery:
    """Load every export file that loads passed over and that can be repaired into the table at `root`.

    Lines that cannot be loaded are kept beside the table. All files are
    loaded in one step, so a failure leaves the table unchanged; running it
    again changes nothing.
    """
    files = materialize(file_repairs(read_table(spark, exports, "export_files")))
    repaired = files.where("repaired")
    recovered = repaired.select("file_id", "file_path", "week", "name_repaired", "header", "read_as")
    left_out = files.where("not repaired").select("file_id", "file_path", F.col("week").isNull().alias("no_week"),
                                                  F.when(F.col("header").isNull(), F.col("missing")).alias("missing"))
    # The same files give the same batch, so lines set aside twice are read once.
    batch = repaired.agg(F.hex(F.bit_xor(F.xxhash64("file_id")))).first()[0]
    if batch is None:
        return Recovery(None, recovered, left_out)
    lines = restrict_to_keys(read_table(spark, exports, "export_lines"), repaired, "file_id")
    cleaned = store(clean_lines(lines).select("file_id", "line_no", *STORED_COLUMNS, "line_ok", "bad_cells"), "recovered-lines")
    keep_invalid(cleaned, root, f"recovered-{batch}")
    report = valid_lines(cleaned)
    rows = report.count()
    load = apply_load(report, root, counts={"uploaded": rows}, full_copy=rows > BROADCAST_ROW_LIMIT)
    return Recovery(load, recovered, left_out)


def table_with_recovered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the table rebuilt from all exports, add what repaired files bring, and read it back."""
    root = scratch_path(spark, "table")
    publish(full_rebuild_from_exports(spark, folder), root, unique=True)
    recover_files(spark, folder, root)
    return read_stored(spark, root)
