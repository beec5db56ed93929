"""Taking a wrongly sent week back out of the stored table.

The table holds only each key's best row, so what a week superseded has to be
found again. That concerns just the keys whose stored row is the week's own
best row: they alone are ranked again, from history and the other weeks'
exports, whose lines are cleaned only where their key is one of these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.contract import STORED_COLUMNS
from loadwright.functions.cleaning import clean_cell
from loadwright.functions.keys import best_first, rank_value, record_key, same_key
from loadwright.operators.dedup import keep_best
from loadwright.operators.sizing import join_checked
from loadwright.plans.loads import best_per_key, full_rebuild_from_exports
from loadwright.plans.report import accepted_week_files, clean_lines, lines_of_files, report_columns, valid_lines
from loadwright.session import materialize, scratch_path
from loadwright.sinks.tables import Version, latest_version, publish, publish_changes, read_stored
from loadwright.sources.exports import DEFAULT_WEEK, as_date
from loadwright.sources.tables import read_table, stored_rows


def lines_with_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Raw export lines whose key is among `keys` (a table of `_key`); only the key's cells are cleaned."""
    account, invoice, item = clean_cell("text", "store")[0], clean_cell("identifier", "invoice_no")[0], clean_cell("identifier", "dc_item_no")[0]
    keyed = lines.withColumn("_key", same_key(record_key(account, invoice, item)))
    return join_checked(keyed, keys, "_key", "left_semi").drop("_key")


def withdraw_week(spark: SparkSession, exports: str, root: str, week: str | dt.date) -> Version | None:
    """Make the table at `root` what it would be had no export file of `week` been received.

    All files named for the week are withdrawn, resends included. A key that
    only they carried leaves the table; one whose row came from them gets its
    best remaining row. The table has to hold one row per key, made from the
    history and exports in `exports`. Only changed rows are written; None says
    that the week has no files, and nothing was.
    """
    files = materialize(accepted_week_files(read_table(spark, exports, "export_files")).select("file_id", "week"))
    own, others = files.where(F.col("week") == F.lit(as_date(week))), files.where(F.col("week") != F.lit(as_date(week)))
    if own.isEmpty():
        return None
    number = latest_version(spark, root).number + 1

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.select("*", same_key("Record").alias("_key"), rank_value().alias("_rank"))

    withdrawn = materialize(ranked(best_per_key(report_columns(valid_lines(clean_lines(lines_of_files(spark, exports, own)))))
                                   .select(*STORED_COLUMNS)).select("_key", "_rank"))
    # A rank value covers every column, so equal ones mean equal rows.
    lost = materialize(join_checked(ranked(read_stored(spark, root)), withdrawn, ["_key", "_rank"], "left_semi"))
    keys = lost.select("_key")
    history = join_checked(stored_rows(spark, exports).withColumn("_key", same_key("Record")), keys, "_key", "left_semi")
    lines = clean_lines(lines_with_keys(lines_of_files(spark, exports, others), keys))
    remaining = ranked(history.select(*STORED_COLUMNS).unionByName(report_columns(valid_lines(lines)).select(*STORED_COLUMNS)))
    best = keep_best(remaining, F.col("_key"), best_first()).select(
        "_key", F.col("_rank").alias("_next"), F.struct(*STORED_COLUMNS).alias("_row"))
    changed = (lost.join(best, "_key", "left").where(F.col("_next").isNull() | (F.col("_next") != F.col("_rank")))
               .withColumn("_removed", F.col("_row").isNull()))
    rows = changed.select("_removed", *[F.when(F.col("_removed"), F.col(c)).otherwise(F.col("_row")[c]).alias(c) for c in STORED_COLUMNS])
    return publish_changes(rows, root, number=number)


def table_without_week(spark: SparkSession, folder: str, week: str | dt.date = DEFAULT_WEEK) -> DataFrame:
    """Publish the table rebuilt from all exports, withdraw one week from it, and read it back."""
    root = scratch_path(spark, "table")
    publish(full_rebuild_from_exports(spark, folder), root, unique=True)
    withdraw_week(spark, folder, root, week)
    return read_stored(spark, root)
