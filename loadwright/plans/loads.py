"""The loads: merging a week's report into the stored table, keeping the best row per key.

Every load computes

    table := best_per_key(stored UNION ALL report)

where the best row of a key has the largest Shipped (NULL last), ties broken by
the other stored columns. The append and overwrite loads compare keys the way
the stored table's collation does (case and trailing spaces ignored); merging
two reports in memory compares them exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.contract import STORED_COLUMNS
from loadwright.functions.keys import best_first, folded, rank_value, same_key
from loadwright.operators.dedup import keep_best
from loadwright.operators.sizing import join_checked
from loadwright.plans.report import LINE_ID, all_weeks_report, load_report
from loadwright.session import materialize
from loadwright.sources.exports import DEFAULT_WEEK
from loadwright.sources.tables import sanitize_stored, stored_rows, table_scan


def stored_only(df: DataFrame) -> DataFrame:
    """The 14 stored columns, in stored order; extra columns are dropped."""
    return df.select(*STORED_COLUMNS)


def best_per_key(df: DataFrame, fold: bool = True) -> DataFrame:
    """One row per key: per folded Record by default, per exact Record with fold=False."""
    key = folded("Record") if fold else F.col("Record")
    return keep_best(df, key, best_first())


def merge(stored: DataFrame, report: DataFrame, fold: bool) -> DataFrame:
    """Stack two inputs by column name and keep the best row per key (one shuffle)."""
    both = stored_only(stored).unionByName(stored_only(report))
    return best_per_key(both, fold)


# Slots that mark keys: at most 16 MB of bits, which are broadcast.
MOST_SLOTS = 1 << 27


def merge_marked(unique: DataFrame, report: DataFrame, rows: int) -> DataFrame:
    """merge with folded keys for a table of one row per key and a report of `rows` rows: most stored rows stay where they are.

    The report's keys mark a bit each, by hash. Only stored rows whose bit is
    marked can share a key with the report, so only these are moved to it.
    """
    slots = min(MOST_SLOTS, max(1 << 15, 1 << (16 * rows).bit_length()))
    slot = F.pmod(F.xxhash64(folded("Record")), F.lit(slots)) + 1
    marks = (report.select(slot.alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits")))
    marks = F.broadcast(materialize(marks))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    stored = stored_only(unique).withColumn("_bucket", F.bitmap_bucket_number(slot)).join(marks, "_bucket", "left")
    return stored_only(stored.where(~marked)).unionByName(merge(stored.where(marked), report, True))


def merge_reports(spark: SparkSession, folder: str, week: str | dt.date = DEFAULT_WEEK) -> DataFrame:
    """Merge stored history with one week's report, best row per exact key across both."""
    return merge(stored_rows(spark, folder), load_report(spark, folder, week), fold=False)


def append_load(spark: SparkSession, folder: str, week: str | dt.date = DEFAULT_WEEK) -> DataFrame:
    """Default load: append a week's report, then keep the best row per folded key of the table.

    Stored rows are not cleaned again. A later, smaller Shipped never replaces
    a larger one, and loading the same week twice gives the same table.
    """
    return merge(stored_rows(spark, folder), load_report(spark, folder, week), fold=True)


def overwrite_load(spark: SparkSession, folder: str, week: str | dt.date = DEFAULT_WEEK) -> DataFrame:
    """Overwrite load: clean the stored rows again, merge them with the week, rewrite the table.

    History is kept; only identifiers cut at the first '.' and money rounded
    to cents can make it differ from the append load.
    """
    return merge(sanitize_stored(stored_rows(spark, folder)), load_report(spark, folder, week), fold=True)


def table_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove superseded rows from the whole stored table: best row per folded key."""
    return best_per_key(stored_rows(spark, folder), fold=True)


def full_rebuild_from_exports(spark: SparkSession, folder: str, accepted: DataFrame | None = None) -> DataFrame:
    """Backfill: best row per folded key over history and every usable weekly export.

    Pass accepted_lines where they were stored already.
    """
    return merge(stored_rows(spark, folder), all_weeks_report(spark, folder, accepted=accepted), fold=True)


def keep_best_per_record(spark: SparkSession, folder: str, week: str | dt.date = DEFAULT_WEEK) -> DataFrame:
    """The best row per exact Record of one week's report, with the line it came from."""
    report = load_report(spark, folder, week)
    return keep_best(report, F.col("Record"), best_first(*LINE_ID)).select(*LINE_ID, *STORED_COLUMNS)


def union_by_name(spark: SparkSession, folder: str, week: str | dt.date = DEFAULT_WEEK) -> DataFrame:
    """Stored rows (with id) stacked on a week's report (with file_id, line_no) by column name."""
    both = table_scan(spark, folder).unionByName(load_report(spark, folder, week), allowMissingColumns=True)
    return both.select("id", *LINE_ID, *STORED_COLUMNS)


def id_to_index(spark: SparkSession, folder: str, week: str | dt.date = DEFAULT_WEEK) -> DataFrame:
    """Merge inputs with the stored surrogate key renamed from id to index (NULL on report rows)."""
    stored = table_scan(spark, folder).withColumnRenamed("id", "index")
    report = load_report(spark, folder, week).withColumnRenamed("id", "index")
    both = stored.unionByName(report, allowMissingColumns=True)
    return both.select("index", *LINE_ID, *STORED_COLUMNS)


def changed_rows(unique: DataFrame, report: DataFrame, replaced: tuple[str, ...] = ()) -> DataFrame:
    """The rows with which a report changes a table of one row per folded key.

    That is the report's best row of each key that is new (then `_inserted`)
    or ranks before the stored row. Only stored rows of the report's keys are
    looked at, and none is moved unless the report is too large to broadcast.
    With replaced, `_replaced` has these columns of the stored row that gives
    way (NULL for a new key).
    """
    best = materialize(best_per_key(stored_only(report)).withColumn("_key", same_key("Record")))
    held = join_checked(stored_only(unique).withColumn("_key", same_key("Record")), best.select("_key"), "_key", "left_semi")
    given_up = [F.struct(*replaced).alias("_replaced")] if replaced else []
    held = held.select("_key", rank_value().alias("_held"), *given_up)
    return (best.join(held, "_key", "left").where(F.col("_held").isNull() | (rank_value() < F.col("_held")))
            .select(*STORED_COLUMNS, F.col("_held").isNull().alias("_inserted"), *(["_replaced"] if replaced else [])))
