"""What changed between two published versions of the stored table.

Keys are dealt to ranges by their hash, and each range gets a checksum in both
versions. That takes one pass without moving rows. Only rows of ranges whose
checksums differ are then brought together and compared key by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.contract import STORED_COLUMNS
from loadwright.functions.keys import best_first, same_key
from loadwright.operators.dedup import keep_best
from loadwright.plans.loads import full_rebuild_from_exports
from loadwright.plans.replay import replay_load_runs
from loadwright.plans.report import accepted_lines
from loadwright.session import materialize, scratch_path
from loadwright.sinks.tables import publish, read_stored

RANGES = 1 << 16


def _range_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(RANGES)).cast("int")


def _checksums(rows: DataFrame) -> DataFrame:
    """Per range the number of rows and two sums over their hashes; equal rows count as often as they occur."""
    low = F.lit((1 << 31) - 1)
    first, second = F.xxhash64(*STORED_COLUMNS).bitwiseAND(low), F.xxhash64(F.lit(1), *STORED_COLUMNS).bitwiseAND(low)
    nulls = F.xxhash64(*[F.col(c).isNull() for c in STORED_COLUMNS]).bitwiseAND(low)  # hashes skip nulls
    return rows.groupBy(_range_of(same_key("Record")).alias("_range")).agg(
        F.struct(F.count(F.lit(1)), F.sum(first), F.sum(second), F.sum(nulls)).alias("_sum"))


def changed_keys(older: DataFrame, newer: DataFrame) -> DataFrame:
    """The rows by which two tables of the stored columns differ: key, change and the row's columns.

    change is 'added' or 'removed' for a key of one table only; for a key whose
    rows differ in any column, 'changed_from' has the older row and
    'changed_to' the newer. Where a table repeats a key, its best row counts.
    Missing keys match each other, and so do missing values.
    """
    before, after = _checksums(older), _checksums(newer).withColumnRenamed("_sum", "_new")
    differing = materialize(before.join(after, "_range", "full").where(~F.col("_sum").eqNullSafe(F.col("_new"))).select("_range"))
    differing = F.broadcast(differing)  # no more than RANGES numbers

    def side(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select(same_key("Record").alias("_key"), *STORED_COLUMNS).withColumn("_range", _range_of(F.col("_key")))
        best = keep_best(rows.join(differing, "_range", "left_semi"), F.col("_key"), best_first())
        return best.select("_key", F.struct(*STORED_COLUMNS).alias(name))

    both = side(older, "_old").join(side(newer, "_new"), "_key", "full").where(~F.col("_old").eqNullSafe(F.col("_new")))

    def entry(change: str, alone: str, row: str, present: Column) -> Column:
        return F.when(present, F.struct(F.when(present & F.col(alone).isNull(), change).otherwise(
            "changed_from" if row == "_old" else "changed_to").alias("change"), F.col(row).alias("row")))

    entries = F.filter(F.array(entry("removed", "_new", "_old", F.col("_old").isNotNull()),
                               entry("added", "_old", "_new", F.col("_new").isNotNull())), lambda e: e.isNotNull())
    return (both.select(F.col("_key.key").alias("key"), F.explode(entries).alias("_entry"))
            .select("key", "_entry.change", *[F.col("_entry.row")[c].alias(c) for c in STORED_COLUMNS]))


def compare_versions(spark: SparkSession, root: str, older: int, newer: int) -> DataFrame:
    """The rows added, removed and changed between two versions of the table at `root`."""
    return changed_keys(read_stored(spark, root, older), read_stored(spark, root, newer))


def requested_and_rebuilt(spark: SparkSession, folder: str) -> DataFrame:
    """What a full rebuild changes in the table that the requested loads left, both published first."""
    root, lines = scratch_path(spark, "table"), accepted_lines(spark, folder)
    older = publish(replay_load_runs(spark, folder, lines), root, unique=True)
    newer = publish(full_rebuild_from_exports(spark, folder, lines), root, unique=True)
    return compare_versions(spark, root, older.number, newer.number)
