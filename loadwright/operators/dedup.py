"""Picking and ranking rows within a key.

keep_best is `row_number() = 1` over a window. Spark plans it as a partial
top-1 on each map partition before the shuffle and a final top-1 after it,
so even a key holding a third of all rows sends at most one row per map
partition through the exchange.

number_within ranks every row of its key (rank 2, 3, ...). A plain window
would put a hot key in one task, so keys above a size threshold are
range-partitioned on (key, order): one hot key is spread over several
ranges, each range numbers its own rows, and a small table of per-range
offsets (at most two keys per range can cross a range boundary, so it holds
at most 2 x partitions rows and is safe to broadcast) turns local numbers
into ranks within the key. The ranged rows are checkpointed once (to the
cluster's checkpoint folder), so the offsets and the local numbers are
computed from the same range assignment. Ordinary keys take one plain
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.operators.sizing import BROADCAST_ROW_LIMIT, has_at_most
from loadwright.session import materialize, shuffle_partitions


def keep_best(df: DataFrame, key: Column | list[Column], order: list[Column]) -> DataFrame:
    """One whole row per key value: the first by `order` (a total order). NULL keys form one group."""
    keys = key if isinstance(key, list) else [key]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _sort_key(key: Column) -> Column:
    """A NULL-free, orderable stand-in for the key: NULL keys sort first, as one group."""
    return F.struct(key.isNotNull().alias("present"), F.coalesce(key, F.lit("")).alias("value"))


# A key with more rows than this is ranked by the range-split path instead of a plain window.
HOT_GROUP_ROWS = 1_000_000


def number_within(df: DataFrame, key: Column, order: list[Column], name: str = "rank",
                  partitions: int | None = None, hot_rows: int = HOT_GROUP_ROWS, keys: DataFrame | None = None) -> DataFrame:
    """Add `name`: 1, 2, ... within each key value, by `order` (which must be total).

    Skew-safe: no key with more than `hot_rows` rows is gathered into a single
    task. Rows per key are counted first (combined map-side); ordinary keys
    are numbered by a plain window, the hot ones by ranges. When no key is
    hot, that is one shuffle; when the hot keys are too many to broadcast,
    every key takes the range path. Where df is costly to compute, keys may be
    a cheaper table to count: one column with each key at least as often.
    """
    keyed = df.withColumn("_sk", _sort_key(key))
    counted = keyed if keys is None else keys.select(_sort_key(F.col(keys.columns[0])).alias("_sk"))
    sizes = counted.groupBy("_sk").agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > hot_rows).select("_sk")
    if hot.isEmpty():
        return _plain_number(keyed, order, name)
    if not has_at_most(hot, BROADCAST_ROW_LIMIT):
        return _ranged_number(keyed, order, name, partitions)
    hot = F.broadcast(hot)
    ordinary = _plain_number(keyed.join(hot, "_sk", "left_anti"), order, name)
    heavy = _ranged_number(keyed.join(hot, "_sk", "left_semi"), order, name, partitions)
    return ordinary.unionByName(heavy)


def number_in_order(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """All rows in order, with `name` (bigint) counting from 1.

    Sorts once. The sorted partitions are stored, so a row's place in its
    partition plus the sizes of the partitions before it is its position.
    """
    # The id holds the partition in its upper bits and the place in it in the lower 33.
    ordered = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))  # one row for each partition
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + place + 1).drop("_id", "_part", "_offset"))


def _plain_number(keyed: DataFrame, order: list[Column], name: str) -> DataFrame:
    w = Window.partitionBy("_sk").orderBy(*order)
    return keyed.withColumn(name, F.row_number().over(w)).drop("_sk")


def _ranged_number(keyed: DataFrame, order: list[Column], name: str, partitions: int | None) -> DataFrame:
    """Number rows within `_sk` by range partitions over (key, order), for keys of any size."""
    spark = keyed.sparkSession
    parts = partitions or shuffle_partitions(spark)
    # Range bounds come from sampling, so every reader must see one materialised copy:
    # a reliable checkpoint fixes each row's range id (and cuts the lineage).
    ranged = materialize(keyed.repartitionByRange(parts, F.col("_sk").asc(), *order)
                         .withColumn("_part", F.spark_partition_id()))

    # Keys that can cross a range boundary: the first and last key of each range.
    bounds = ranged.groupBy("_part").agg(F.min("_sk").alias("lo"), F.max("_sk").alias("hi"))
    edge_keys = (bounds.select(F.col("lo").alias("_sk")).union(bounds.select(F.col("hi").alias("_sk")))
                 .distinct())
    edge_counts = (ranged.join(F.broadcast(edge_keys), "_sk", "left_semi")
                   .groupBy("_part", "_sk").agg(F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("_sk").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = edge_counts.select("_part", "_sk", F.coalesce(F.sum("_n").over(before), F.lit(0))
                                 .alias("_offset"))

    local = Window.partitionBy("_part", "_sk").orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    # offsets has at most 2 rows per range partition: a proven bound, so it is broadcast.
    out = numbered.join(F.broadcast(offsets), ["_part", "_sk"], "left")
    return (out.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
            .drop("_sk", "_part", "_local", "_offset"))
