"""Dealing documents into shards of equal size by sampled splitters.

Documents are ordered by a hash of their text, so that copies stand side by
side. Keys sampled in proportion to size give quantile boundaries that cut this
order into ranges; a text copied so often that it would overfill one gets a
range of its own, which is subdivided. Running sums inside each range, plus
the sizes of the ranges before it, give every document its exact place in the
whole order, and the place gives the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.llm.batches import read_documents
from loadwright.llm.ranges import range_of
from loadwright.session import materialize

SHARDS = 24
# Bytes that a record takes besides its text.
RECORD_OVERHEAD = 8
ROWS_PER_RANGE = 250_000
SAMPLES_PER_RANGE = 32
# Copies stay in one shard if together they take at most this part of a shard.
WHOLE_GROUP_SHARE = 0.01


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut the rows into ranges of about equal size, from a size-weighted sample.

    The sample holds about SAMPLES_PER_RANGE keys for each range; hashing
    decides what is drawn, so a repeated task draws the same.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("_key", "doc_id", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    draws = F.floor(F.col("size") * wanted / total + chance)
    sample = rows.select("_key", draws.alias("draws")).where("draws > 0").orderBy("_key").collect()
    drawn = sum(r["draws"] for r in sample)
    found, seen = [], 0
    for row in sample:
        seen += row["draws"]
        if seen * ranges >= (len(found) + 1) * drawn and len(found) < ranges - 1:
            found.append(row["_key"])
    return sorted(set(found))


def assign_shards(docs: DataFrame, shards: int = SHARDS, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """doc_id, size, text_crc32, shard (0 to shards - 1) and slot (0, 1, ... in each shard).

    Reads doc_id and text. A shard's size is off by about one percent at most,
    or by half of the documents at its two ends where that is more. Copies of a text share a
    shard unless they outweigh that percent. A null text counts as empty;
    repeated rows take a slot each; no rows give no rows.
    """
    binary = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(binary) + RECORD_OVERHEAD).cast("long").alias("size"),
                       F.crc32(binary).alias("text_crc32"), F.xxhash64(binary).alias("_key"))
    rows = materialize(rows)
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(1))).first()
    ranges = max(4 * shards, -(-count // rows_per_range))

    # Fewer than half the ranges; the table of offsets below is bounded by the number of ranges as well.
    full = 2 * max(1, count // ranges)
    frequent = materialize(rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_copies"), F.sum("size").alias("_copies_bytes"))
                           .where(F.col("_copies") > full))
    alone = [key - below for key, in frequent.select("_key").collect() for below in (0, 1)]
    splitters = sorted({*_splitters(rows, total, ranges), *alone})
    piece = F.pmod(F.xxhash64("doc_id"), F.coalesce(F.ceil(F.col("_copies") / full), F.lit(1))).alias("_piece")
    ranged = (rows.join(F.broadcast(frequent), "_key", "left")
              .select(*rows.columns, "_copies_bytes", range_of(F.col("_key"), splitters).alias("_range"), piece))

    before = Window.orderBy("_range", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range", "_piece").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
               .select("_range", "_piece", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"))
               .withColumn("_range_at", F.min("_bytes_before").over(Window.partitionBy("_range"))))
    inside = Window.partitionBy("_range", "_piece").orderBy("_key", "doc_id")
    copies = Window.partitionBy("_range", "_piece", "_key")
    placed = (ranged
              .withColumn("_row", F.row_number().over(inside) - 1)
              .withColumn("_at", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .withColumn("_group_bytes", F.coalesce("_copies_bytes", F.sum("size").over(copies)))
              .withColumn("_group_at", F.min("_at").over(copies))
              .join(F.broadcast(offsets), ["_range", "_piece"]))
    together = F.col("_group_bytes") * shards <= F.lit(WHOLE_GROUP_SHARE * total)
    place = (F.when(together, F.col("_range_at") + F.col("_group_at"))
             .otherwise(F.col("_bytes_before") + F.col("_at") + F.floor(F.col("size") / 2)))
    placed = materialize(placed.select(
        "doc_id", "size", "text_crc32", F.floor(place * F.lit(shards) / F.lit(total)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.col("_row")).alias("_rank")))
    first = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return (placed.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_rank") - F.col("_first")).alias("slot")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, for parallel training readers."""
    return assign_shards(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
