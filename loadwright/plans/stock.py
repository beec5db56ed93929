"""How much of each brand item to hold: a quantity that the coming weeks' orders rarely exceed.

What is ordered in a period is mostly nothing and sometimes a lot, so a mean
says little. Items are compared with items that sold about as much before:
nine in ten of those had orders below the quantity that is returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.plans.loads import full_rebuild_from_exports
from loadwright.session import materialize
from loadwright.sources.exports import as_date

DEFAULT_CUTOFF = "2024-11-02"
HORIZON_DAYS = 56
SERVICE_LEVEL = 0.9
# Past periods whose orders are learned from, and groups of items with similar sales before them.
LEARNED_PERIODS = 6
GROUPS = 20
ACCURACY = 10_000


def _ordered(periods: Column) -> Column:
    return F.coalesce(F.sum(F.when(periods, F.col("Ordered").cast("bigint"))), F.lit(0).cast("bigint"))


def cover(table: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """For each item ordered up to the cutoff: the quantity to hold, and what was ordered in the 56 days after it.

    Time before the cutoff is cut into periods of 56 days. Each of the last six
    teaches what items ordered, given their mean over the periods before it.
    Rows after the cutoff serve only for `ordered`. The quantity is 0 for items
    unlike any that were learned from, as with less than two periods of orders.
    """
    period = F.floor(F.datediff(F.lit(as_date(cutoff)), "ShipDate") / HORIZON_DAYS)  # 0 ends at the cutoff, -1 follows it
    rows = table.where(F.col("Product").isNotNull() & F.col("ShipDate").isNotNull() & (F.col("Ordered") > 0)).withColumn("_period", period)
    known = F.col("_period")
    items = materialize(rows.groupBy("Product").agg(
        F.max("_period").alias("_first"), _ordered(known == -1).alias("ordered"), _ordered(known >= 0).alias("_total"),
        F.array(*[F.struct(F.lit(k).alias("k"), _ordered(known == k).alias("target"), _ordered(known > k).alias("older"))
                  for k in range(LEARNED_PERIODS)]).alias("_past")).where("_first >= 0"))
    periods = (items.agg(F.max("_first")).first()[0] or 0) + 1
    learned = (items.select("_first", F.inline("_past")).where("_first > k")
               .select("target", (F.col("older") / (periods - 1 - F.col("k"))).alias("_mean")))
    steps = learned.agg(F.percentile_approx("_mean", [n / GROUPS for n in range(1, GROUPS)], ACCURACY)).first()[0] or []
    bounds = F.array(*[F.lit(step) for step in sorted(set(steps))]).cast("array<double>")

    def grouped(df: DataFrame) -> DataFrame:
        return df.withColumn("_group", F.size(F.filter(bounds, lambda bound: bound <= F.col("_mean"))))

    quantities = grouped(learned).groupBy("_group").agg(F.percentile_approx("target", SERVICE_LEVEL, ACCURACY).alias("_cover"))
    now = grouped(items.withColumn("_mean", F.col("_total") / periods))
    return now.join(F.broadcast(quantities), "_group", "left").select(  # one row for each group
        "Product", F.coalesce("_cover", F.lit(0)).cast("double").alias("cover"), "ordered")


def stock_cover_forecast(spark: SparkSession, folder: str, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The stock of each item that covers eight weeks' orders nine times in ten, learned from the rebuilt table."""
    return cover(full_rebuild_from_exports(spark, folder), cutoff)
