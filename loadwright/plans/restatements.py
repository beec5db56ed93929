"""Which weekly totals each load request changed, so that readers of published figures know why they moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.plans.metrics import invoice_week
from loadwright.plans.replay import key_versions

TOTALS = {"lines": "bigint", "shipped": "bigint", "ext_price": "decimal(28,2)"}


def restated_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each accepted request and invoice week whose totals it changed, with the totals before and after.

    A request changes the table by the rows it puts in and those that they
    replace. So every version of a key counts towards its week from its own
    request on, and no more from the request of the key's next version; the
    table is never rebuilt for each request.
    """
    replaced = F.lead(F.col("order")).over(Window.partitionBy("key").orderBy("order"))
    replaced_by = F.lead(F.col("run_id")).over(Window.partitionBy("key").orderBy("order"))
    rows = key_versions(spark, folder).select(
        invoice_week().alias("week"), F.lit(1).alias("lines"), F.coalesce("Shipped", F.lit(0)).cast("int").alias("shipped"),
        F.coalesce("ExtPrice", F.lit(0)).alias("ext_price"),
        F.array(F.struct("order", "run_id", F.lit(1).alias("sign")),
                F.struct(replaced.alias("order"), replaced_by.alias("run_id"), F.lit(-1).alias("sign"))).alias("steps"))
    steps = rows.where("week is not null").select("week", *TOTALS, F.inline("steps")).where(F.col("order").isNotNull())
    changes = steps.groupBy("week", "order", "run_id").agg(*[F.sum(F.col(t) * F.col("sign")).cast(kind).alias(t) for t, kind in TOTALS.items()])
    so_far = Window.partitionBy("week").orderBy("order")  # at most one row for each request
    totals = {f"{t}_after": F.sum(t).over(so_far).cast(kind) for t, kind in TOTALS.items()}
    changed = (F.col("lines") != 0) | (F.col("shipped") != 0) | (F.col("ext_price") != 0)
    return (changes.withColumns(totals).where((F.col("order") > 0) & changed)
            .select("run_id", "week", *[c for t, kind in TOTALS.items() for c in (
                (F.col(f"{t}_after") - F.col(t)).cast(kind).alias(f"{t}_before"), F.col(f"{t}_after"))]))
