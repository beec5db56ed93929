"""What the deduplicated invoice lines tell about deliveries: short ones, and ones invoiced twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.keys import folded
from loadwright.plans.loads import full_rebuild_from_exports
from loadwright.session import materialize


def waits_for_items(table: DataFrame) -> DataFrame:
    """Lines that shipped less than was ordered, with the store's next delivery of the item on a later date.

    Deliveries are first reduced to one row for each store, item and date, so
    what is searched for an item grows with its dates and not with its lines.
    The table is read twice; pass a stored one.
    """
    item = ["store", "Product", "ShipDate"]
    lines = (table.withColumn("store", folded("Account")).dropna(subset=[*item, "Shipped"])
             .select("Record", *item, "Ordered", "Shipped"))
    dates = lines.groupBy(item).agg(F.when(F.max("Shipped") > 0, F.col("ShipDate")).alias("_received"))
    later = Window.partitionBy("store", "Product").orderBy(F.desc("ShipDate")).rowsBetween(Window.unboundedPreceding, -1)
    following = dates.withColumn("next_received", F.min("_received").over(later)).drop("_received")
    short = F.col("Ordered").cast("int") - F.col("Shipped")
    return (lines.where((F.col("Ordered") > F.col("Shipped")) & (F.col("Shipped") >= 0)).join(following, item)
            .select("Record", *item, short.alias("short"), "next_received", F.datediff("next_received", "ShipDate").alias("days_waited")))


def short_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the rebuilt table shipped short of the order, and how long the store then waited for the item."""
    return waits_for_items(materialize(full_rebuild_from_exports(spark, folder).select(
        "Record", "Account", "Product", "ShipDate", "Ordered", "Shipped")))


def invoiced_twice(table: DataFrame) -> DataFrame:
    """Deliveries of the same goods, quantity and price to one store on one date under two or more invoices.

    Invoice numbers of digits are compared without leading zeros. Repeated
    invoices are dropped on the map side before a delivery's rows meet.
    """
    delivery = ["store", "Product", "ShipDate", "Shipped", "UnitPrice"]
    number = F.when(F.col("Invoice").rlike(r"^[0-9]+\z"), F.regexp_replace("Invoice", "^0+(?=[0-9])", "")).otherwise(F.col("Invoice"))
    return (table.withColumns({"store": folded("Account"), "_invoice": number}).dropna(subset=[*delivery, "_invoice"])
            .where(F.col("Shipped") > 0).groupBy(delivery).agg(F.array_sort(F.collect_set("_invoice")).alias("invoices"))
            .where(F.size("invoices") >= 2))


def double_invoiced_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries in the rebuilt table that were probably invoiced twice."""
    return invoiced_twice(full_rebuild_from_exports(spark, folder))
