"""The stored table as three linked tables for dashboards: sales, stores and products.

Stores and products get integer ids that last: each publication starts from
the ids of the one before, and a member that has left the table keeps its own.
The three tables of a publication become visible together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.keys import folded
from loadwright.operators.dedup import number_in_order
from loadwright.operators.sizing import join_checked
from loadwright.plans.loads import full_rebuild_from_exports
from loadwright.session import materialize, scratch_path
from loadwright.sinks.tables import Version, latest_version, publish_together, read_together

SALES_COLUMNS = ("Record", "Invoice", "ShipDate", "Customer", "Item", "Ordered", "Shipped", "UnitPrice", "UnitCost", "ExtPrice", "ExtCost")


def _member(column: str):
    """A value in a form that joins a missing one with a missing one."""
    return F.struct(F.col(column).alias("value"))


def _with_ids(members: DataFrame, known: DataFrame | None, column: str) -> DataFrame:
    """All members ever published and the given ones, each with `<column>_id`; new ones get the next free ids."""
    name, first, new = f"{column}_id", 0, members.select(column).distinct()
    if known is not None:
        known = known.select(column, name)
        first = known.agg(F.max(name)).first()[0] or 0
        new = new.withColumn("_member", _member(column)).join(known.select(_member(column).alias("_member")), "_member", "left_anti")
    fresh = number_in_order(new.select(column), [F.col(column).asc_nulls_first()], name)
    fresh = fresh.select(column, (F.col(name) + first).cast("bigint").alias(name))
    return materialize(fresh if known is None else known.unionByName(fresh))


def _descriptions(sales: DataFrame) -> DataFrame:
    """Each product's commonest description; of equally common ones the first by code point."""
    counts = sales.dropna(subset=["product", "Description"]).groupBy("product", "Description").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("product").agg(F.min_by("Description", F.struct(-F.col("_n"), "Description")).alias("description"))


def publish_dashboard(table: DataFrame, root: str) -> Version:
    """Split a table of one row per key into sales, stores and products, and publish them together under `root`.

    A store is an account whatever its case and trailing spaces; products are
    compared exactly. Sales without an account or product belong to the store
    or product without a name. Raises ConcurrentLoadError, changing nothing,
    if another publication came in between.
    """
    spark = table.sparkSession
    last = latest_version(spark, root)
    known = {name: read_together(spark, root, name, last.number) if last else None for name in ("stores", "products")}
    sales = materialize(table.select(*SALES_COLUMNS, "Description", folded("Account").alias("store"), F.col("Product").alias("product")))
    stores = _with_ids(sales, known["stores"], "store")
    products = _with_ids(sales, known["products"], "product")
    linked = sales.select(*SALES_COLUMNS, _member("store").alias("_store"), _member("product").alias("_product"))
    linked = join_checked(linked, stores.select(_member("store").alias("_store"), "store_id"), "_store")
    linked = join_checked(linked, products.select(_member("product").alias("_product"), "product_id"), "_product")
    return publish_together({
        "sales": linked.select(*SALES_COLUMNS[:3], "store_id", "product_id", *SALES_COLUMNS[3:]),
        "stores": stores.select("store_id", "store"),
        "products": products.join(_descriptions(sales), "product", "left").select("product_id", "product", "description"),
    }, root, last.number + 1 if last else 1)


def read_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The published sales, each with its store and product."""
    number = latest_version(spark, root).number
    sales, stores, products = (read_together(spark, root, name, number) for name in ("sales", "stores", "products"))
    return join_checked(join_checked(sales, stores, "store_id"), products, "product_id").select(
        "Record", "Invoice", "ShipDate", "store_id", "store", "product_id", "product", "description", *SALES_COLUMNS[5:])


def dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the rebuilt table for dashboards, and read its three tables back, joined."""
    root = scratch_path(spark, "dashboard")
    publish_dashboard(full_rebuild_from_exports(spark, folder), root)
    return read_dashboard(spark, root)
