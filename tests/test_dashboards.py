"""The linked dashboard tables: ids that last, sales without a store or product, and publishing all or none."""

import pytest

from loadwright.contract import STORED_COLUMNS, STORED_SCHEMA
from loadwright.plans import dashboards


def table(spark, *rows):
    """Invented stored rows from (Record, Account, Product, Description)."""
    names = ("Record", "Account", "Product", "Description")
    return spark.createDataFrame([tuple(dict(zip(names, row)).get(c) for c in STORED_COLUMNS) for row in rows], STORED_SCHEMA)


def ids(spark, root):
    rows = dashboards.read_dashboard(spark, root).collect()
    return ({r.store: r.store_id for r in rows}, {r.product: r.product_id for r in rows}, {r.Record: r.description for r in rows})


def test_ids_last_over_publications(spark, scratch):
    root = f"{scratch}/dashboard"
    dashboards.publish_dashboard(table(spark, ("1", "B ", "x", "b"), ("2", "b", "x", "a"), ("3", None, None, "lost"), ("4", "m", "y", None)), root)
    stores, products, texts = ids(spark, root)
    assert set(stores) == {None, "b", "m"} and set(products) == {None, "x", "y"}
    assert texts == {"1": "a", "2": "a", "3": None, "4": None}

    dashboards.publish_dashboard(table(spark, ("5", "a", "X", "c"), ("6", "B", "x", "b"), ("7", None, None, None)), root)
    later_stores, later_products, texts = ids(spark, root)
    assert later_stores == {None: stores[None], "b": stores["b"], "a": 4} and later_products == {None: products[None], "x": products["x"], "X": 4}
    assert texts == {"5": "c", "6": "b", "7": None}

    dashboards.publish_dashboard(table(spark, ("4", "m", "y", None)), root)  # back after a publication without them
    assert ids(spark, root)[:2] == ({"m": stores["m"]}, {"y": products["y"]})


def test_an_empty_table(spark, scratch):
    root = f"{scratch}/dashboard"
    dashboards.publish_dashboard(table(spark), root)
    assert dashboards.read_dashboard(spark, root).isEmpty()
