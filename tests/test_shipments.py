"""Short deliveries and double invoices, from invented rows of the stored table."""

import datetime as dt
from decimal import Decimal

from loadwright.contract import STORED_COLUMNS, STORED_SCHEMA
from loadwright.plans import shipments

DAY = dt.date(2024, 3, 1)


def table(spark, *rows):
    base = {"Account": "s1", "Product": "p", "ShipDate": 0, "Ordered": 5, "Shipped": 5, "Invoice": "1"}
    full = []
    for n, row in enumerate(rows):
        row = {"Record": str(n)} | base | row
        row["ShipDate"] = None if row["ShipDate"] is None else DAY + dt.timedelta(days=row["ShipDate"])
        full.append(tuple(row.get(c) for c in STORED_COLUMNS))
    return spark.createDataFrame(full, STORED_SCHEMA)


def test_next_delivery_of_short_lines(spark):
    rows = table(spark, {"Shipped": 2}, {"Shipped": 0, "Account": "S1  "}, {"ShipDate": 3, "Shipped": 0}, {"ShipDate": 5},
                 {"ShipDate": 9, "Shipped": 4}, {"ShipDate": 7, "Product": "P"}, {"ShipDate": 2, "Shipped": -2}, {"Account": None, "Shipped": 1},
                 {"Shipped": None}, {"Ordered": None}, {"Ordered": 32767, "Shipped": 0, "Product": "q"})
    got = {r.Record: (r.store, r.short, r.next_received and (r.next_received - DAY).days, r.days_waited)
           for r in shipments.waits_for_items(rows).collect()}
    assert got == {"0": ("s1", 3, 5, 5), "1": ("s1", 5, 5, 5), "2": ("s1", 5, 5, 2), "4": ("s1", 1, None, None),
                   "10": ("s1", 32767, None, None)}


def test_same_delivery_under_two_invoices(spark):
    price = {"UnitPrice": Decimal(2)}
    rows = table(spark, *[{"Invoice": i, "Account": a} | price for i, a in (("10", "s1"), ("9", "S1 "), ("009", "s1"), ("A1", "s1"))],
                 *[{"Invoice": i, "Product": "same"} | price for i in ("000", "0", "00")],
                 *[{"Invoice": i, "Product": "no price"} for i in ("1", "2")],
                 *[{"Invoice": i, "Product": "none shipped", "Shipped": 0} | price for i in ("1", "2")],
                 {"Product": "no invoice", "Invoice": None} | price, {"Product": "no invoice"} | price)
    got = [(r.store, r.Product, r.invoices) for r in shipments.invoiced_twice(rows).collect()]
    assert got == [("s1", "p", ["10", "9", "A1"])]
