"""Stock quantities: no look ahead, and a lower cost on later orders than the best single quantity."""

import datetime as dt

import pandas as pd
import pytest

from loadwright.plans import stock

CUTOFF = dt.date(2024, 6, 1)


def orders(spark, *rows):
    """Invented orders from (Product, days after the cutoff, Ordered)."""
    return spark.createDataFrame([(p, None if d is None else CUTOFF + dt.timedelta(days=d), n) for p, d, n in rows],
                                 "Product string, ShipDate date, Ordered smallint")


def found(df):
    return {r.Product: (r.cover, r.ordered) for r in df.collect()}


def test_periods_and_rows_that_count(spark):
    past = [("a", 0, 5), ("a", -56, 7), ("b", -300, 1), (None, -1, 1), ("c", None, 1), ("d", -1, None), ("e", -1, 0), ("f", -1, -3)]
    later = [("a", 1, 2), ("a", 56, 3), ("a", 57, 100), ("late", 1, 9), ("b", 90, 4)]
    with_later = found(stock.cover(orders(spark, *past, *later), CUTOFF))
    assert {item: ordered for item, (_, ordered) in with_later.items()} == {"a": 5, "b": 0}
    without = found(stock.cover(orders(spark, *past), CUTOFF))
    assert {item: quantity for item, (quantity, _) in without.items()} == {item: quantity for item, (quantity, _) in with_later.items()}


def test_no_orders_and_too_little_history(spark):
    assert found(stock.cover(orders(spark), CUTOFF)) == {}
    assert found(stock.cover(orders(spark, ("a", -3, 5), ("a", 3, 1)), CUTOFF)) == {"a": (0.0, 1)}


def test_steady_items_get_what_they_order(spark):
    rows = [(f"{size}-{k}", -56 * period, size) for size in (10, 1000) for k in range(20) for period in range(10)]
    assert set(found(stock.cover(orders(spark, *rows), CUTOFF)).values()) == {(10.0, 0), (1000.0, 0)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_costs_on_later_orders(spark, data_dir, scale):
    result = pd.DataFrame(stock.stock_cover_forecast(spark, f"{data_dir}/{scale}").collect(), columns=["item", "cover", "ordered"])

    def cost(quantity):
        gap = result.ordered - quantity
        return (gap.clip(lower=0) * 0.9 - gap.clip(upper=0) * 0.1).sum()

    assert (result.cover >= 0).all()
    assert cost(result.cover) <= min(cost(quantity) for quantity in set(result.ordered))
