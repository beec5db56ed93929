"""Cases written by hand for rules that generated data rarely touches."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadwright.functions.cleaning import ship_date, strip_leading_zeros
from loadwright.operators.dedup import number_in_order
from loadwright.plans.audits import amount_gaps, within_file_repeats
from loadwright.plans.report import conform_types


@pytest.mark.parametrize("text, value, ok", [("2024-01-06", date(2024, 1, 6), True), ("2024-01-06\n", None, False)])
def test_a_date_with_a_line_break_is_invalid(spark, text, value, ok):
    found, valid = ship_date("text")
    assert spark.createDataFrame([(text,)], "text string").select(found, valid).first()[:] == (value, ok)


def test_digits_with_a_line_break_keep_their_zeros(spark):
    rows = spark.createDataFrame([("007\n",), ("007",)], "text string").select(strip_leading_zeros("text"))
    assert [r[0] for r in rows.collect()] == ["007\n", "7"]


def test_each_amount_gap_needs_only_its_own_columns(spark):
    money = "decimal(18,2)"
    rows = [("price off", 2, "1.00", "3.00", "1.00", "2.00"), ("cost off", 2, None, None, "1.00", "5.00"),
            ("right", 2, "1.00", "2.00", "1.00", "2.00"), ("a cent", 2, "1.00", "2.01", None, None),
            ("no quantity", None, "1.00", "9.00", "1.00", "9.00")]
    lines = spark.createDataFrame(rows, "name string, Shipped int, a string, b string, c string, d string").select(
        "name", "Shipped", *[F.col(x).cast(money).alias(y) for x, y in zip(
            "abcd", ("UnitPrice", "ExtPrice", "UnitCost", "ExtCost"), strict=True)])
    found = {r["name"]: (r["price_gap"], r["cost_gap"]) for r in amount_gaps(lines).collect()}
    assert found == {"price off": (Decimal("1.00"), Decimal("0.00")), "cost off": (None, Decimal("3.00"))}


def test_positions_follow_the_order_over_partitions(spark):
    rows = spark.range(5000).withColumn("size", F.pmod(F.hash("id"), F.lit(50))).repartition(7)
    found = number_in_order(rows, [F.desc("size"), F.asc("id")], "pos")
    assert dict(found.dtypes)["pos"] == "bigint"
    got = [(r["pos"], r["size"], r["id"]) for r in found.collect()]
    assert [g[0] for g in got] == list(range(1, 5001))
    assert got == sorted(got, key=lambda g: (-g[1], g[2]))


def test_repeated_lines_are_grouped_after_they_are_dealt(spark, data_dir):
    plan = within_file_repeats(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_each_cell_is_parsed_once(spark, data_dir):
    spark.conf.set("spark.sql.debug.maxToStringFields", 100)
    plan = conform_types(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 6  # two quantities and four amounts
