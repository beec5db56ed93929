"""Table-driven cases for the cell cleaners."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadwright.contract import MISSING_TOKENS
from loadwright.functions.cleaning import add_cleaned, identifier, money, quantity, ship_date
from loadwright.plans.report import clean_lines, invalid_cells
from tables import golden_tables

INVALID = object()


class Flagged:
    """A value that is kept but marked as not loadable (an over-long identifier)."""

    def __init__(self, value):
        self.value = value

MONEY = [
    ("1234567890123456.78", Decimal("1234567890123456.75")), ("(20000000000000.126)", Decimal("-20000000000000.12")),
    ("$1,234.50", Decimal("1234.50")), ("($12.30)", Decimal("-12.30")), ("$ (12.30)", Decimal("-12.30")),
    ("12.50 USD", Decimal("12.50")), (".5", Decimal("0.50")), ("1e3", Decimal("1000.00")),
    ("(0.00)", Decimal("0.00")), ("1.234,56", Decimal("1.23")), ("2.675", Decimal("2.67")),
    ("0.125", Decimal("0.12")), ("131072.01", Decimal("131072.01")), ("($ 12.30)", INVALID),
    ("$ -", INVALID), ("$", INVALID), ("-(5)", INVALID), ("12d", INVALID), ("1_000", INVALID),
    ("inf", INVALID), ("--5", INVALID), (None, None), ("N/A", None), ("", None),
    ("99999999999999.99", Decimal("99999999999999.98")), ("1e17", INVALID),
]

QUANTITY = [
    ("1,200", 1200), ("(3)", -3), ("12.9", 12), ("(2.9)", -2), ("-0.5", 0), ("12 CS", 12),
    (".5", INVALID), ("$5", INVALID), ("1e3", INVALID), ("40000", INVALID), ("32767", 32767),
    ("-32768", -32768), ("words", INVALID), (None, None), ("nan", None), ("6.9", 6),
]

IDENTIFIER = [
    ("5001.0", "5001"), ("AB.12", "AB"), ("00123", "00123"), (".5", ""), ("a1 ", "a1 "), (None, None),
    ("#N/A", None), ("x" * 32, "x" * 32), ("x" * 33, Flagged("x" * 33)), ("y" * 40 + ".0", Flagged("y" * 40)),
]

DATES = [
    ("1/6/2024", dt.date(2024, 1, 6)), ("01-06-2024", dt.date(2024, 1, 6)), ("2024-01-06", dt.date(2024, 1, 6)),
    ("2/30/2024", INVALID), ("1/6/24", INVALID), ("13/01/2024", INVALID), ("text", INVALID),
    ("2/29/2024", dt.date(2024, 2, 29)), ("1/6-2024", INVALID), (None, None), ("NULL", None),
]


def run_rule(spark, rule, cases):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, c string")
    value, ok = rule("c")
    rows = {r.i: (r.v, r.ok) for r in df.select("i", value.alias("v"), ok.alias("ok")).collect()}
    for i, (raw, expected) in enumerate(cases):
        got, valid = rows[i]
        if expected is INVALID:
            assert (got, valid) == (None, False), raw
        elif isinstance(expected, Flagged):
            assert (got, valid) == (expected.value, False), raw
        else:
            assert (got, valid) == (expected, True), raw


def test_money(spark):
    run_rule(spark, money, MONEY)


def test_quantity(spark):
    run_rule(spark, quantity, QUANTITY)


def test_identifier(spark):
    run_rule(spark, lambda c: identifier(c, 32), IDENTIFIER)


def test_ship_date(spark):
    run_rule(spark, ship_date, DATES)


def test_every_missing_token_is_missing(spark):
    df = spark.createDataFrame([(t,) for t in MISSING_TOKENS] + [(" NA",), ("na",)], "c string")
    rows = df.select("c", money("c")[1].alias("ok"), identifier("c")[0].alias("v")).collect()
    for r in rows:
        if r.c in MISSING_TOKENS:
            assert r.v is None and r.ok, r.c
        else:
            assert r.v == r.c and not r.ok, r.c


@pytest.mark.parametrize("kind,rule,cases", [("money", money, MONEY), ("quantity", quantity, QUANTITY)])
def test_staged_cleaning_matches_single_rule(spark, kind, rule, cases):
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    staged = add_cleaned(df, [("v", kind, "c", None)])
    value, ok = rule("c")
    got = staged.select("c", "v", F.col("v__ok").alias("ok")).collect()
    want = df.select("c", value.alias("v"), ok.alias("ok")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_cleaning_code_is_small_enough_to_be_compiled(spark, scratch):
    """The JVM interprets methods of more than 8000 bytes, which takes many times as long."""
    lines = spark.read.parquet(f"{golden_tables(spark, f'{scratch}/in')}/export_lines.parquet")
    plan = invalid_cells(clean_lines(lines))._jdf.queryExecution().executedPlan()
    stages = spark._jvm.org.apache.spark.sql.execution.debug.__getattr__("package").codegenStringSeq(plan)
    assert max(stages.apply(k)._3().maxMethodCodeSize() for k in range(stages.length())) < 8000
