"""Key rewrites: the drift normal form, zero stripping, and declared database types."""

from pyspark.sql import functions as F

from loadwright.functions.cleaning import strip_leading_zeros
from loadwright.plans.audits import normal_form
from loadwright.sinks.jdbc import column_types


def test_normal_form_removes_identifier_drift(spark):
    cases = [("1234.0.5001.077", "1234.5001.77"), ("1234.5001.77", "1234.5001.77"), ("a1.005.x07", "a1.5.x07"),
             ("nan.5001.77", "nan.5001.77"), ("1234.1.5001.77", "1234.1.5001.77"), ("000.0.0", "0.0.0")]
    df = spark.createDataFrame(cases, "k string, want string")
    got = df.select("want", normal_form(F.col("k")).alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_strip_leading_zeros_only_for_all_digits(spark):
    cases = [("00123", "123"), ("000", "0"), ("0", "0"), ("A0012", "A0012"), ("0012 ", "0012 "), (None, None)]
    df = spark.createDataFrame(cases, "v string, want string")
    got = df.select("want", strip_leading_zeros("v").alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_declared_database_types():
    types = column_types()
    assert "Account VARCHAR(16)" in types and "Item VARCHAR(32)" in types
    assert "Shipped SMALLINT" in types and "ExtCost DECIMAL(18,2)" in types and "ShipDate DATE" in types
