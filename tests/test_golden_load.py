"""The two-week load through the published table, in both modes and both orders."""

import pytest

from loadwright.plans import loads, report
from tables import GOLDEN, golden_tables


def as_golden(df):
    return {(r.Record, r.ShipDate, r.Shipped, str(r.ExtPrice)) for r in df.collect()}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    return golden_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_report_keeps_repeats_and_cleans(spark, exports):
    week2 = report.load_report(spark, exports, "2024-01-13")
    assert week2.count() == 5
    cups = sorted(r.Shipped for r in week2.where("Record = '101.5004.80'").collect())
    assert cups == [5, 6]


def test_full_rebuild_equals_sequential_loads(spark, exports):
    assert as_golden(loads.full_rebuild_from_exports(spark, exports)) == GOLDEN
