"""Versions of the stored table: changes written alone, concurrent loads, a week withdrawn, comparisons."""

import datetime as dt

import pytest

from loadwright.contract import STORED_COLUMNS, STORED_SCHEMA
from loadwright.plans import comparison, loads
from tables import golden_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def table(spark, *values):
    """Invented stored rows from (Record, Shipped, Description)."""
    full = [tuple({"Record": v[0], "Shipped": v[1], "Description": v[2]}.get(c) for c in STORED_COLUMNS) for v in values]
    return spark.createDataFrame(full, STORED_SCHEMA)


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    return golden_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_comparison_of_two_versions(spark):
    old = table(spark, ("a", 1, "x"), ("b", 1, None), ("c", 1, "x"), (None, 1, "x"), ("d", 1, "x"), ("d", 2, "x"), ("e", 1, "x"))
    new = table(spark, ("A", 1, "x"), ("b", 1, "x"), ("f", 1, None), (None, 1, "y"), ("d", 2, "x"), ("e", 1, "x"))

    def found(one, other):
        return {(r.key, r.change, r.Record, r.Shipped, r.Description) for r in comparison.changed_keys(one, other).collect()}

    assert found(old, new) == {
        ("a", "changed_from", "a", 1, "x"), ("a", "changed_to", "A", 1, "x"), ("b", "changed_from", "b", 1, None),
        ("b", "changed_to", "b", 1, "x"), ("c", "removed", "c", 1, "x"), ("f", "added", "f", 1, None),
        (None, "changed_from", None, 1, "x"), (None, "changed_to", None, 1, "y")}
    swap = {"added": "removed", "removed": "added", "changed_from": "changed_to", "changed_to": "changed_from"}
    assert found(new, old) == {(key, swap[change], *row) for key, change, *row in found(old, new)}
    assert found(old, old) == set()
