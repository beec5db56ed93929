"""Best-row selection and ranking within keys, against brute force."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadwright.contract import STORED_SCHEMA
from loadwright.functions.keys import best_first, folded
from loadwright.operators.dedup import keep_best, number_within
from loadwright.plans.loads import best_per_key


def stored(spark, rows):
    base = {f.name: None for f in STORED_SCHEMA.fields}
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in STORED_SCHEMA.fields) for r in full], STORED_SCHEMA)


def kept(df, fold=False):
    return sorted(((r.Record, r.Shipped, r.ShipDate) for r in best_per_key(df, fold).collect()),
                  key=lambda x: (x[0] is None, x[0] or "", x[1] is None, x[1] or 0))


def test_largest_shipped_wins_as_a_number(spark):
    assert kept(stored(spark, [{"Record": "a", "Shipped": 8}, {"Record": "a", "Shipped": 10}])) == [("a", 10, None)]


def test_credit_is_never_netted(spark):
    assert kept(stored(spark, [{"Record": "a", "Shipped": 2}, {"Record": "a", "Shipped": -2}])) == [("a", 2, None)]


def test_null_shipped_loses(spark):
    assert kept(stored(spark, [{"Record": "a", "Shipped": None}, {"Record": "a", "Shipped": -1}])) == [("a", -1, None)]


def test_all_null_keeps_one_row(spark):
    assert kept(stored(spark, [{"Record": "a"}, {"Record": "a"}])) == [("a", None, None)]


def test_tie_goes_to_earlier_date(spark):
    rows = [{"Record": "a", "Shipped": 5, "ShipDate": dt.date(2024, 1, 9)},
            {"Record": "a", "Shipped": 5, "ShipDate": dt.date(2024, 1, 2)}]
    assert kept(stored(spark, rows)) == [("a", 5, dt.date(2024, 1, 2))]


def test_null_keys_form_one_group(spark):
    assert kept(stored(spark, [{"Shipped": 1}, {"Shipped": 2}])) == [(None, 2, None)]


def test_exact_and_folded_keys(spark):
    df = stored(spark, [{"Record": "a", "Shipped": 1}, {"Record": "A", "Shipped": 5}, {"Record": "a ", "Shipped": 3}])
    assert len(kept(df, fold=False)) == 3
    assert kept(df, fold=True) == [("A", 5, None)]


def test_result_does_not_depend_on_partitioning(spark):
    rows = [{"Record": f"k{i % 7}", "Shipped": (i * 37) % 11, "Invoice": str(i % 3)} for i in range(200)]
    df = stored(spark, rows)
    base = kept(df, True)
    for n in (1, 3, 17):
        assert kept(df.repartition(n), True) == base


@pytest.mark.parametrize("parts,hot_rows", [(1, 100), (4, 100), (13, 100), (4, 10), (4, 10_000), (4, 5)])
def test_ranking_with_a_hot_key_matches_row_number(spark, parts, hot_rows):
    # One key holds a third of the rows; NULL keys and NULL order values are present too.
    rows = [("hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 40}"), (i * 7919) % 101 if i % 11 else None, i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, id int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = number_within(df, F.col("k"), order, name="rank", partitions=parts, hot_rows=hot_rows)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    joined = got.join(want, "id")
    assert joined.count() == 3000
    assert joined.where(F.col("rank") != F.col("want")).count() == 0


def test_keep_best_matches_brute_force(spark):
    rows = [{"Record": f"K{i % 9}" + (" " if i % 4 == 0 else ""), "Shipped": None if i % 5 == 0 else i % 6,
             "Invoice": str(i)} for i in range(120)]
    df = stored(spark, rows)
    best = keep_best(df, folded("Record"), best_first())
    brute = {}
    for r in df.collect():
        k = r.Record.lower().rstrip(" ")
        s = (r.Shipped is None, -(r.Shipped or 0), r.Record, r.Invoice)
        if k not in brute or s < brute[k][0]:
            brute[k] = (s, r.Record, r.Invoice)
    assert {(r.Record, r.Invoice) for r in best.collect()} == {(v[1], v[2]) for v in brute.values()}


def test_ranking_when_hot_keys_are_too_many_to_broadcast(spark, monkeypatch):
    import loadwright.operators.dedup as dedup
    monkeypatch.setattr(dedup, "BROADCAST_ROW_LIMIT", 2)
    rows = [(f"k{i % 30}", (i * 31) % 17, i) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, v int, id int")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = dedup.number_within(df, F.col("k"), order, name="rank", partitions=5, hot_rows=10)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert got.join(want, "id").where(F.col("rank") != F.col("want")).count() == 0
