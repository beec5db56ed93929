"""The replayed request log against the tables that its loads publish one by one."""

import datetime as dt

import duckdb
import pytest
from loadwright.plans import restatements
from tables import EXPORT_HEADERS, WEEK_1, WEEK_2, write_tables


def stored(number, record, product, shipped, invoice="5001", **other):
    """An invented row of the stored table."""
    account, _, item = record.split(".")[:3]
    row = {"ShipDate": dt.date(2023, 12, 30), "Customer": "9001", "Description": "Crust", "Ordered": 4, "UnitPrice": 1.5} | other
    return (number, record, invoice, row["ShipDate"], account, row["Customer"], item, product, row["Description"], row["Ordered"],
            shipped, row["UnitPrice"], 1.0, 6.0, 4.0)


HISTORY = [
    stored(1, "101.5001.77", "777.5", 9), stored(2, "900.1.1", "777.5", 3), stored(3, "900.1.1 ", "777.9", 3),
    stored(4, "900.2.1", "5.1", 3, "7.2"), stored(5, "900.2.1", "5.0", 3, "7.1", Ordered=None), stored(6, "900.3.1", "8", None),
    # Cleaning makes these two rows' products equal, and then the other columns decide.
    stored(7, "900.4.1", "6.1", 2, Ordered=9), stored(8, "900.4.1", "6.2", 2, Ordered=1),
    stored(9, "103.5003.79", "702.0", 0),
]


def tables_with(spark, folder, modes):
    """Two weeks of exports, a rejected file among them, and one request for each (week, flags)."""
    files = [(1, "exports/dc-001/Week Ending 01-06-2024.csv", dt.datetime(2024, 1, 8), EXPORT_HEADERS),
             (2, "exports/dc-001/Week Ending 01-13-2024.csv", dt.datetime(2024, 1, 15), EXPORT_HEADERS),
             (3, "exports/dc-002/Week Ending 01-13-2024.csv", dt.datetime(2024, 1, 15), EXPORT_HEADERS[1:])]
    lines = [(1, i + 1, *row, None) for i, row in enumerate(WEEK_1)] + [(2, i + 1, *row, None) for i, row in enumerate(WEEK_2)]
    lines += [(2, 90, *WEEK_2[0][:8], "12d", *WEEK_2[0][9:], None), (3, 1, *WEEK_2[0], None)]
    log = [(k, dt.datetime(2024, 2, 1, k), week, flags, None) for k, (week, flags) in enumerate(modes, 1)]
    return write_tables(spark, folder, files, lines, HISTORY, log)


def duckdb_rows(folder, query):
    con = duckdb.connect()
    for name in ("export_files", "export_lines", "invoice_history", "load_runs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return sorted(con.execute(query).fetchall(), key=repr)


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("modes", [[("01-06-2024", ""), ("01-13-2024", "-o")], [("01-06-2024", "-o"), ("01-13-2024", "")]])
def test_versions_move_each_row_twice_at_most(spark, scratch, modes):
    changed = restatements.restated_weeks(spark, tables_with(spark, scratch, modes))
    plan = changed._jdf.queryExecution().executedPlan().toString()
    # Once to the rows of its key and request, and once to those of its key.
    assert plan.count("Exchange hashpartitioning(key") == 2 and "hashpartitioning(_w" not in plan
