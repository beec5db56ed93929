"""Header checks of export files and reading CSV exports."""

import datetime as dt

from loadwright.operators.headers import check_headers
from loadwright.sources.exports import file_facts
from tables import EXPORT_HEADERS, FILES_SCHEMA

STORED_NAMES = ["Invoice", "ShipDate", "Account", "Customer", "Item", "Product", "Description", "Ordered",
                "Shipped", "UnitPrice", "UnitCost", "ExtPrice", "ExtCost"]


def files(spark, header_lists):
    rows = [(i, f"exports/dc-001/Week Ending 01-06-2024.csv", dt.datetime(2024, 1, 8), h)
            for i, h in enumerate(header_lists)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_header_cases(spark):
    cases = [
        list(reversed(EXPORT_HEADERS)),                      # any order
        STORED_NAMES,                                        # stored names
        EXPORT_HEADERS + ["Notes"],                          # an extra column
        [h if h != "Store" else "Stor" for h in EXPORT_HEADERS],
        [h for h in EXPORT_HEADERS if h not in ("Store", "Ext Cost")] + ["Stor", "Ext. Cost"],
        [h for h in EXPORT_HEADERS if h != "DC Item #"],
        [h if h != "Store" else "Store " for h in EXPORT_HEADERS],
    ]
    got = {r.file_id: r for r in check_headers(files(spark, cases)).collect()}
    assert [got[i].accepted for i in range(len(cases))] == [True, True, True, False, False, False, False]
    assert got[3].missing == ["Account"] and got[3].unknown == ["Stor"]
    assert got[4].missing == ["Account", "ExtCost"]
    assert got[5].missing == ["Item"] and got[5].unknown == []
    assert got[6].unknown == ["Store "]


def test_repair_accepts_one_renamed_header(spark):
    df = files(spark, [[h if h != "Store" else "Stor" for h in EXPORT_HEADERS],
                       [h for h in EXPORT_HEADERS if h != "Store"]])
    plain = {r.file_id: r.accepted for r in file_facts(df).collect()}
    repaired = {r.file_id: r.accepted for r in file_facts(df, repair=True).collect()}
    assert plain == {0: False, 1: False} and repaired == {0: True, 1: False}


def test_week_from_file_name(spark):
    names = ["Week Ending 01-06-2024.csv", "Week Ending 1-6-2024.csv", "week ending 01-06-2024.csv",
             "Week Ending 01-06-2024 (1).csv", "Week Ending 01-06-2024.CSV", "Week Ending 02-30-2024.csv"]
    rows = [(i, f"exports/dc-007/{n}", dt.datetime(2024, 1, 8), EXPORT_HEADERS) for i, n in enumerate(names)]
    got = {r.file_id: (r.week, r.dc) for r in file_facts(spark.createDataFrame(rows, FILES_SCHEMA)).collect()}
    assert got[0] == (dt.date(2024, 1, 6), "dc-007")
    assert all(got[i][0] is None for i in range(1, 6))
