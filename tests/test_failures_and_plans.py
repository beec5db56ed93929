"""A failed load leaves the table as it was; plans stay on the JVM with the expected shuffles."""

import datetime as dt
import re

import pytest

from loadwright.plans import loads, report
from loadwright.sources.tables import sanitize_stored, table_scan
from tables import EXPORT_HEADERS, write_tables


def test_cleaning_stored_rows_twice_changes_nothing(spark, data_dir):
    once = sanitize_stored(table_scan(spark, f"{data_dir}/sf0.001"))
    twice = sanitize_stored(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_run_no_python_and_rank_before_the_shuffle(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    for df in (loads.append_load(spark, sf), loads.full_rebuild_from_exports(spark, sf), report.load_report(spark, sf)):
        text = plan_of(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    rebuilt = plan_of(loads.full_rebuild_from_exports(spark, sf))
    assert "WindowGroupLimit" in rebuilt
    explained = loads.full_rebuild_from_exports(spark, sf)._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in explained


def test_week_report_scan_is_pruned_by_file(spark, data_dir):
    text = report.load_report(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any(re.search(r"(In|EqualTo)\(file_id", p) for p in pushed), pushed


def test_rejected_header_raises_naming_every_missing_column(spark, scratch):
    headers = [h for h in EXPORT_HEADERS if h not in ("Store", "Ext Cost")] + ["Stor", "Ext. Cost"]
    files = [(1, "exports/dc-001/Week Ending 01-06-2024.csv", dt.datetime(2024, 1, 8), headers)]
    # An invented line under a misspelt header.
    lines = [(1, 1, "5001", "1/2/2024", "101", "9001", "77", "700", "Crust", "10", "8", "$1", "$1", "$8", "$8", None)]
    folder = write_tables(spark, f"{scratch}/in", files, lines)
    assert report.load_report(spark, folder, "2024-01-06").count() == 0
    with pytest.raises(report.RejectedHeadersError, match="Account, ExtCost"):
        report.load_report(spark, folder, "2024-01-06", on_bad_header="raise")


def test_repair_loads_a_file_with_one_misspelt_header(spark, scratch):
    headers = [h if h != "Qty Shipped" else "Qty Shiped" for h in EXPORT_HEADERS]
    files = [(1, "exports/dc-001/Week Ending 01-06-2024.csv", dt.datetime(2024, 1, 8), headers)]
    # An invented line under a misspelt header.
    lines = [(1, 1, "5001", "1/2/2024", "101", "9001", "77", "700", "Crust", "10", "8", "$1", "$1", "$8", "$8", None)]
    folder = write_tables(spark, f"{scratch}/in", files, lines)
    assert report.load_report(spark, folder, "2024-01-06").count() == 0
    repaired = report.load_report(spark, folder, "2024-01-06", repair=True).collect()
    assert [(r.Record, r.Shipped) for r in repaired] == [("101.5001.77", 8)]


def test_key_report_reads_only_the_key_columns(spark, data_dir):
    text = report.record_key_report(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("brand_item_description" not in s and "ext_price" not in s for s in schemas)
    assert any("dc_item_no" in s for s in schemas)
