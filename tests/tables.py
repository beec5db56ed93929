"""Small input tables written by the tests, in the layout the jobs read."""

import datetime as dt

from pyspark.sql import SparkSession

EXPORT_HEADERS = ["Invoice #", "Invoice Date", "Store", "Customer #", "DC Item #", "Brand Item #",
                  "Brand Item Description", "Qty Ordered", "Qty Shipped", "Average Unit Price",
                  "Average Unit Cost", "Ext Price", "Ext Cost"]

FILES_SCHEMA = "file_id bigint, file_path string, received_at timestamp, headers array<string>"
LINES_SCHEMA = ("file_id bigint, line_no int, invoice_no string, invoice_date string, store string, "
                "customer_no string, dc_item_no string, brand_item_no string, brand_item_description string, "
                "qty_ordered string, qty_shipped string, average_unit_price string, average_unit_cost string, "
                "ext_price string, ext_cost string, notes string")
HISTORY_SCHEMA = ("id bigint, Record string, Invoice string, ShipDate date, Account string, Customer string, "
                  "Item string, Product string, Description string, Ordered smallint, Shipped smallint, "
                  "UnitPrice double, UnitCost double, ExtPrice double, ExtCost double")
RUNS_SCHEMA = "run_id bigint, requested_at timestamp, week_input string, args string, finished_at timestamp"

# Two weekly exports of invented invoice lines: the second corrects the first upward and
# downward, replaces a blank with zero, and repeats one item within the file.
WEEK_1 = [
    ["5001", "1/2/2024", "101", "9001", "77", "700", 'Crust, 12" thin', "10", "8", "$12.50", "$10.00", "$100.00", "$80.00"],
    ["5001", "1/2/2024", "101", "9001", "78", "701", "Napkins", "1,200", "1,200", "$1.25", "$1.00", "$1,500.00", "$1,200.00"],
    ["5002", "1/3/2024", "102", "9002", "77", "700", "Crust credit", "(2)", "(2)", "$12.50", "$10.00", "($25.00)", "($20.00)"],
    ["5003", "1/4/2024", "103", "9003", "79", "702", "Sauce", "4", "", "$5.00", "$4.00", "", ""],
]
WEEK_2 = [
    ["5001.0", "1/9/2024", "101", "9001", "77.0", "700", 'Crust, 12" thin', "10", "10", "$12.50", "$10.00", "$125.00", "$100.00"],
    ["5001", "1/9/2024", "101", "9001", "78", "701", "Napkins", "1,200", "900", "$1.25", "$1.00", "$1,125.00", "$900.00"],
    ["5003", "1/10/2024", "103", "9003", "79", "702", "Sauce", "4", "0", "$5.00", "$4.00", "$0.00", "$0.00"],
    ["5004", "1/11/2024", "101", "9001", "80", "703", "Cups", "6", "5 CS", "$3.00", "$2.00", "$15.00", "$10.00"],
    ["5004", "1/11/2024", "101", "9001", "80", "703", "Cups", "6", "6.9", "$3.00", "$2.00", "$18.00", "$12.00"],
]

# The table both loads leave, in either order: (Record, ShipDate, Shipped, ExtPrice).
GOLDEN = {
    ("101.5001.77", dt.date(2024, 1, 9), 10, "125.00"),
    ("101.5001.78", dt.date(2024, 1, 2), 1200, "1500.00"),
    ("101.5004.80", dt.date(2024, 1, 11), 6, "18.00"),
    ("102.5002.77", dt.date(2024, 1, 3), -2, "-25.00"),
    ("103.5003.79", dt.date(2024, 1, 10), 0, "0.00"),
}


def write_tables(spark: SparkSession, folder: str, files, lines, history=(), runs=()) -> str:
    spark.createDataFrame(list(files), FILES_SCHEMA).write.parquet(f"{folder}/export_files.parquet")
    spark.createDataFrame(list(lines), LINES_SCHEMA).write.parquet(f"{folder}/export_lines.parquet")
    spark.createDataFrame(list(history), HISTORY_SCHEMA).write.parquet(f"{folder}/invoice_history.parquet")
    spark.createDataFrame(list(runs), RUNS_SCHEMA).write.parquet(f"{folder}/load_runs.parquet")
    return folder


def golden_tables(spark: SparkSession, folder: str) -> str:
    files = [(1, "exports/dc-001/Week Ending 01-06-2024.csv", dt.datetime(2024, 1, 8, 9), EXPORT_HEADERS),
             (2, "exports/dc-001/Week Ending 01-13-2024.csv", dt.datetime(2024, 1, 15, 9), EXPORT_HEADERS)]
    lines = [(1, i + 1, *row, None) for i, row in enumerate(WEEK_1)]
    lines += [(2, i + 1, *row, None) for i, row in enumerate(WEEK_2)]
    runs = [(1, dt.datetime(2024, 1, 9, 10), "01-06-2024", "", dt.datetime(2024, 1, 9, 11)),
            (2, dt.datetime(2024, 1, 16, 10), "01-13-2024", "-o", dt.datetime(2024, 1, 16, 11)),
            (3, dt.datetime(2024, 1, 16, 12), "01-13-2024", "-x", dt.datetime(2024, 1, 16, 13)),
            (4, dt.datetime(2024, 1, 16, 14), "1-13-2024", "", None)]
    return write_tables(spark, folder, files, lines, runs=runs)
