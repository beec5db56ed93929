"""Files with a miswritten name or header: which are repaired, and what they bring to the table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadwright.contract import STORED_SCHEMA
from loadwright.plans import loads, recovery
from tables import EXPORT_HEADERS, WEEK_1, WEEK_2, write_tables

MISSPELT = ["Stor" if header == "Store" else header for header in EXPORT_HEADERS]
# file_id: name, headers, and whether it loads only once repaired (None: it loads as it is)
FILES = {
    1: ("Week Ending 01-06-2024.csv", EXPORT_HEADERS, None),
    2: ("week ending 1-13-2024 (2).CSV", EXPORT_HEADERS, True),
    3: ("Week Ending 01-13-2024.csv", [*MISSPELT, "Notes"], True),
    4: ("Week Ending 1-6-2024.csv", MISSPELT, True),
    5: ("Week Ending 2-30-2024.csv", EXPORT_HEADERS, False),
    6: ("Week Ending 01-13-2024 copy.csv", EXPORT_HEADERS, False),
    7: ("Week Ending 01-13-2024.csv", EXPORT_HEADERS[1:], False),
    8: ("Week Ending 01-13-2024.csv", [*EXPORT_HEADERS[1:], "Notes"], False),
    9: ("Week Ending 01-13-2024.csv", [*MISSPELT, "Extra"], False),
    10: ("Week Ending 01-13-2024.csv", [*EXPORT_HEADERS, "Extra"], None),
}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    files = [(k, f"exports/dc-001/{name}", dt.datetime(2024, 1, 20), headers) for k, (name, headers, _) in FILES.items()]
    lines = [(1, n, *row, None) for n, row in enumerate(WEEK_1, 1)] + [(3, n, *row, None) for n, row in enumerate(WEEK_2, 1)]
    lines += [(k, 1, f"70{k}", *WEEK_1[0][1:], None) for k in FILES if k != 1]
    lines.append((2, 2, "799", *WEEK_1[0][1:7], "12d", *WEEK_1[0][8:], None))
    return write_tables(spark, str(tmp_path_factory.mktemp("miswritten")), files, lines)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rows_without_the_reports_keys_are_not_moved(spark, scratch):
    ids = spark.range(3000).withColumn("Record", F.when(F.col("id") > 0, F.concat(F.lit("A."), F.col("id"))))

    def stored(keys, shipped):
        values = {f.name: F.lit(None).cast(f.dataType) for f in STORED_SCHEMA.fields}
        return keys.select(*[c.alias(n) for n, c in (values | {"Record": F.col("Record"), "Shipped": F.lit(shipped).cast("smallint")}).items()])

    table, report = stored(ids, 1), stored(ids.where("id < 20").withColumn("Record", F.lower("Record")), 2)
    merged = loads.merge_marked(table, report, 20)
    merged.write.parquet(f"{scratch}/merged")
    assert rows(spark.read.parquet(f"{scratch}/merged")) == rows(loads.merge(table, report, True))
    assert merged.where("Shipped = 2").count() == 20


def test_nothing_to_recover(spark, scratch):
    files = [(1, "exports/dc-001/other.csv", dt.datetime(2024, 1, 20), EXPORT_HEADERS)]
    folder = write_tables(spark, f"{scratch}/in", files, [])
    result = recovery.recover_files(spark, folder, f"{scratch}/table")
    assert result.load is None and result.recovered.isEmpty() and result.left_out.count() == 1
