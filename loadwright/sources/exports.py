"""The export catalog: which received file belongs to which week, and whether a load can use it.

An export file is named `Week Ending MM-DD-YYYY.csv` inside a folder per
distribution centre. Only that exact form (two-digit month and day, that case,
no suffix) names a week. Files sent again under the same path are copies of
one another; all copies are loaded, and the best-row rule settles repeats.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.contract import EXPORT_FIELDS, HEADER_TO_NAME, REQUIRED_NAMES
from loadwright.sources.tables import read_table

WEEK_FILE_NAME = r"^Week Ending [0-9]{2}-[0-9]{2}-[0-9]{4}\.csv\z"
# First and last Saturday of the reporting span.
SPAN_START = dt.date(2023, 1, 7)
SPAN_END = dt.date(2024, 12, 28)
DEFAULT_WEEK = "2023-01-07"


def file_name(path: Column | str = "file_path") -> Column:
    """The text after the last '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def dc_folder(path: Column | str = "file_path") -> Column:
    """The distribution centre folder: the text between 'exports/' and the next '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.contains("exports/"),
                  F.substring_index(F.substring_index(p, "exports/", -1), "/", 1))


def week_of_name(name: Column) -> Column:
    """The week-ending date a file name gives, NULL when the name is in any other form."""
    return F.when(name.rlike(WEEK_FILE_NAME),
                  F.try_to_date(F.substring(name, 13, 10), "MM-dd-yyyy"))


def mapped_headers(headers: Column | str = "headers") -> Column:
    """Header names mapped to stored names by exact match; other names unchanged."""
    h = F.col(headers) if isinstance(headers, str) else headers
    def rename(x: Column) -> Column:
        out = x
        for header, name in HEADER_TO_NAME.items():
            out = F.when(x == header, F.lit(name)).otherwise(out)
        return out
    return F.transform(h, rename)


def missing_names(mapped: Column) -> Column:
    """Required stored names that no mapped header equals, in stored order."""
    return F.filter(F.array(*[F.lit(n) for n in REQUIRED_NAMES]),
                    lambda n: ~F.array_contains(mapped, n))


def unknown_names(mapped: Column) -> Column:
    """Mapped names that are none of the stored names, in file order."""
    known = F.array(*[F.lit(n) for n in REQUIRED_NAMES + ("Record",)])
    return F.filter(mapped, lambda n: ~F.array_contains(known, n))


def headers_accepted(headers: Column | str = "headers") -> Column:
    """True when every one of the 13 columns appears, by export header or stored name."""
    h = F.col(headers) if isinstance(headers, str) else headers
    def has(header: str, name: str) -> Column:
        return F.exists(h, lambda x: (x == header) | (x == name))
    checks = [has(f.header, f.name) for f in EXPORT_FIELDS]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def file_facts(files: DataFrame, repair: bool = False) -> DataFrame:
    """Every received file with its folder, name, week, header acceptance and usability.

    With repair, a file with exactly one missing and one unknown header name
    is accepted as if that header carried the missing name.
    """
    name = file_name()
    accepted = headers_accepted()
    if repair:
        mapped = mapped_headers("headers")
        accepted = accepted | ((F.size(missing_names(mapped)) == 1) & (F.size(unknown_names(mapped)) == 1))
    return (files
            .withColumn("dc", dc_folder())
            .withColumn("name", name)
            .withColumn("week", week_of_name(name))
            .withColumn("accepted", accepted)
            .withColumn("usable", F.col("week").isNotNull() & accepted))


def catalog(files: DataFrame, repair: bool = False) -> DataFrame:
    """file_facts plus the copy number of each file among the files sent under its path.

    copy numbers the copies of one path by arrival (ties by file_id); the
    window runs over the small file table, partitioned by path.
    """
    by_path = Window.partitionBy("file_path").orderBy("received_at", "file_id")
    return file_facts(files, repair).withColumn("copy", F.row_number().over(by_path))


def export_file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue every received export file: folder, week, copy number, usable by a load."""
    return catalog(read_table(spark, folder, "export_files")).select(
        "file_id", "dc", "name", "week", F.col("copy").cast("int").alias("copy"), "usable")


def saturdays(start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> list[dt.date]:
    out, d = [], start
    while d <= end:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def as_date(week: str | dt.date) -> dt.date:
    return week if isinstance(week, dt.date) else dt.date.fromisoformat(str(week))


def week_table(spark: SparkSession, weeks: Iterable[str | dt.date] | None = None) -> DataFrame:
    """A one-column table of week-ending dates; the reporting span's Saturdays by default."""
    days = [as_date(w) for w in weeks] if weeks is not None else saturdays()
    return spark.createDataFrame([(d,) for d in days], "week date")


def weekly_export_select(spark: SparkSession, folder: str,
                         weeks: Iterable[str | dt.date] | None = None) -> DataFrame:
    """The export files for each requested week, resends included; a week without a file gets
    one row with NULL file columns."""
    files = catalog(read_table(spark, folder, "export_files")).where(F.col("week").isNotNull())
    wk = week_table(spark, weeks)
    return (wk.join(files.select("week", "file_id", "file_path", "received_at"), "week", "left")
            .select("week", "file_id", "file_path", "received_at"))


class MissingWeekError(LookupError):
    """A load asked for a week that has no export file."""


def require_week_files(spark: SparkSession, folder: str, week: str | dt.date,
                       repair: bool = False) -> list:
    """The files named for one week (id, path, acceptance, missing columns); raises
    MissingWeekError when there is none.

    One week has one file per distribution centre plus resends: a small list
    of metadata, gathered in one job and used to prune the scan of lines.
    """
    files = file_facts(read_table(spark, folder, "export_files"), repair).where(
        F.col("week") == F.lit(as_date(week)))
    rows = files.select("file_id", "file_path", "accepted",
                        missing_names(mapped_headers("headers")).alias("missing")).collect()
    if not rows:
        raise MissingWeekError(f"no export file for the week ending {as_date(week).isoformat()}")
    return rows
