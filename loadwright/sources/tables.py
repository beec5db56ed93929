"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.contract import FIELDS, STORED_COLUMNS
from loadwright.functions.cleaning import cents, identifier_text


# The large tables, with the columns that identify a row (never NULL): used to spread a scan.
ROW_IDENTITY = {"export_lines": ("file_id", "line_no"), "invoice_history": ("id",)}


def spread(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Spread a scan over the session's cores when its files give fewer input splits.

    A Parquet file is split by row groups, so a table written as one large row
    group is read by a single task and everything fused into that stage runs
    on one core. Rows are hashed on their identity columns: deterministic on
    a retry, with no sort, and the query's filters and column pruning still
    reach the scan below the exchange. On a cluster reading many files this
    is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *by) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder: `<folder>/<name>.parquet`."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df, ROW_IDENTITY[name]) if name in ROW_IDENTITY else df


def conform_stored(history: DataFrame) -> DataFrame:
    """The stored table in its declared types: money held as floats rounded to cents.

    Everything else is kept as stored, NULLs and repeated keys included.
    """
    money = {f.name: cents(f.name) for f in FIELDS if f.kind == "money"}
    other = {f.name: F.col(f.name).cast(f.spark_type) for f in FIELDS if f.kind != "money"}
    extra = [c for c in history.columns if c not in STORED_COLUMNS]
    return history.select(*extra, *[(money.get(c) if c in money else other[c]).alias(c)
                                    for c in STORED_COLUMNS])


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the stored table (id and the 14 stored columns), money in cents."""
    history = read_table(spark, folder, "invoice_history")
    return conform_stored(history).select("id", *STORED_COLUMNS)


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed stored table without its surrogate id: what a load merges with."""
    return table_scan(spark, folder).drop("id")


def cleaned_again() -> dict[str, Column]:
    """The stored columns that cleaning can change, each with its cleaned value."""
    changes = {f.name: identifier_text(f.name) for f in FIELDS if f.kind == "identifier"}
    return changes | {f.name: cents(f.name) for f in FIELDS if f.kind == "money"}


def sanitize_stored(df: DataFrame) -> DataFrame:
    """Clean already-stored rows again with the export rules, as a load does before writing.

    Invoice, Customer, Item and Product are cut at the first '.'; money is
    rounded to cents; Record, ShipDate, Account, Description and the
    quantities are kept. Applying it twice changes nothing.
    """
    return df.withColumns(cleaned_again())


def sanitize(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table cleaned again (id and the 14 stored columns)."""
    return sanitize_stored(table_scan(spark, folder))
