"""Loading the stored table in an external SQL database over JDBC.

The database table keeps the declared column types (created on first write
with `createTableColumnTypes`), rows go in batches of 1,000 over parallel
connections, and a load is staged: the new table is computed in Spark from
the database's rows and the week, written to a Parquet copy under the shared
checkpoint folder, and only then reloaded into the database (truncate, then
insert). If the reload fails, the staged copy is kept and `reload_staged`
finishes the job without recomputing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.contract import FIELDS, STORED_COLUMNS, STORED_SCHEMA
from loadwright.plans.loads import merge
from loadwright.plans.report import load_report
from loadwright.session import scratch_path

BATCH_SIZE = 1000


def column_types() -> str:
    """The declared database types: bounded text for the short identifiers, 16-bit quantities."""
    out = []
    for f in FIELDS:
        if f.max_length:
            out.append(f"{f.name} VARCHAR({f.max_length})")
        elif f.kind == "quantity":
            out.append(f"{f.name} SMALLINT")
        elif f.kind == "money":
            out.append(f"{f.name} DECIMAL(18,2)")
        elif f.kind == "date":
            out.append(f"{f.name} DATE")
    return ", ".join(out)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    """The database table's rows in the declared Spark types (the database may widen them)."""
    df = spark.read.jdbc(url, table, properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_SCHEMA.fields])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
               partitions: int | None = None) -> None:
    """Write the 14 stored columns in batches of 1,000 rows, creating the table with declared types."""
    props = {**properties, "batchsize": str(BATCH_SIZE), "createTableColumnTypes": column_types()}
    if mode == "overwrite":
        props["truncate"] = "true"
    out = df.select(*STORED_COLUMNS)
    if partitions:
        out = out.repartition(partitions)
    out.write.jdbc(url, table, mode=mode, properties=props)


def reload_staged(spark: SparkSession, staged: str, url: str, table: str, properties: dict) -> None:
    """Replace the database table's rows with a staged Parquet copy (keeping the table definition)."""
    write_jdbc(spark.read.parquet(staged), url, table, properties, mode="overwrite")


def jdbc_load(spark: SparkSession, exports: str, url: str, table: str, properties: dict,
              week: str | dt.date) -> str:
    """Load one week into the database table; returns the staged copy's path.

    The best row per folded key is kept over the table's rows and the week's
    report, as the append load does.
    """
    current = read_jdbc(spark, url, table, properties)
    merged = merge(current, load_report(spark, exports, week), fold=True)
    staged = scratch_path(spark, "jdbc-stage")
    merged.write.parquet(staged)
    reload_staged(spark, staged, url, table, properties)
    return staged
