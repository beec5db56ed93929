"""Caller-supplied Spark SQL over the stored table, with bound parameters.

The table is registered as a temporary view under the caller's name; values
are bound as named parameters (`:name`), never pasted into the text, so a
value cannot change the statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.sources.tables import table_scan

# A store summary: rows and units shipped per store, for stores at or above a minimum.
STORE_SUMMARY = """
SELECT Account, count(*) AS rows, sum(Shipped) AS shipped, sum(ExtPrice) AS ext_price
FROM invoices
WHERE Shipped >= :min_shipped
GROUP BY Account
"""


def run_sql(spark: SparkSession, table: DataFrame, sql: str, args: dict | None = None,
            name: str = "invoices") -> DataFrame:
    """Register `table` under `name` and run `sql` over it with `args` bound by name."""
    table.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)


def sql_query(spark: SparkSession, folder: str, sql: str = STORE_SUMMARY,
              args: dict | None = None) -> DataFrame:
    """Run SQL over the conformed stored table, registered as `invoices`."""
    return run_sql(spark, table_scan(spark, folder), sql, args if args is not None else {"min_shipped": 1})
