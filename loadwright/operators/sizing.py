"""Joins whose small side is broadcast only after its size has been checked.

A broadcast table is copied to every executor, so it must have a proven
bound. These helpers count the candidate side first (a cheap job over a
small input such as the file catalog) and fall back to a shuffle join
beyond the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a side we are willing to broadcast.
BROADCAST_ROW_LIMIT = 200_000
# Values we are willing to inline as an IN list pushed into a Parquet scan.
PUSHDOWN_VALUE_LIMIT = 10_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when df holds at most `rows` rows; reads no more than rows + 1 of them."""
    return df.limit(rows + 1).count() <= rows


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting `small` only when it holds at most `limit` rows."""
    if has_at_most(small, limit):
        small = F.broadcast(small)
    return big.join(small, on, how)


def restrict_to_keys(big: DataFrame, keys: DataFrame, column: str,
                     limit: int = PUSHDOWN_VALUE_LIMIT) -> DataFrame:
    """Rows of `big` whose `column` value appears in the one-column table `keys`.

    When the key set is small (such as the files of one week) it is pushed into
    the scan as an IN filter, so Parquet skips row groups by their statistics.
    Beyond the limit it becomes a size-checked semi join.
    """
    distinct = keys.select(F.col(column)).distinct()
    values = [r[0] for r in distinct.limit(limit + 1).collect()]
    if len(values) <= limit:
        return big.where(F.col(column).isin(values)) if values else big.where(F.lit(False))
    return join_checked(big, distinct, column, "left_semi")


def column_in(column: str, values: list) -> Column:
    return F.col(column).isin(values) if values else F.lit(False)
