"""The line key and the order that picks the surviving row of a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.contract import KEY_PARTS, MISSING_KEY_PART, RANK_COLUMN, TIE_BREAKERS
from loadwright.functions.cleaning import cached_columns, col


def record_key(account: Column | str = "Account", invoice: Column | str = "Invoice",
               item: Column | str = "Item") -> Column:
    """Account.Invoice.Item, writing 'nan' for a missing part.

    concat_ws would skip a NULL part and merge different keys, so every part
    is coalesced first.
    """
    parts = [F.coalesce(col(p), F.lit(MISSING_KEY_PART)) for p in (account, invoice, item)]
    return F.concat_ws(".", *parts)


def folded(c: Column | str = "Record") -> Column:
    """The key as the database collation compares it: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(col(c)))


def same_key(c: Column | str = "Record") -> Column:
    """The folded key in a form that joins a missing key with a missing key."""
    return F.struct(folded(c).alias("key"))


def _ranking() -> dict[str, list[Column] | Column]:
    order = [F.col(RANK_COLUMN).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in TIE_BREAKERS]
    parts = [F.col(RANK_COLUMN).isNull().alias("s_null"), (-F.col(RANK_COLUMN).cast("int")).alias("s")]
    for i, c in enumerate(TIE_BREAKERS):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return {"order": order, "value": F.struct(*parts)}


def best_first(*extra: str) -> list[Column]:
    """Order of the best row within a key.

    Largest Shipped first (NULL last); ties broken by every other stored column
    ascending (strings by code point), NULL last; then by the given columns.
    The order is total, so the winner does not depend on load order or
    partitioning.
    """
    return cached_columns(_ranking)["order"] + [F.col(c).asc_nulls_last() for c in extra]


def rank_value() -> Column:
    """One value for each row that sorts ascending exactly as best_first: the smaller is better."""
    return cached_columns(_ranking)["value"]


__all__ = ["record_key", "folded", "same_key", "best_first", "rank_value", "KEY_PARTS"]
