"""loadwright: turn messy weekly invoice exports into one clean, deduplicated table on Spark."""

from loadwright.contract import FIELDS, STORED_COLUMNS

__all__ = ["FIELDS", "STORED_COLUMNS"]
