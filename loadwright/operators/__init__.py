"""Operators over DataFrames: size-checked joins, best-row selection and ranking, headers."""
