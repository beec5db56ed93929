"""Cleaning rules for export cells, as built-in Spark column expressions.

Each rule returns a pair (value, ok): the cleaned value, and whether the raw
cell could be loaded. A missing cell (NULL or one of the missing tokens) gives
value NULL and ok true. All of it stays inside whole-stage codegen; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.contract import MISSING_TOKENS

# Patterns end in \z: unlike $, it does not match before a last line break.
# A decimal number: optional sign, digits with an optional point or a point and digits,
# optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# A number with at most 13 integer digits and 2 decimals: its nearest double lies within
# 0.001 of it (half an ulp below 1e13), so rounding that double to cents gives the number itself.
PLAIN_CENTS = r"^[+-]?([0-9]{1,13}([.][0-9]{0,2})?|[.][0-9]{1,2})\z"
# An optional sign and digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# Date forms: month/day/year with '/' or '-' (one kind per date), or year-month-day with '-'.
DATE_SHAPE = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\z"
# The first whitespace-separated token of a text.
FIRST_TOKEN = r"^\s*(\S+)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_MISSING_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL or exactly one of the missing tokens."""
    if isinstance(c, str):
        # One parsed expression instead of a literal object per token.
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"{name} IS NULL OR {name} IN ({_MISSING_SQL})")
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """The cell, with missing tokens turned into NULL."""
    c = col(c)
    return F.when(~is_missing(c), c)


def first_token(c: Column) -> Column:
    return F.regexp_extract(c, FIRST_TOKEN, 1)


def _plain_signs(c: Column, dropped: str = "") -> Column:
    """Accounting text with '(' as a minus sign, without ')', ',' and the other characters to drop."""
    for sign in "),(" + dropped:  # looks for bytes; translate would make a string of every character
        c = F.replace(c, F.lit(sign), F.lit("-" if sign == "(" else ""))
    return c


def cents(x: Column | str) -> Column:
    """Round a double to cents from its exact binary value, halves to even.

    2.675 is held as 2.67499999..., so it gives 2.67; 0.125 gives 0.12.
    format_number rounds the exact binary value half-even, unlike round(),
    bround() or a decimal cast. Above 1e13 it sees only the shortest text of
    the double, so there the whole part and the (exact) rest are taken apart.
    Values beyond DECIMAL(18,2) give NULL.
    """
    x = col(x).cast("double")
    size = F.abs(x)
    whole = F.floor(size)
    rounded = whole.cast("decimal(20,0)") + _format_cents(size - whole.cast("double"))
    return (F.when((size >= 1e13) & (size < 1e17), (F.signum(x).cast("int") * rounded).try_cast("decimal(18,2)"))
            .otherwise(_format_cents(x)))


def _format_cents(x: Column) -> Column:
    return F.call_function("format_number", x, F.lit("0.00")).try_cast("decimal(18,2)")


def money(c: Column | str) -> tuple[Column, Column]:
    """Accounting money text ('$1,234.50', '($12.30)', '12.50 USD') to DECIMAL(18,2).

    Drop '$', ')' and ','; turn '(' into '-'; take the first whitespace-separated
    token; it must be a decimal number; round its double to cents.
    """
    c = col(c)
    token = first_token(_plain_signs(c, "$"))
    missing = is_missing(c)
    parsed = _value_from_token("money", c, token)
    return parsed, missing | parsed.isNotNull()


def quantity(c: Column | str) -> tuple[Column, Column]:
    """Quantity text ('1,200', '(3)', '12 CS', '6.9') to a 16-bit whole number.

    Drop ')' and ','; turn '(' into '-'; cut at the first '.', which truncates
    toward zero; take the first token; it must be a sign and digits in range.
    """
    c = col(c)
    cut = F.substring_index(_plain_signs(c), ".", 1)
    token = first_token(cut)
    parsed = F.when(token.rlike(WHOLE_NUMBER), token.try_cast("smallint"))
    missing = is_missing(c)
    return F.when(~missing, parsed), missing | parsed.isNotNull()


def identifier_text(c: Column | str) -> Column:
    """The text before the first '.', or the whole text: '5001.0' gives '5001'."""
    return F.substring_index(col(c), ".", 1)


def identifier(c: Column | str, max_length: int | None = None) -> tuple[Column, Column]:
    """Identifier text cut at the first '.'; no trimming, no case change, zeros kept."""
    c = col(c)
    value = F.when(~is_missing(c), identifier_text(c))
    ok = F.lit(True) if max_length is None else F.coalesce(F.length(value) <= max_length, F.lit(True))
    return value, ok


def text(c: Column | str, max_length: int | None = None) -> tuple[Column, Column]:
    """Text kept as written; only the length is checked."""
    value = present(c)
    ok = F.lit(True) if max_length is None else F.coalesce(F.length(value) <= max_length, F.lit(True))
    return value, ok


def ship_date(c: Column | str) -> tuple[Column, Column]:
    """Invoice date text to a date: 'M/d/yyyy', 'M-d-yyyy' or 'yyyy-M-d', whole text only.

    The text's shape is checked once, its parts are split apart, padded and
    parsed strictly, so a date that does not exist ('2/30/2024') gives NULL.
    """
    c = col(c)
    missing = is_missing(c)
    parsed = _date_from_parts(_date_parts(c))
    return F.when(~missing, parsed), missing | parsed.isNotNull()


def _date_parts(c: Column) -> Column:
    """The three numbers of a date-shaped text, in written order; NULL for any other text."""
    return F.when(c.rlike(DATE_SHAPE), F.split(F.translate(c, "/", "-"), "-"))


def _date_from_parts(parts: Column) -> Column:
    year_first = F.length(parts[0]) == 4
    y = F.when(year_first, parts[0]).otherwise(parts[2])
    m = F.when(year_first, parts[1]).otherwise(parts[0])
    d = F.when(year_first, parts[2]).otherwise(parts[1])
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(parts.isNotNull(), iso.try_cast("date"))


def clean_cell(kind: str, c: Column | str, max_length: int | None = None) -> tuple[Column, Column]:
    """Dispatch on the contract's cleaner kind."""
    if kind == "identifier":
        return identifier(c, max_length)
    if kind == "text":
        return text(c, max_length)
    if kind == "quantity":
        return quantity(c)
    if kind == "money":
        return money(c)
    if kind == "date":
        return ship_date(c)
    raise ValueError(f"no cleaner for kind {kind!r}")


def strip_leading_zeros(c: Column | str) -> Column:
    """All-ASCII-digit text without its leading zeros ('00123' gives '123', '000' gives '0')."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), F.regexp_replace(c, r"^0+(?=[0-9])", "")).otherwise(c)


def _token_of(kind: str, c: Column) -> Column | None:
    """The intermediate value a rule parses, or None when the rule needs none."""
    if kind == "date":
        return _date_parts(c)
    if kind == "money":
        return first_token(_plain_signs(c, "$"))
    if kind == "quantity":
        return first_token(F.substring_index(_plain_signs(c), ".", 1))
    return None


def _value_from_token(kind: str, raw: Column, token: Column) -> Column:
    return _parse_token(kind, is_missing(raw), token)


def _parse_token(kind: str, missing: Column, token: Column) -> Column:
    if kind == "date":
        return F.when(~missing, _date_from_parts(token))
    if kind == "money":
        # Most amounts are plain cents and are read as decimals directly; only other
        # numbers (more decimals, an exponent, very large) go through the double.
        return (F.when(missing, F.lit(None))
                .when(token.rlike(PLAIN_CENTS), token.try_cast("decimal(18,2)"))
                .when(token.rlike(DECIMAL_NUMBER), cents(token.try_cast("double"))))
    return F.when(~missing & token.rlike(WHOLE_NUMBER), token.try_cast("smallint"))


def _cleaning_columns(specs: tuple[tuple[str, str, str, int | None], ...]) -> tuple[dict, dict, dict]:
    """The three projections of add_cleaned, as column expressions (see there)."""
    first = {"cells__miss": F.transform(F.array(*[col(src) for _, _, src, _ in specs]), is_missing)}
    missing = {name: F.get("cells__miss", F.lit(k)) for k, (name, _, _, _) in enumerate(specs)}
    for name, kind, src, _ in specs:
        token = _token_of(kind, col(src))
        if token is not None:
            first[f"{name}__tok"] = token
    values = {}
    amounts = [name for name, kind, _, _ in specs if kind == "money"]
    if amounts:
        cells = F.array(*[F.when(~missing[name], F.col(f"{name}__tok")) for name in amounts])
        values["money__values"] = F.transform(cells, lambda token: _parse_token("money", token.isNull(), token))
    for name, kind, src, _ in specs:
        if kind in ("date", "quantity"):
            values[name] = _parse_token(kind, missing[name], F.col(f"{name}__tok"))
        elif kind == "identifier":
            values[name] = F.when(~missing[name], identifier_text(src))
        elif kind == "text":
            values[name] = F.when(~missing[name], col(src))
        elif kind != "money":
            raise ValueError(f"no cleaner for kind {kind!r}")
    flags = {name: F.get("money__values", F.lit(k)) for k, name in enumerate(amounts)}
    for name, kind, _, max_length in specs:
        value = flags.get(name, F.col(name))
        if kind in ("identifier", "text"):
            flags[f"{name}__ok"] = (F.lit(True) if max_length is None
                                   else F.coalesce(F.length(value) <= max_length, F.lit(True)))
        else:
            flags[f"{name}__ok"] = missing[name] | value.isNotNull()
    return first, values, flags


_BUILT: dict = {}


def cached_columns(build, *key):
    """Column expressions built once per Spark context and reused by every plan that needs them.

    Building an expression costs a round trip to the JVM per node; the cleaning
    projections have thousands of nodes, and plans are built many times.
    """
    from pyspark import SparkContext
    context = SparkContext._active_spark_context
    slot = (context.applicationId if context is not None else None, build.__name__) + key
    if slot not in _BUILT:
        _BUILT[slot] = build(*key)
    return _BUILT[slot]


def add_cleaned(df: DataFrame, specs: list[tuple[str, str, str, int | None]]) -> DataFrame:
    """Add cleaned columns to df, each rule evaluated once per cell.

    specs holds (name, kind, raw column, max length). For each spec the result
    gains `name` (the cleaned value) and `name__ok` (whether the raw cell can be
    loaded). The work is split over three projections (missing flags and
    tokens, values, validity); each later one refers to the columns of the one
    before more than once, so the optimizer keeps them apart instead of
    repeating the regular expressions and the number formatting wherever
    they are used, and the expression trees stay small.

    Missing cells and amounts are found by one rule over an array of cells.
    That keeps the code that Spark generates for a line within the size up to
    which the JVM compiles a method; beyond it, it would be interpreted.
    """
    first, values, flags = cached_columns(_cleaning_columns, tuple(specs))
    return df.withColumns(first).withColumns(values).withColumns(flags).drop(*first.keys(), "money__values")
