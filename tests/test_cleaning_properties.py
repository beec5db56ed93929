"""The money and quantity cleaners against a plain-Python statement of the same rules, on generated text."""

import re
from decimal import ROUND_HALF_EVEN, Context, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadwright.contract import MISSING_TOKENS
from loadwright.functions.cleaning import money, quantity

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
WHOLE = re.compile(r"[+-]?[0-9]+")
LIMIT = Decimal("9999999999999999.99")


def expected_money(text):
    if text is None or text in MISSING_TOKENS:
        return None, True
    s = text.replace("$", "").replace(")", "").replace(",", "").replace("(", "-")
    parts = s.split()
    if not parts or not NUMBER.fullmatch(parts[0]):
        return None, False
    value = float(parts[0])
    if value != value or value in (float("inf"), float("-inf")):
        return None, False
    cents = Decimal(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN, context=Context(prec=400))
    if abs(cents) > LIMIT:
        return None, False
    return cents, True


def expected_quantity(text):
    if text is None or text in MISSING_TOKENS:
        return None, True
    s = text.replace(")", "").replace(",", "").replace("(", "-").split(".")[0]
    parts = s.split()
    if not parts or not WHOLE.fullmatch(parts[0]):
        return None, False
    n = int(parts[0])
    return (n, True) if -32768 <= n <= 32767 else (None, False)


# Accounting-style text: digits, signs, separators, currency marks, spaces and a few letters.
cells = st.one_of(st.none(), st.sampled_from(MISSING_TOKENS),
                  st.text(alphabet="0123456789.,()$-+ eE USDCS", max_size=14),
                  st.decimals(min_value=-10**6, max_value=10**6, allow_nan=False, places=3).map(str),
                  st.decimals(min_value=-10**6, max_value=10**6, allow_nan=False, places=2)
                  .map(lambda d: f"(${abs(d):,})" if d < 0 else f"${d:,}"))


def check(spark, rule, expected, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    value, ok = rule("c")
    got = {r.i: (r.v, r.ok) for r in df.select("i", value.alias("v"), ok.alias("ok")).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected(v), v


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cells, min_size=1, max_size=60))
def test_money_matches_the_rule(spark, values):
    check(spark, money, expected_money, values)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cells, min_size=1, max_size=60))
def test_quantity_matches_the_rule(spark, values):
    check(spark, quantity, expected_quantity, values)
