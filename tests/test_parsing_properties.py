"""Property checks of the lenient typing rules against a plain Python statement of them.

Inputs are random strings, made up for the tests, drawn from characters that
matter to the rules (digits, signs, points, exponents, spaces, tabs, letters).
"""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanstar.functions.parsing import whole_number, year_month

NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_number(text):
    if text is None:
        return None
    trimmed = text.strip(" ")
    if not NUMERAL.fullmatch(trimmed):
        return None
    try:
        value = Decimal(trimmed).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if len(value.as_tuple().digits) <= 38 else None


def expected_month(text):
    if text is None or not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", text):
        return None
    return dt.date(int(text[:4]), int(text[4:]), 1)


numbers = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ,\tNa", max_size=12),
    st.from_regex(r"\A ?[+-]?[0-9]{1,6}(\.[0-9]{0,4})?([eE][+-]?[0-9])? ?\Z"),
)
months = st.one_of(
    st.none(),
    st.text(alphabet="0123456789- ", max_size=8),
    st.from_regex(r"\A(19|20)[0-9]{2}(0[0-9]|1[0-3])\Z"),
)


@settings(max_examples=100, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_whole_number_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(whole_number(F.col("x"))).collect()]
    assert got == [expected_number(v) for v in values]


@settings(max_examples=100, deadline=None)
@given(st.lists(months, min_size=1, max_size=40))
def test_year_month_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(year_month(F.col("x"))).collect()]
    assert got == [expected_month(v) for v in values]
