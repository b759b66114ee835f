"""Typed amounts agree with a plain-Python statement of the rule on random text."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kontora.functions.amounts import amount_is_valid, parse_amount

RULE = re.compile(r"-?[0-9]{1,16}([.,][0-9]{1,2})?")


def python_amount(text):
    if text is None:
        return None
    t = text.strip(" \t\r\n\f\v")
    if not RULE.fullmatch(t):
        return None
    return Decimal(t.replace(",", ".")).quantize(Decimal("0.01"))


SAMPLES = ["-1234.50", "1234,50", " 12 ", "1,234.50", "", "N/A", None, "0", "-0.5", "1.", ".5", "12.345",
           "1234567890123456", "12345678901234567", "١٢", "+5", "5-", "\t7.7\n", "--1", "1e3"]


def check(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "belop string")
    got = [(r[0], r[1], r[2]) for r in df.select("belop", amount_is_valid(F.col("belop")),
                                                  parse_amount(F.col("belop"))).collect()]
    for text, valid, value in got:
        want = python_amount(text)
        assert valid == (want is not None), text
        assert value == want, text


def test_known_amounts(spark):
    check(spark, SAMPLES)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789-.,  Na/\t", max_size=20)), min_size=1, max_size=30))
def test_random_amounts(spark, values):
    check(spark, values)


def test_line_ends_after_amounts_and_periods_are_not_ignored(spark):
    from kontora.functions.periods import is_period

    row = spark.createDataFrame([("12\u0085", "2024-01\n"), ("12", "2024-01")], "amount string, period string").select(
        amount_is_valid(F.col("amount")), is_period(F.col("period"))).collect()
    assert [tuple(r) for r in row] == [(False, False), (True, True)]
