"""Typing amounts delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable amount: optional minus, 1-16 ASCII digits, optionally one '.' or
# ',' followed by one or two digits. Thousands separators are not accepted.
AMOUNT_PATTERN = r"^-?[0-9]{1,16}([.,][0-9]{1,2})?\z"


def trim_space(c: Column) -> Column:
    """Strip outer white space (spaces, tabs, CR, LF, form feeds)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def amount_is_valid(text: Column) -> Column:
    """True when ``text`` is a readable amount; False for NULL and junk."""
    return F.coalesce(trim_space(text).rlike(AMOUNT_PATTERN), F.lit(False))


def parse_amount(text: Column) -> Column:
    """decimal(18,2) value of a readable amount, NULL otherwise."""
    cleaned = F.replace(trim_space(text), F.lit(","), F.lit("."))
    return F.when(amount_is_valid(text), cleaned.cast("decimal(18,2)"))
