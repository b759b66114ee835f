"""Projections, legacy aliases and the filters the exports apply."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontora.functions.keys import code_length, year_start


def legacy_aliases(df: DataFrame, aliases: Sequence[tuple[str, str | Callable[[], Column]]]) -> DataFrame:
    """Keep every column and append copies under older names, in order.

    Each alias maps to a source column name, or to a function returning a
    Column (for derived values such as a retired flag fixed at 0).
    """
    extra = []
    for name, source in aliases:
        expr = F.col(f"`{source}`") if isinstance(source, str) else source()
        extra.append(expr.alias(name))
    return df.select("*", *extra)


def filter_posted(df: DataFrame, flag: str = "er_bilagsposteringer") -> DataFrame:
    """Voucher postings only (flag = 1)."""
    return df.where(F.col(flag) == 1)


def filter_since_year(df: DataFrame, date_col: str, year: int) -> DataFrame:
    """Rows dated on or after 1 January of ``year``."""
    return df.where(F.col(date_col) >= year_start(year))


def filter_code_length(df: DataFrame, code: str, n: int = 12) -> DataFrame:
    """Rows whose code has exactly ``n`` characters; NULL codes drop."""
    return df.where(code_length(code) == n)
