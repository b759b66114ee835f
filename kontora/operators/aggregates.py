"""Grouped sums and pick-latest helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,2)"


def money_sum(c: Column | str) -> Column:
    """Sum of decimal(18,2) amounts as decimal(28,2); NULLs ignored, NULL if all NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY_SUM)


def latest_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """The row with the greatest ``by`` values (compared in order) per key.

    An aggregate, not a window: ``max_by`` is combined partially in every
    map task, so a key holding a large share of the rows is reduced to one
    row per task before the shuffle, and no task ever holds a whole key.
    Columns keep their order.
    """
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.struct(*[F.col(f"`{c}`") for c in by])).alias("_best"))
    return best.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_best.`{c}`").alias(c) for c in df.columns])
