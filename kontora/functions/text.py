"""Normalising status words and similar free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontora.functions.amounts import trim_space

# Test statuses that count as a failing run.
FAILING_STATUSES = ("fail", "error")


def normalized(c: Column) -> Column:
    """Lower case without outer white space."""
    return F.lower(trim_space(c))


def is_failing_status(status: Column) -> Column:
    return F.coalesce(normalized(status).isin(*FAILING_STATUSES), F.lit(False))
