"""Removing re-delivered rows.

Postings are promised to be exact copies whenever their ``posting_id`` is
equal, so a distinct over the id and the few columns a job needs is the same
as a distinct over whole rows, but shuffles only those columns. It plans as a
hash aggregate keyed by the columns (no sort, and copies that share a
partition are dropped map-side before anything is sent); the shuffle is
hashed on keys that include a unique id, so no hot value can pile rows onto
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSTING_KEY = "posting_id"


def distinct_by_key(df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, carrying only ``columns`` (all columns when None).

    Valid for tables whose rows are copies whenever their keys are equal.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        return df.distinct()
    wanted = keys + [c for c in columns if c not in keys]
    return df.select(*[F.col(f"`{c}`") for c in wanted]).distinct()


def distinct_postings(postings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Postings with exact repeats counted once."""
    return distinct_by_key(postings, POSTING_KEY, columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct, for tables with no promise that a key identifies copies."""
    return df.distinct()
