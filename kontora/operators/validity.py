"""Looking up the dimension member that a code meant on a given day.

A code has several members over time, each valid for a span of days. They are
gathered once per code, the preferred first, so the lookup is a join on the code
alone: it never multiplies the rows of the large side, needs no aggregate after it, and is
broadcast or split like any other join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The key of rows whose code has no valid member.
NO_MEMBER = -1


def members_by_code(dimension: DataFrame, key: str, code: str, valid_from: str, valid_to: str) -> DataFrame:
    """Per code its members as an array (since, until, key), latest start first, then greatest key; an open start is the earliest."""
    member = F.struct(F.col(valid_from).alias("since"), F.col(key).cast("long").alias("key"), F.col(valid_to).alias("until"))
    known = dimension.where(F.col(code).isNotNull() & F.col(key).isNotNull())
    return known.groupBy(F.col(code).alias("code")).agg(F.sort_array(F.collect_set(member), asc=False).alias("members"))


def member_on(members: Column, day: Column) -> Column:
    """The key of the preferred member valid on ``day``, both ends included, or ``NO_MEMBER``; a missing day has none."""

    def valid(m: Column) -> Column:
        return day.isNotNull() & (m["since"].isNull() | (m["since"] <= day)) & (m["until"].isNull() | (m["until"] >= day))

    return F.coalesce(F.get(F.filter(members, valid), F.lit(0))["key"], F.lit(NO_MEMBER).cast("long"))
