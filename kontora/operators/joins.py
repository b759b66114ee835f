"""The two joins of the exports: fact to dimension, and member pruning.

Neither join carries a broadcast hint. Catalyst broadcasts a side only when
its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and AQE
re-checks with the real shuffle sizes at runtime; a dimension that outgrows
the limit falls back to a sort-merge join, where AQE splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fact_dimension_join(fact: DataFrame, dim: DataFrame, fk: str, pk: str, how: str = "inner") -> DataFrame:
    """Equi-join on a surrogate key. NULL and orphan keys drop in an inner join."""
    return fact.join(dim, fact[fk] == dim[pk], how)


def used_codes(usage: DataFrame, usage_code: str) -> DataFrame:
    """Distinct non-NULL codes of a usage table (NULL matches nothing)."""
    return usage.select(F.col(usage_code).alias("_used_code")).where(F.col("_used_code").isNotNull()).distinct()


def prune_unused_members(dim: DataFrame, usage: DataFrame, code: str, usage_code: str) -> DataFrame:
    """Keep members whose code is used, or is NULL.

    A plain semi join would lose NULL-coded members, so the used codes are
    deduplicated (partial aggregation before the shuffle, so repeated usage
    rows never multiply members) and attached with a left outer join whose
    right side is unique per code.
    """
    codes = used_codes(usage, usage_code)
    joined = dim.join(codes, dim[code] == codes["_used_code"], "left")
    return joined.where(F.col(code).isNull() | F.col("_used_code").isNotNull()).drop("_used_code")


def unused_members(dim: DataFrame, usage: DataFrame, code: str, usage_code: str) -> DataFrame:
    """Members with a non-NULL code that no usage row carries (the complement of pruning)."""
    codes = used_codes(usage, usage_code)
    return dim.where(F.col(code).isNotNull()).join(codes, dim[code] == codes["_used_code"], "left_anti")
