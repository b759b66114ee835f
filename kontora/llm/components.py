"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontora.llm.stored import stored


def _to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Point neighbours at the least id that a vertex knows: those above it (``upward``), or all below it and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    # One row per vertex, from partial minima, so a vertex with very many links is no burden to one task.
    least = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "least-neighbours")
    joined = both.join(least, "a")
    if upward:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.filter("a <> b").distinct()
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) between ids as ``vertex`` and ``component``, the least id it reaches; ids without links have no row.

    Large-star and small-star steps alternate until nothing moves, which takes a
    number of rounds that grows with the logarithm of the longest chain.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    before = None
    while True:
        sign = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if sign == before or not sign["n"]:
            break
        before = sign
        links = stored(_to_least(links, upward=True), "links")
        links = stored(_to_least(links, upward=False), "links")
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)
