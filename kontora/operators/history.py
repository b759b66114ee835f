"""Type-2 history: versions with half-open validity [valid_from, valid_to)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def replay_yearly_snapshots(snapshots: DataFrame, key: str, tracked: Sequence[str], years: DataFrame) -> DataFrame:
    """History from one snapshot row per (key, ar), replayed over ``years`` in order.

    A version opens when a key first appears, reappears after a replayed
    year without it, or its tracked values change; it closes on 1 January
    of the next replayed year after its last one, and stays open (NULL)
    after the last replayed year. Windows run per key, whose rows are
    bounded by the number of years.
    """
    order = years.select("ar").distinct().withColumn("_idx", F.dense_rank().over(Window.orderBy("ar")))
    # One row per year: a bounded table, joined to every snapshot.
    snap = snapshots.join(F.broadcast(order), "ar")
    w = Window.partitionBy(key).orderBy("_idx")
    prev = snap.select("*", F.lag("_idx").over(w).alias("_prev_idx"),
                       *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked])
    opens = (F.col("_prev_idx").isNull() | (F.col("_prev_idx") != F.col("_idx") - 1) | _changed(tracked, "", "_prev_"))
    marked = prev.withColumn("_open", opens.cast("int")).withColumn(
        "_version", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = marked.groupBy(key, "_version").agg(
        F.min("_idx").alias("_first"), F.max("_idx").alias("_last"),
        *[F.min_by(c, "_idx").alias(c) for c in tracked])
    bounds = order.select(F.col("_idx").alias("_b_idx"), F.col("ar").alias("_b_ar"))
    with_from = versions.join(F.broadcast(bounds), F.col("_first") == F.col("_b_idx")).withColumn(
        "valid_from", F.make_date(F.col("_b_ar"), F.lit(1), F.lit(1))).drop("_b_idx", "_b_ar")
    with_to = with_from.join(F.broadcast(bounds), F.col("_last") + 1 == F.col("_b_idx"), "left").withColumn(
        "valid_to", F.when(F.col("_b_ar").isNotNull(), F.make_date(F.col("_b_ar"), F.lit(1), F.lit(1))))
    return with_to.select(key, "valid_from", "valid_to", *tracked, F.col("valid_to").isNull().alias("is_current"))


def apply_snapshot(history: DataFrame, current: DataFrame, key: str, tracked: Sequence[str], as_of: Column,
                   close_deleted: bool = True) -> DataFrame:
    """Merge one full snapshot into a type-2 history as of ``as_of``.

    Open versions whose tracked values changed (or whose key vanished, when
    ``close_deleted``) get ``valid_to = as_of``; changed and new keys get a
    new open version. One full outer join on the key between the open
    versions and the snapshot; closed versions pass through untouched.
    """
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    o = open_.select(*[F.col(c).alias(f"_o_{c}") for c in open_.columns])
    s = current.select(key, *tracked).select(*[F.col(c).alias(f"_s_{c}") for c in [key, *tracked]])
    j = o.join(s, F.col(f"_o_{key}") == F.col(f"_s_{key}"), "full_outer")
    in_o = F.col(f"_o_{key}").isNotNull()
    in_s = F.col(f"_s_{key}").isNotNull()
    changed = in_o & in_s & _changed(tracked, "_o_", "_s_")
    close = changed | (in_o & ~in_s & F.lit(close_deleted))
    kept = j.where(in_o).select(
        F.col(f"_o_{key}").alias(key), F.col("_o_valid_from").alias("valid_from"),
        F.when(close, as_of).alias("valid_to"), *[F.col(f"_o_{c}").alias(c) for c in tracked])
    opened = j.where(in_s & (~in_o | changed)).select(
        F.col(f"_s_{key}").alias(key), as_of.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        *[F.col(f"_s_{c}").alias(c) for c in tracked])
    cols = [key, "valid_from", "valid_to", *tracked]
    return closed.select(*cols).unionByName(kept.select(*cols)).unionByName(opened.select(*cols)).withColumn(
        "is_current", F.col("valid_to").isNull())
