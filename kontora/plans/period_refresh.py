"""Period totals kept through successive refreshes and closes.

The hot periods refresh every ten minutes during the working day. A posting
counts in the first refresh after it was loaded, or never if its period has
closed by then, so a closed period stays as its last refresh left it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.functions.periods import period_close
from kontora.operators.aggregates import money_sum
from kontora.operators.dedupe import distinct_postings
from kontora.operators.relational import filter_posted
from kontora.session import scratch_path
from kontora.sources.tables import POSTINGS, read_table
from kontora.sources.versions import publish_version, read_if_present, write_version

PERIOD_KEYS = ["periodenavn", "kostnadssted", "artskonto"]
#: Refreshes run at every tenth minute from the first hour until the last is over.
FIRST_HOUR, END_HOUR = 4, 20
AS_OF = dt.datetime(2026, 1, 1)


def next_refresh(loaded_at: Column) -> Column:
    """The first refresh after ``loaded_at``."""
    slot = F.hour(loaded_at) * 6 + F.floor(F.minute(loaded_at) / 10) + 1
    days = F.when(slot >= END_HOUR * 6, 1).otherwise(0)
    slot = F.when((slot < FIRST_HOUR * 6) | (slot >= END_HOUR * 6), FIRST_HOUR * 6).otherwise(slot)
    return F.to_date(loaded_at).cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), (slot * 10).cast("int"))


def counted_postings(postings: DataFrame) -> DataFrame:
    """Distinct voucher postings that a refresh counts, with ``refresh_at`` and the close of their period."""
    rows = distinct_postings(filter_posted(postings), [*PERIOD_KEYS, "loaded_at", "netto_nok"])
    placed = rows.withColumns({"refresh_at": next_refresh(F.col("loaded_at")), "close_at": period_close(F.col("periodenavn"))})
    return placed.where("refresh_at < close_at")


def build_hot_period_drift(postings: DataFrame) -> DataFrame:
    """Per refresh and open period with new postings: how many, and how far the period's total moved."""
    zero = F.lit(0).cast("decimal(28,2)")
    moved = counted_postings(postings).groupBy("refresh_at", "periodenavn").agg(
        F.count(F.lit(1)).alias("new_postings"), F.coalesce(money_sum("netto_nok"), zero).alias("moved_nok"))
    # One row per refresh while the period is open, however many postings there are.
    so_far = Window.partitionBy("periodenavn").orderBy("refresh_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moved.withColumn("total_nok", F.sum("moved_nok").over(so_far).cast("decimal(28,2)"))


def hot_period_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each open period's total moved from refresh to refresh."""
    return build_hot_period_drift(read_table(spark, tables_dir, POSTINGS))


class FrozenPeriods:
    """The period aggregate, in which the boundary between closed and open periods moves forward.

    Each refresh stores the periods that were open at the one before. Those that have closed since are
    never computed or written again; the open ones count only as the latest refresh stored them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self) -> DataFrame | None:
        """All rows of finished refreshes with ``_version``, the refresh that stored them."""
        done = read_if_present(lambda: self.spark.read.text(f"{self.root}/_current"))
        if done is None:
            return None
        # One short row per refresh.
        done = done.select(F.split_part("value", F.lit("\t"), F.lit(2)).alias("_done"))
        rows = self.spark.read.parquet(f"{self.root}/versions/*").withColumn("_version", F.element_at(F.split("_metadata.file_path", "/"), -2))
        return rows.join(done, F.col("_version") == F.col("_done"), "left_semi")

    def refresh(self, postings: DataFrame, as_of: dt.datetime) -> None:
        """Bring the periods that are still open up to the last refresh before ``as_of``."""
        stored = self._stored()
        before = stored.agg(F.max("as_of")).first()[0] if stored is not None else None
        if before is not None and as_of < before:
            raise ValueError(f"periods are already kept as of {before}")
        rows = postings if before is None else postings.where(period_close(F.col("periodenavn")) > F.lit(before).cast("timestamp_ntz"))
        now = F.lit(as_of.isoformat(" ")).cast("timestamp_ntz")
        totals = counted_postings(rows).where(F.col("refresh_at") < now).groupBy(*PERIOD_KEYS).agg(
            money_sum("netto_nok").alias("total_nok"), (F.max("close_at") <= now).alias("is_closed"))
        publish_version(self.spark, self.root, write_version(totals.withColumn("as_of", now), self.root))

    def read(self) -> DataFrame:
        stored = self._stored()
        latest = stored.agg(F.max("_version")).first()[0]
        return stored.where(F.col("is_closed") | (F.col("_version") == latest)).select(*PERIOD_KEYS, "total_nok", "is_closed")


def freeze_closed_periods(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, root: str | None = None) -> DataFrame:
    """Refresh the kept period aggregate up to ``as_of`` and return it."""
    periods = FrozenPeriods(spark, root or scratch_path(spark, "frozen_periods"))
    periods.refresh(read_table(spark, tables_dir, POSTINGS), as_of)
    return periods.read()
