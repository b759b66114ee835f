"""Type-2 history that is stored and carried from snapshot to snapshot, rewriting only what a snapshot changes.

The history of a table is kept in buckets of its codes. A note beside each bucket
sums up the last snapshot's rows in it. A new snapshot is summed up in the same way, in one
aggregate, and only buckets that differ are read, merged and written again, so an
unchanged snapshot writes nothing and a small change costs little.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontora.sources.snapshots import Snapshot, TableSet

#: What the history adds to the columns of the snapshots.
VERSION_COLUMNS = ["valid_from", "valid_to", "change", "changed_columns"]


@dataclass(frozen=True)
class StoredHistory:
    """The versions of each ``code`` of one table, opened when any of the ``compared`` columns changes."""

    tables: TableSet
    name: str
    code: str
    compared: tuple[str, ...]
    buckets: int = 8

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.code), F.lit(self.buckets)).cast("int").alias("bucket")

    def _table(self, bucket: int) -> str:
        return f"{self.name}/{bucket}"

    def summaries(self, rows: DataFrame) -> dict[str, str]:
        """A text per bucket that changes with its rows."""
        # A hash passes over NULLs, so it is told which columns are NULL.
        nulls = F.concat(*(F.when(F.col(c).isNull(), "0").otherwise("1") for c in self.compared))
        marks = [F.bit_xor(F.xxhash64(F.lit(seed), self.code, nulls, *self.compared)).cast("string") for seed in (1, 2)]
        found = rows.groupBy(self._bucket()).agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), *marks).alias("summary"))
        return {self._table(r["bucket"]): r["summary"] for r in found.collect()}

    def update(self, base: Snapshot, rows: DataFrame, day: dt.date) -> tuple[dict[str, str], dict[str, str]]:
        """New versions and notes of the buckets that ``rows``, the snapshot of ``day`` with one row per code, changes."""
        found, every = self.summaries(rows), [self._table(b) for b in range(self.buckets)]
        changed = {t: found.get(t, "") for t in every if found.get(t, "") != base.notes.get(t, "")}
        if not changed:
            return {}, {}
        numbers = [every.index(t) for t in changed]
        merged = self.merge(self.read(base, numbers, rows), rows.where(self._bucket().isin(numbers)), day)
        version = self.tables.write(self.name, merged.withColumn("bucket", self._bucket()).repartition("bucket"), ["bucket"])
        return {t: version for t in changed}, changed

    def merge(self, history: DataFrame, rows: DataFrame, day: dt.date) -> DataFrame:
        """The history after a snapshot: versions that it changes or lacks are closed, and new ones opened."""
        date = F.lit(day.isoformat()).cast("date")
        closed, open_ = history.where("valid_to is not null"), history.where("valid_to is null")
        before, now = open_.select(F.col(self.code).alias("_code"), F.struct(*history.columns).alias("before")), rows.select(
            F.col(self.code).alias("_code"), F.struct(self.code, *self.compared).alias("now"))
        seen = closed.select(F.col(self.code).alias("_code"), F.lit(True).alias("seen")).distinct()
        both = before.join(now, "_code", "full").join(seen, "_code", "left")
        differ = F.array_compact(F.array(*(F.when(~F.col("before")[c].eqNullSafe(F.col("now")[c]), c) for c in sorted(self.compared))))
        absent, gone = F.col("before").isNull(), F.col("now").isNull()
        both = both.withColumn("differ", F.when(absent | gone, F.array().cast("array<string>")).otherwise(differ))
        stays = ~absent & ~gone & (F.size("differ") == 0)
        kept = both.where(~absent).select("before.*", stays.alias("_stays")).withColumn("valid_to", F.when(~F.col("_stays"), date)).drop("_stays")
        change = F.when(~absent, "changed").when(F.col("seen"), "reopened").otherwise("new")
        opened = both.where(~gone & ~stays).select("now.*", date.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), change.alias("change"),
                                                   F.col("differ").alias("changed_columns"))
        return closed.unionByName(kept).unionByName(opened)

    def read(self, snapshot: Snapshot, buckets: list[int] | None = None, like: DataFrame | None = None) -> DataFrame:
        """The history of these buckets (all); ``like`` gives the types of a history that has none yet."""
        by_version: dict[str, list[int]] = {}
        for bucket in range(self.buckets) if buckets is None else buckets:
            if version := snapshot.versions.get(self._table(bucket)):
                by_version.setdefault(version, []).append(bucket)
        columns = [self.code, *self.compared, *VERSION_COLUMNS]
        if not by_version:
            empty = like.limit(0).withColumns({"valid_from": F.current_date(), "valid_to": F.current_date(), "change": F.lit(""), "changed_columns": F.array().cast("array<string>")})
            return empty.select(*columns)
        parts = [self.tables.read(self.name, version).where(F.col("bucket").isin(numbers)).select(*columns) for version, numbers in by_version.items()]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole
