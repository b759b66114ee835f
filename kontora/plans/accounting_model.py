"""The stored history of the six accounting dimensions, and their current members published from it."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.operators.stored_history import VERSION_COLUMNS, StoredHistory
from kontora.plans.dimensions import DIMENSION_CODES, yearly_snapshot
from kontora.session import scratch_path
from kontora.sources.snapshots import Snapshot, TableSet
from kontora.sources.tables import read_table

#: Columns that say when a row counts, not what it says.
NOT_COMPARED = ("ar", "posterbar_fra_dato", "posterbar_til_dato", "er_siste_gyldige")


class AccountingModel:
    """The histories of all dimensions below ``root``; each update changes them together or not at all."""

    def __init__(self, spark: SparkSession, root: str, dimensions: dict[str, DataFrame]):
        self.tables = TableSet(spark, root)
        self.histories = {}
        for name, code in DIMENSION_CODES:
            key = dimensions[name].columns[0]
            compared = tuple(c for c in dimensions[name].columns if c not in (key, code, *NOT_COMPARED))
            self.histories[name] = StoredHistory(self.tables, name, code, compared)

    def add_snapshots(self, rows: dict[str, DataFrame], day: dt.date) -> Snapshot:
        """Add the snapshots of one day, one row per code of each dimension given; if none changes anything, nothing is written."""
        base = self.tables.current()
        with ThreadPoolExecutor(len(self.histories)) as pool:
            updates = list(pool.map(lambda name: self.histories[name].update(base, rows[name], day), rows))
        versions, notes = ({k: v for update in updates for k, v in update[i].items()} for i in range(2))
        return self.tables.publish(base, versions, notes) if versions else base

    def publish_members(self) -> Snapshot:
        """Make the current members of all dimensions available as tables of their own, together."""
        base = self.tables.current()
        if base.notes.get("members of") == str(base.number - 1):
            return base
        with ThreadPoolExecutor(len(self.histories)) as pool:
            members = list(pool.map(lambda h: self.tables.write(f"{h.name}_members", h.read(base).where("valid_to is null").drop(*VERSION_COLUMNS[1:])), self.histories.values()))
        return self.tables.publish(base, {f"{name}_members": version for name, version in zip(self.histories, members, strict=True)}, {"members of": str(base.number)})

    def versions(self) -> DataFrame:
        """All versions of all codes."""
        latest = self.tables.current()
        return reduce(DataFrame.unionByName, [h.read(latest).select(F.lit(name).alias("dimension"), F.col(h.code).alias("code"), *VERSION_COLUMNS)
                                              for name, h in self.histories.items() if any(k.startswith(f"{name}/") for k in latest.versions)])


def accounting_model_update(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Add every yearly snapshot of the six dimensions to their stored history, in order, and publish the current members."""
    dimensions = {name: read_table(spark, tables_dir, name) for name, _ in DIMENSION_CODES}
    model = AccountingModel(spark, root or scratch_path(spark, "accounting_model"), dimensions)
    years: dict[int, list[str]] = {}
    for name, code in DIMENSION_CODES:
        for row in dimensions[name].where(F.col(code).isNotNull()).select("ar").distinct().collect():
            years.setdefault(row["ar"], []).append(name)
    for year in sorted(years):
        model.add_snapshots({name: yearly_snapshot(dimensions[name].where(F.col("ar") == year), code, dimensions[name].columns[0])
                             for name, code in DIMENSION_CODES if name in years[year]}, dt.date(year, 1, 1))
    model.publish_members()
    return model.versions()
