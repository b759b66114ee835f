"""The stored history of the dimensions equals a plain replay, and is rewritten only where a snapshot changes it."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from kontora.operators.stored_history import StoredHistory
from kontora.plans.accounting_model import NOT_COMPARED, accounting_model_update
from kontora.sources.snapshots import TableSet


def replay(rows: list[dict], key: str, code: str) -> list[tuple]:
    """The versions of one dimension, from dictionaries."""
    snapshots: dict[int, dict] = {}
    for row in sorted(rows, key=lambda r: r[key]):
        if row[code] is not None:
            snapshots.setdefault(row["ar"], {})[row[code]] = {k: v for k, v in row.items() if k not in (key, code, *NOT_COMPARED)}
    open_, found, before, last = {}, [], {}, {}
    for year in sorted(snapshots):
        now, day = snapshots[year], dt.date(year, 1, 1)
        for name in list(open_):
            if now.get(name) != before[name]:
                found.append((name, *open_.pop(name)[:1], day, *last[name]))
        for name, values in now.items():
            if name not in open_:
                differ = sorted(k for k in values if name in before and values[k] != before[name][k])
                kind = "changed" if name in before else "reopened" if any(f[0] == name for f in found) else "new"
                open_[name] = (day,)
                last[name] = (kind, tuple(differ))
        before = now
    return found + [(name, start, None, *last[name]) for name, (start,) in open_.items()]


def test_only_buckets_that_a_snapshot_changes_are_written(spark, scratch):
    tables = TableSet(spark, scratch)
    history = StoredHistory(tables, "d", "code", ("a", "b"), buckets=16)

    def add(rows, year):
        base = tables.current()
        versions, notes = history.update(base, spark.createDataFrame(rows, "code string, a string, b string"), dt.date(year, 1, 1))
        return len(versions), tables.publish(base, versions, notes) if versions else base

    rows = [(f"c{i}", "x", None) for i in range(200)]
    assert add(rows, 2021)[0] == 16
    assert add(rows, 2022)[0] == 0 and tables.current().number == 1
    moved = [("c0", None, "x"), *rows[1:]]  # the value moves to the other column
    assert add(moved, 2023)[0] == 1
    assert add(moved[1:], 2024)[0] == 1
    _, latest = add(rows, 2025)
    found = sorted((r.valid_from.year, r.valid_to and r.valid_to.year, r.change, r.changed_columns) for r in history.read(latest).where("code = 'c0'").collect())
    assert found == [(2021, 2023, "new", []), (2023, 2024, "changed", ["a", "b"]), (2025, None, "reopened", [])]
    assert history.read(latest).count() == 202
