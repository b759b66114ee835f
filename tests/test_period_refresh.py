"""When a posting counts in a refresh, and that closed periods keep what their last refresh left."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kontora.plans.period_refresh import FrozenPeriods, build_hot_period_drift
from kontora.sources.tables import POSTINGS, read_table

SCHEMA = "posting_id bigint, periodenavn string, kostnadssted string, artskonto string, er_bilagsposteringer int, loaded_at timestamp_ntz, netto_nok decimal(18,2)"


def loaded(spark, rows: list[tuple]):
    """Postings made up for the tests: (period, load time, amount)."""
    return spark.createDataFrame([(i, p, "c", None, 1, dt.datetime.fromisoformat(t), None if n is None else Decimal(n)) for i, (p, t, n) in enumerate(rows)], SCHEMA)


def test_postings_count_in_the_first_refresh_after_their_load(spark):
    rows = loaded(spark, [
        ("2025-06", "2025-06-10 03:59:59", "1"), ("2025-06", "2025-06-10 04:00:00", "2"), ("2025-06", "2025-06-10 19:49:00", "4"),
        ("2025-06", "2025-06-10 19:50:00", None), ("2025-06", "2025-06-10 23:59:00", "8"),
        ("2025-06", "2025-07-04 19:55:00", "16"),  # closed before the next refresh
        ("2025", "2025-06-10 05:00:00", "32"),
    ])
    found = build_hot_period_drift(rows.unionByName(rows)).orderBy("refresh_at").collect()
    assert [(r["refresh_at"].isoformat(" "), r["new_postings"], int(r["moved_nok"]), int(r["total_nok"])) for r in found] == [
        ("2025-06-10 04:00:00", 1, 1, 1), ("2025-06-10 04:10:00", 1, 2, 3), ("2025-06-10 19:50:00", 1, 4, 7), ("2025-06-11 04:00:00", 2, 8, 15)]


def test_a_closed_period_stays_and_open_ones_refresh(spark, scratch):
    table = FrozenPeriods(spark, scratch)

    def totals() -> dict:
        return {r["periodenavn"]: (int(r["total_nok"]), r["is_closed"]) for r in table.read().collect()}

    first = [("2025-06", "2025-06-10 05:00:00", "1"), ("2025-07", "2025-07-01 05:00:00", "2")]
    table.refresh(loaded(spark, first), dt.datetime(2025, 7, 2))
    assert totals() == {"2025-06": (1, False), "2025-07": (2, False)}
    table.refresh(loaded(spark, first), dt.datetime(2025, 7, 6))
    assert totals() == {"2025-06": (1, True), "2025-07": (2, False)}
    # Even a changed past leaves the closed period alone.
    table.refresh(loaded(spark, [("2025-06", "2025-06-10 05:00:00", "100"), *first[1:], ("2025-07", "2025-07-07 05:00:00", "4")]), dt.datetime(2025, 7, 8))
    assert totals() == {"2025-06": (1, True), "2025-07": (6, False)}
    with pytest.raises(ValueError):
        table.refresh(loaded(spark, first), dt.datetime(2025, 7, 2))


def test_kept_totals_equal_the_last_totals_of_the_drift(spark, sf_small, scratch):
    postings, as_of = read_table(spark, sf_small, POSTINGS), dt.datetime(2026, 1, 1)
    table = FrozenPeriods(spark, scratch)
    for day in (dt.datetime(2024, 3, 5), dt.datetime(2025, 7, 1, 12), as_of):
        table.refresh(postings, day)
    kept: dict = {}
    for r in table.read().collect():
        kept[r["periodenavn"]] = kept.get(r["periodenavn"], 0) + (r["total_nok"] or 0)
    last = {r["periodenavn"]: r["total_nok"] for r in build_hot_period_drift(postings).orderBy("refresh_at").collect() if r["refresh_at"] < as_of}
    assert kept == last and len(last) > 12
