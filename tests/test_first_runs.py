"""Refreshes and streams over a new ledger, in which nothing is closed or matches yet."""

from __future__ import annotations
from kontora.plans.maintenance import HotColdTable, build_period_aggregate, refresh_hot_periods_table
from kontora.sources.tables import POSTINGS, read_table

from .oracle import spark_rows


def test_refresh_before_any_period_is_closed(spark, sf_small, scratch):
    postings = read_table(spark, sf_small, POSTINGS).where("periodenavn >= '2025-06'")
    table = HotColdTable(spark, f"{scratch}/aggregate")
    table.create(build_period_aggregate(postings.limit(0)), "2025-06")
    assert spark_rows(refresh_hot_periods_table(postings, table, "2025-06")) == spark_rows(build_period_aggregate(postings))
