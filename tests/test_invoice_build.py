"""The daily invoice build: what stops it, and what a stopped build leaves in place."""

from __future__ import annotations

import datetime as dt

from kontora.plans.invoice_build import SOURCES, InvoiceBuild
from kontora.plans.invoices import purchase_order_balance
from kontora.sources.snapshots import TableSet

#: A day on which all sources of the small tables are fresh.
FRESH = dt.datetime(2025, 6, 1)


def outcomes(steps) -> dict[str, tuple]:
    return {r["step"]: (r["rows"], r["status"]) for r in steps.collect()}


def test_each_run_replaces_its_tables_and_alerts_once(spark, sf_small, scratch):
    first = outcomes(InvoiceBuild(spark, sf_small, scratch, FRESH).run())
    assert {status for _, status in first.values()} == {"done"}
    assert first["purchase_orders"][0] == purchase_order_balance(spark, sf_small).count()
    assert first["freshness"] == (0, "done")
    second = outcomes(InvoiceBuild(spark, sf_small, scratch, FRESH).run())
    assert second == first | {"alerts": (0, "done")}
    assert TableSet(spark, f"{scratch}/tables").current().number == 2


def test_stale_sources_block_the_tables(spark, sf_small, scratch):
    InvoiceBuild(spark, sf_small, scratch, FRESH).run()
    tables = TableSet(spark, f"{scratch}/tables")
    before = tables.current()
    found = outcomes(InvoiceBuild(spark, sf_small, scratch, dt.datetime(2030, 1, 1)).run())
    assert all(found[source][1] == "done" for source in SOURCES)
    assert found["freshness"] == (len(SOURCES), "failed")
    assert [found[step] for step in ("purchase_orders", "invoice_coding", "alerts", "report")] == [(None, "skipped")] * 4
    assert tables.current() == before
