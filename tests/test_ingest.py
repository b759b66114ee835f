"""Raw landing of tables and delivered extracts; the freshness gate."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kontora.plans.maintenance import ingest_extract, ingest_table
from kontora.plans.quality import build_freshness, freshness_allows_build, run_if_fresh
from kontora.sources.tables import PLAN_LINES, read_table


def test_ingest_table_lands_one_copy_per_run(spark, sf_small, scratch):
    raw = os.path.join(scratch, "raw")
    first = ingest_table(spark, sf_small, PLAN_LINES, raw, "run-1").count()
    again = ingest_table(spark, sf_small, PLAN_LINES, raw, "run-1")
    source = read_table(spark, sf_small, PLAN_LINES)
    assert first == again.count() == source.count()
    assert set(again.columns) == set(source.columns) | {"load_run_id"}


def test_ingest_extract_keeps_unreadable_records(spark, scratch):
    src = os.path.join(scratch, "extract")
    os.makedirs(src)
    # Delivered records made up for the test; the last line is cut off.
    with open(os.path.join(src, "part.json"), "w", encoding="utf-8") as out:
        out.write('{"id": 1, "name": "Tromsø"}\n{"id": 2, "name": "Bodø"}\n{"id": 3, "na\n')
    landed = ingest_extract(spark, src, "json", "id bigint, name string", os.path.join(scratch, "raw"), "run-x")
    rows = {r["id"]: r for r in landed.collect() if r["id"] is not None}
    assert rows[1]["name"] == "Tromsø" and rows[2]["name"] == "Bodø"
    bad = landed.where(F.col("_corrupt_record").isNotNull()).collect()
    assert len(bad) == 1 and bad[0]["_corrupt_record"].startswith('{"id": 3')


def test_freshness_gate_blocks_on_error(spark):
    as_of = dt.datetime(2026, 1, 1)
    recent = spark.createDataFrame([(dt.datetime(2025, 12, 31, 12),)], "t timestamp_ntz")
    stale = spark.createDataFrame([(dt.datetime(2025, 12, 30, 12),)], "t timestamp_ntz")
    old = spark.createDataFrame([(dt.datetime(2025, 12, 1),)], "t timestamp_ntz")
    empty = spark.createDataFrame([], "t timestamp_ntz")
    graded = {r["source"]: r["status"] for r in build_freshness(
        {"a": (recent, "t"), "b": (stale, "t"), "c": (old, "t"), "d": (empty, "t")}, as_of).collect()}
    assert graded == {"a": "pass", "b": "warn", "c": "error", "d": "error"}
    ok = build_freshness({"a": (recent, "t"), "b": (stale, "t")}, as_of)
    assert freshness_allows_build(ok) and run_if_fresh(ok, lambda: "built") == "built"
    blocked = build_freshness({"a": (recent, "t"), "d": (empty, "t")}, as_of)
    assert run_if_fresh(blocked, lambda: "built") is None
