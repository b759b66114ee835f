"""Reruns are idempotent; failed checks keep the previous version; history rules hold."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kontora.operators.history import apply_snapshot
from kontora.plans.maintenance import (
    HotColdTable, build_period_aggregate, build_state_account_history, land_raw, raw_run_path, refresh_hot_periods_table,
    stage_postings_table,
)
from kontora.plans.planning import UPSERT_COLUMNS, build_current_plan, merge_plan_delivery, typed_lines
from kontora.plans.quality import read_sent, send_test_alerts
from kontora.sources.tables import PLAN_LINES, POSTINGS, TEST_RESULTS, read_table
from kontora.sources.versions import current_version, read_current

from .oracle import spark_rows


def test_raw_rerun_replaces_only_that_run(spark, sf_small, scratch):
    postings = read_table(spark, sf_small, POSTINGS)
    root = os.path.join(scratch, "raw")
    land_raw(postings, root, "run-a")
    land_raw(postings.limit(5), root, "run-b")
    again = land_raw(postings, root, "run-a")
    assert again.count() == postings.count()
    assert read_current(spark, raw_run_path(root, "run-b")).count() == 5
    assert land_raw(postings.limit(0), root, "run-a").count() == 0
    assert read_current(spark, raw_run_path(root, "run-a")).count() == 0


def test_stage_switches_only_when_checks_pass(spark, sf_small, scratch):
    postings = read_table(spark, sf_small, POSTINGS)
    root = os.path.join(scratch, "staged")
    good, ok = stage_postings_table(postings, root)
    assert ok and current_version(spark, root) == good
    assert read_current(spark, root).count() == postings.select("posting_id").distinct().count()
    # Two different rows under one id: made up so that the uniqueness test fails.
    clash = postings.limit(1).unionByName(postings.limit(1).withColumn("tekst", F.lit("changed")))
    bad, ok = stage_postings_table(clash, root)
    assert not ok and current_version(spark, root) == good


def test_hot_refresh_is_idempotent_and_leaves_closed_periods(spark, sf_small, scratch):
    postings = read_table(spark, sf_small, POSTINGS)
    table = HotColdTable(spark, os.path.join(scratch, "agg"))
    before = postings.where(F.col("loaded_at") < F.to_timestamp_ntz(F.lit("2025-07-01 00:00:00")))
    table.create(build_period_aggregate(before), "2025-06")
    once = spark_rows(refresh_hot_periods_table(postings, table, "2025-06"))
    twice = spark_rows(refresh_hot_periods_table(postings, table, "2025-06"))
    assert once == twice
    closed = spark_rows(build_period_aggregate(before).where(F.col("periodenavn") < "2025-06"))
    refreshed_closed = spark_rows(table.read("2025-06").where(F.col("periodenavn") < "2025-06"))
    assert closed == refreshed_closed


def test_alerts_are_sent_once(spark, sf_small, scratch):
    results = read_table(spark, sf_small, TEST_RESULTS)
    sent = os.path.join(scratch, "sent")
    first = send_test_alerts(spark, results, sent, os.path.join(scratch, "a1"))
    second = send_test_alerts(spark, results, sent, os.path.join(scratch, "a2"))
    assert first.count() > 0 and second.count() == 0
    assert read_sent(spark, sent).count() == first.count()


def test_plan_merge_one_load_at_a_time_equals_all_at_once(spark, sf_small):
    lines = read_table(spark, sf_small, PLAN_LINES)
    typed = typed_lines(lines)
    current = spark.createDataFrame([], build_current_plan(lines).select(*UPSERT_COLUMNS).schema)
    runs = [r[0] for r in typed.select("_run_id").distinct().orderBy("_run_id").collect()[:12]]
    for run in runs:
        current = merge_plan_delivery(current, typed.where(F.col("_run_id") == run))
    expected = build_current_plan(lines.where(F.col("_run_id").isin(runs)))
    assert spark_rows(current.select(*UPSERT_COLUMNS)) == spark_rows(expected.select(*UPSERT_COLUMNS))


HISTORY_SCHEMA = ("pk_dim_statsregnskapskonti bigint, kode string, ar int, beskrivelse string, "
                  "statsregnskapskonto string, post string, kapittel string")


def test_history_opens_and_closes_versions(spark):
    rows = [
        (1, "A", 2022, "a", "s", "p", "k"), (2, "A", 2023, "a", "s", "p", "k"),
        (3, "A", 2024, "a2", "s", "p", "k"), (4, "A", 2024, "a3", "s", "p", "k"),  # greatest key wins
        (5, "B", 2022, "b", "s", "p", "k"), (6, "B", 2024, "b", "s", "p", "k"),    # missing 2023
        (7, None, 2023, "n", "s", "p", "k"), (8, "C", 2025, None, "s", "p", "k"),
    ]
    hist = build_state_account_history(spark.createDataFrame(rows, HISTORY_SCHEMA))
    got = sorted((r["kode"], r["valid_from"].year, r["valid_to"].year if r["valid_to"] else None, r["beskrivelse"],
                  r["is_current"]) for r in hist.collect())
    assert got == [
        ("A", 2022, 2024, "a", False), ("A", 2024, 2025, "a3", False),
        ("B", 2022, 2023, "b", False), ("B", 2024, 2025, "b", False),
        ("C", 2025, None, None, True),
    ]


def test_apply_snapshot_closes_changed_and_deleted(spark):
    day = dt.date(2025, 1, 1)
    history = spark.createDataFrame([("A", dt.date(2024, 1, 1), None, "x"), ("B", dt.date(2024, 1, 1), None, "y")],
                                    "kode string, valid_from date, valid_to date, v string")
    snap = spark.createDataFrame([("A", "x2"), ("C", "z")], "kode string, v string")
    out = sorted((r["kode"], str(r["valid_from"]), str(r["valid_to"]), r["v"])
                 for r in apply_snapshot(history, snap, "kode", ["v"], F.lit(day)).collect())
    assert out == [("A", "2024-01-01", "2025-01-01", "x"), ("A", "2025-01-01", "None", "x2"),
                   ("B", "2024-01-01", "2025-01-01", "y"), ("C", "2025-01-01", "None", "z")]
