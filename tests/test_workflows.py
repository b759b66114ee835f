"""The daily build publishes tables and exports only after its tests; what fails leaves the last good build in place."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from kontora.plans import workflows
from kontora.plans.maintenance import stage_postings
from kontora.plans.planning import plan_lines_upsert
from kontora.plans.workflows import daily_accounts_build
from kontora.sources.snapshots import SnapshotMoved, TableSet
from kontora.sources.tables import PLAN_LINES, POSTINGS, read_table, table_path


def outcomes(df) -> dict[str, tuple]:
    return {r["step"]: (r["rows"], r["status"]) for r in df.collect()}


@pytest.fixture()
def odd_tables(spark, sf_small, scratch):
    """A copy of the tables whose postings have a row without an id, made up so that a data test fails."""
    folder = f"{scratch}/tables"
    shutil.copytree(sf_small, folder, ignore=shutil.ignore_patterns(f"{POSTINGS}.parquet"))
    postings = read_table(spark, sf_small, POSTINGS)
    bad = postings.limit(1).withColumn("er_bilagsposteringer", F.lit(7)).withColumn("posting_id", F.lit(-5).cast("long"))
    postings.unionByName(bad).write.parquet(table_path(folder, POSTINGS))
    return folder


def test_one_failing_export_does_not_stop_the_others(spark, sf_small, scratch, monkeypatch):
    whole = workflows.run_dimension_export

    def failing(session, tables_dir, name, target):
        if name == "dim_tasks_export":
            raise OSError("made up for the test")
        return whole(session, tables_dir, name, target)

    monkeypatch.setattr(workflows, "run_dimension_export", failing)
    got = outcomes(daily_accounts_build(spark, sf_small, f"{scratch}/daily"))
    assert [name for name, (_, status) in got.items() if status != "done"] == ["dim_tasks_export"]


def test_a_missing_source_skips_everything_after_it(spark, sf_small, scratch):
    folder = f"{scratch}/tables"
    shutil.copytree(sf_small, folder, ignore=shutil.ignore_patterns(f"{PLAN_LINES}.parquet"))
    got = outcomes(daily_accounts_build(spark, folder, f"{scratch}/daily"))
    assert got.pop("load_budget") == got.pop("load_forecast") == (None, "failed")
    assert set(got.values()) == {(None, "skipped")}


def test_a_snapshot_is_refused_if_another_run_moved_it(spark, scratch):
    tables = TableSet(spark, os.path.join(scratch, "set"))
    base = tables.current()
    one, two = (tables.write("t", spark.range(n)) for n in (1, 2))
    assert tables.publish(base, {"t": one, "u": one}).number == 1
    with pytest.raises(SnapshotMoved):
        tables.publish(base, {"t": two})
    assert tables.current().versions == {"t": one, "u": one}
    latest = tables.publish(tables.current(), {"t": two})
    assert latest.versions == {"t": two, "u": one} and tables.read_from(latest, "t").count() == 2
    assert tables.read_from(latest, "v") is None and len(os.listdir(f"{scratch}/set/snapshots")) <= 4
