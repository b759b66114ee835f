"""The daily accounts build as one Spark application.

Plans are loaded, postings and the current plan are built as new versions, and
the postings are tested. Only then do both become current, in one step, and only from
them are the exports published. Whatever fails before leaves the tables and
exports of the last good build in place.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.operators.dedupe import distinct_rows
from kontora.plans.dimensions import EXPORTS, run_dimension_export
from kontora.plans.ledger import build_ledger_export
from kontora.plans.maintenance import key_is_unique_and_present
from kontora.plans.planning import NATURAL_KEY, UPSERT_COLUMNS, ingest_plan_lines, latest_lines
from kontora.plans.planning_files import PLANNING_FILES
from kontora.plans.quality import as_results, build_posting_data_tests, build_test_report
from kontora.plans.results_history import ResultsHistory
from kontora.session import scratch_path
from kontora.sources.export import export_to_planning, materialize
from kontora.sources.snapshots import TableSet
from kontora.sources.tables import PLAN_LINES, POSTINGS, STATE_ACCOUNTS, TEST_RESULTS, read_table
from kontora.sources.versions import materialize_table

log = logging.getLogger(__name__)

STEP_SCHEMA = "step string, rows bigint, status string"
#: Failures in these columns are reported, but don't stop a build.
WARN_ONLY = ("fk_dim_statsregnskapskonti", "netto_nok")
LEDGER_EXPORT = "ledger_period_export"


class TestsFailed(RuntimeError):
    """Data tests that must pass have failed."""

    __test__ = False


class StepFailed(RuntimeError):
    """A step that fails with a count worth reporting."""

    def __init__(self, message: str, rows: int):
        super().__init__(message)
        self.rows = rows


class Steps:
    """The outcome of each step: its rows and 'done', 'failed' or 'skipped'."""

    def __init__(self) -> None:
        self.outcomes: dict[str, tuple[int | None, str]] = {}

    def run(self, name: str, after: list[str], work: Callable[[], int]) -> None:
        """Do ``work``, which returns its rows, if all steps of ``after`` are done. A failure is logged and kept as the outcome."""
        if any(self.outcomes[step][1] != "done" for step in after):
            self.outcomes[name] = (None, "skipped")
            return
        try:
            self.outcomes[name] = (work(), "done")
        except Exception as error:  # later steps depend on the outcome, not on the error
            log.exception("step %s failed", name)
            self.outcomes[name] = (error.rows if isinstance(error, StepFailed) else None, "failed")

    def rows(self) -> list[tuple]:
        return [(name, *outcome) for name, outcome in self.outcomes.items()]


class AccountsBuild:
    """One run of the daily build over the tables in ``tables_dir``, which keeps its results below ``root``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root
        self.tables = TableSet(spark, f"{root}/tables")
        self.base = self.tables.current()
        self.history = ResultsHistory(spark, f"{root}/test_history", read_table(spark, tables_dir, TEST_RESULTS))
        self.loaded: list[DataFrame] = []
        self.built: dict[str, str] = {}

    def load_plan(self, kind: str, chosen: F.Column, counted: str) -> int:
        """Land the chosen plan lines with typed amounts; counts those whose version starts with ``counted``."""
        good, _ = ingest_plan_lines(read_table(self.spark, self.tables_dir, PLAN_LINES).where(chosen), f"{self.root}/plan_loads/{kind}")
        self.loaded.append(good)
        return good.where(F.col("versjon").startswith(counted)).count()

    def build_postings(self) -> int:
        """Store each posting once, as a version that isn't current yet."""
        version = self.tables.write("postings", distinct_rows(read_table(self.spark, self.tables_dir, POSTINGS)))
        staged = self.tables.read("postings", version)
        if not key_is_unique_and_present(staged, "posting_id"):
            raise TestsFailed("posting_id is missing or repeated")
        self.built["postings"] = version
        return staged.count()

    def build_plan(self) -> int:
        """Merge the loaded lines into the current plan, as a version that isn't current yet."""
        earlier = self.tables.read_from(self.base, "plan")
        parts = [df.select(*UPSERT_COLUMNS) for df in (*self.loaded, earlier) if df is not None]
        merged = parts[0]
        for part in parts[1:]:
            merged = merged.unionByName(part)
        self.built["plan"] = self.tables.write("plan", latest_lines(merged, NATURAL_KEY))
        return self.tables.read("plan", self.built["plan"]).count()

    def test_and_publish(self) -> int:
        """Test the new postings and make both new tables current together; returns the checks that only warn."""
        checks = build_posting_data_tests(self.staged_postings(), read_table(self.spark, self.tables_dir, STATE_ACCOUNTS))
        column = F.element_at(F.split("check", ":"), -1)
        status = F.when((F.col("status") == "fail") & column.isin(*WARN_ONLY), "warn").otherwise(F.col("status"))
        results = self.history.append(as_results(checks.withColumn("status", status), POSTINGS), dt.datetime.now(dt.UTC).replace(tzinfo=None))
        found = results.where("failures > 0").groupBy("status").count().collect()
        if any(r["status"] == "fail" for r in found):
            raise TestsFailed("the new postings fail their data tests")
        self.tables.publish(self.base, self.built)
        return sum(r["count"] for r in found)

    def staged_postings(self) -> DataFrame:
        return self.tables.read("postings", self.built["postings"])

    def export(self, name: str) -> int:
        """Publish one export; postings come from the staged table."""
        target = f"{self.root}/exports/{name}"
        if name != LEDGER_EXPORT:
            return run_dimension_export(self.spark, self.tables_dir, name, target).count()
        rows = build_ledger_export(self.staged_postings(), read_table(self.spark, self.tables_dir, STATE_ACCOUNTS))
        return export_to_planning(self.spark, rows, target, imports=PLANNING_FILES[name].imports).rows.count()

    def run(self, max_parallel: int = 4) -> list[tuple]:
        """All steps in order; the exports run as concurrent jobs and don't depend on each other."""
        steps, budget = Steps(), F.col("versjon").startswith("budsjett_")
        steps.run("load_budget", [], lambda: self.load_plan("budget", budget, "budsjett_"))
        steps.run("load_forecast", [], lambda: self.load_plan("forecast", ~budget, "prognose_"))
        steps.run("build_postings", ["load_budget", "load_forecast"], self.build_postings)
        steps.run("build_plan", ["load_budget", "load_forecast"], self.build_plan)
        steps.run("data_tests", ["build_postings", "build_plan"], self.test_and_publish)
        with ThreadPoolExecutor(max_parallel) as pool:
            for name in (LEDGER_EXPORT, *EXPORTS):
                pool.submit(steps.run, name, ["data_tests"], lambda name=name: self.export(name))
        materialize_table(build_test_report(self.history.read()), f"{self.root}/test_report")
        return steps.rows()


def daily_accounts_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily build below ``root``; returns one row per step with its rows and status."""
    build = AccountsBuild(spark, tables_dir, root or scratch_path(spark, "daily_accounts"))
    done = spark.createDataFrame(build.run(), STEP_SCHEMA)
    return materialize(done, scratch_path(spark, "daily_accounts_steps"))
