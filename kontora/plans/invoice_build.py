"""The daily invoice build: four loads in turn, a freshness gate, the purchasing tables, then alerts and report.

Every step needs all steps before it. The two purchasing tables become current together, so a
build that stops before leaves those of the last good build in place.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.plans.invoice_checks import build_invoice_coding_check
from kontora.plans.invoices import build_purchase_order_balance, land_invoice_lines, landed_invoice_lines
from kontora.plans.quality import build_test_report, send_test_alerts
from kontora.plans.workflows import STEP_SCHEMA, StepFailed, Steps
from kontora.session import scratch_path
from kontora.sources.snapshots import TableSet
from kontora.sources.tables import COST_CENTRES, INVOICE_LINES, NATURAL_ACCOUNTS, TEST_RESULTS, read_table
from kontora.sources.versions import new_version_id, read_version, write_version

SOURCES = ("invoice", "invoice_ko", "invoice_poheader", "invoice_polines")
AS_OF = dt.datetime(2026, 1, 1)
MAX_AGE = dt.timedelta(days=90)


class InvoiceBuild:
    """One run of the build over the tables in ``tables_dir``, which keeps its results below ``root``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, as_of: dt.datetime = AS_OF):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root
        self.as_of = as_of
        self.tables = TableSet(spark, f"{root}/tables")
        self.base = self.tables.current()
        self.built: dict[str, str] = {}

    def load(self, source: str) -> int:
        """Land the delivered lines of one source; counts those that can be read."""
        lines = read_table(self.spark, self.tables_dir, INVOICE_LINES).where(F.col("kilde") == source)
        land_invoice_lines(lines, f"{self.root}/loads/{source}")
        return self.landed(source)[0].count()

    def landed(self, source: str) -> tuple[DataFrame, DataFrame]:
        """Records and quarantine of one source."""
        return landed_invoice_lines(self.spark, f"{self.root}/loads/{source}")

    def check_freshness(self) -> int:
        """Fail if a source has no line loaded within the greatest age; returns 0."""
        times = [part.select(F.lit(source).alias("source"), "loaded_at") for source in SOURCES for part in self.landed(source)]
        latest = reduce(DataFrame.unionByName, times).groupBy("source").agg(F.max("loaded_at").alias("at"))
        fresh = latest.where(F.col("at") >= F.lit(self.as_of - MAX_AGE).cast("timestamp_ntz")).count()
        if fresh < len(SOURCES):
            raise StepFailed("sources are stale", len(SOURCES) - fresh)
        return 0

    def records(self) -> DataFrame:
        return reduce(DataFrame.unionByName, (self.landed(source)[0] for source in SOURCES))

    def build(self, name: str, table: DataFrame) -> int:
        """Store ``table`` as a version that isn't current yet."""
        self.built[name] = self.tables.write(name, table)
        return self.tables.read(name, self.built[name]).count()

    def build_orders(self) -> int:
        return self.build("purchase_orders", build_purchase_order_balance(self.records()))

    def build_coding(self) -> int:
        """Build the coding check and make both purchasing tables current."""
        dimensions = (read_table(self.spark, self.tables_dir, name) for name in (COST_CENTRES, NATURAL_ACCOUNTS))
        rows = self.build("invoice_coding", build_invoice_coding_check(self.records(), *dimensions))
        self.tables.publish(self.base, self.built)
        return rows

    def test_results(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, TEST_RESULTS).where(F.col("table_name").isin(*SOURCES))

    def alert(self) -> int:
        """Alert the failing tests of the sources that no earlier run has alerted."""
        return send_test_alerts(self.spark, self.test_results(), f"{self.root}/alerts_sent", f"{self.root}/alerts/{new_version_id()}").count()

    def report(self) -> int:
        version = write_version(build_test_report(self.test_results()), f"{self.root}/report")
        return read_version(self.spark, f"{self.root}/report", version).count()

    def run(self) -> DataFrame:
        """All steps in order; their outcomes are stored below ``root`` and returned."""
        work = {source: lambda source=source: self.load(source) for source in SOURCES} | {
            "freshness": self.check_freshness, "purchase_orders": self.build_orders, "invoice_coding": self.build_coding, "alerts": self.alert, "report": self.report,
        }
        steps = Steps()
        for name, step in work.items():
            steps.run(name, list(steps.outcomes), step)
        version = write_version(self.spark.createDataFrame(steps.rows(), STEP_SCHEMA), f"{self.root}/runs")
        return read_version(self.spark, f"{self.root}/runs", version)


def daily_invoice_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily invoice build below ``root``; returns one row per step with its rows and status."""
    return InvoiceBuild(spark, tables_dir, root or scratch_path(spark, "daily_invoices")).run()
