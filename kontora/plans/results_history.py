"""The history of data-test results: the warehouse's own table and what later runs appended."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.sources.versions import read_if_present

HISTORY_SCHEMA = ("result_id bigint, run_at timestamp_ntz, table_name string, check_name string, column_name string, status string, failures bigint, "
                  "alert_sent_at timestamp_ntz")


class ResultsHistory:
    """Results below ``path``, after the ``earlier`` ones, all in the columns of the warehouse's table of test results."""

    def __init__(self, spark: SparkSession, path: str, earlier: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.earlier = earlier

    def read(self) -> DataFrame:
        found = read_if_present(lambda: self.spark.read.schema(HISTORY_SCHEMA).parquet(self.path))
        parts = [df for df in (self.earlier, found) if df is not None]
        if not parts:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def append(self, results: DataFrame, run_at: dt.datetime) -> DataFrame:
        """Append one run's results (table_name, check_name, column_name, status, failures) and return them as appended.

        Their ids are new. They begin above all earlier ones and at the time in nanoseconds, so runs at the same time don't meet.
        """
        newest = self.read().agg(F.max("result_id")).first()[0] or 0
        first = max(newest + 1, time.time_ns())
        # One row per declared check: a handful.
        found = [(first + i, run_at, r["table_name"], r["check_name"], r["column_name"], r["status"], r["failures"], None) for i, r in enumerate(results.collect())]
        rows = self.spark.createDataFrame(found, HISTORY_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.path)
        return rows
