"""Data tests of every raw table, kept in the history that alerts and the report read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kontora.operators.value_checks import Check, not_null, relationship, row_count, run_checks, unique
from kontora.plans.quality import build_test_report, send_test_alerts
from kontora.plans.results_history import ResultsHistory
from kontora.session import scratch_path
from kontora.sources.tables import (
    ACCOUNT_STRING_YEARS, ACCOUNT_STRINGS, COST_CENTRES, INVOICE_LINES, JOB_RESPONSES, NATURAL_ACCOUNTS, OBJECTS, PLAN_LINES, PLAN_SEGMENTS, POSTINGS,
    PRODUCTS, SHARED, STATE_ACCOUNTS, TASKS, TEST_RESULTS, read_table,
)
from kontora.sources.versions import materialize_table

RUN_AT = dt.datetime(2026, 1, 1, 3)

#: The id column of each raw table.
KEYS = {
    POSTINGS: "posting_id",
    PLAN_LINES: "linje_id",
    PLAN_SEGMENTS: "linje_id",
    ACCOUNT_STRINGS: "kontostreng_id",
    ACCOUNT_STRING_YEARS: "gyldighet_id",
    JOB_RESPONSES: "response_id",
    INVOICE_LINES: "leveranse_id",
    OBJECTS: "object_id",
    STATE_ACCOUNTS: "pk_dim_statsregnskapskonti",
    NATURAL_ACCOUNTS: "pk_dim_artskonti",
    COST_CENTRES: "pk_dim_kostnadssteder",
    PRODUCTS: "pk_dim_produkter",
    TASKS: "pk_dim_oppgaver",
    SHARED: "pk_dim_felles",
    TEST_RESULTS: "result_id",
}

WAREHOUSE_CHECKS: list[Check] = [
    *(check for table, key in KEYS.items() for check in (row_count(table), not_null(table, key), unique(table, key))),
    relationship(POSTINGS, "fk_dim_statsregnskapskonti", STATE_ACCOUNTS, "pk_dim_statsregnskapskonti"),
    relationship(POSTINGS, "artskonto", NATURAL_ACCOUNTS, "kode"),
    relationship(POSTINGS, "kostnadssted", COST_CENTRES, "kostnadssted"),
    relationship(POSTINGS, "produkt", PRODUCTS, "kode"),
    relationship(POSTINGS, "oppgave", TASKS, "kode"),
    relationship(POSTINGS, "felles", SHARED, "felles"),
    relationship(PLAN_SEGMENTS, "linje_id", PLAN_LINES, "linje_id"),
    relationship(ACCOUNT_STRING_YEARS, "kontostreng_id", ACCOUNT_STRINGS, "kontostreng_id"),
]


def warehouse_data_tests(spark: SparkSession, tables_dir: str, root: str | None = None, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Test every raw table and return the results.

    They are appended to the test history below ``root``. Then every failing result of the history that nobody has
    been told of is alerted once, and the report is renewed as the table ``report``.
    """
    root = root or scratch_path(spark, "warehouse_data_tests")
    tables = {name: read_table(spark, tables_dir, name) for name in KEYS}
    history = ResultsHistory(spark, f"{root}/history", tables[TEST_RESULTS])
    # The results given with the tables count as they were; those of earlier runs lie below ``root``.
    found = history.append(run_checks(tables, WAREHOUSE_CHECKS, scratch_path(spark, "value_counts")), run_at)
    send_test_alerts(spark, history.read(), f"{root}/alerts_sent", scratch_path(spark, "alerts"))
    materialize_table(build_test_report(history.read()), f"{root}/report")
    return found.drop("alert_sent_at")
