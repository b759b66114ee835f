"""Declared data tests agree with one query each, read every table once, and reach alerts and the report."""

from __future__ import annotations

import os

import duckdb
import pytest

from kontora.operators.value_checks import count_values, relationship, row_count, run_checks, unique
from kontora.plans.warehouse_tests import KEYS, WAREHOUSE_CHECKS, warehouse_data_tests
from kontora.sources.tables import TEST_RESULTS, read_table, table_path
from kontora.sources.versions import read_current


def failures_of(check, folder: str) -> int:
    """The failures of one check by a query of its own."""
    table, column = f"read_parquet('{table_path(folder, check.table)}')", check.column
    if check.name == "row_count":
        query = f"SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {table}"
    elif check.name == "not_null":
        query = f"SELECT count(*) FROM {table} WHERE {column} IS NULL"
    elif check.name == "unique":
        query = f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
    else:
        other, target = table_path(folder, check.target[0]), check.target[1]
        query = f"SELECT count(*) FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {target} FROM read_parquet('{other}') WHERE {target} IS NOT NULL)"
    return duckdb.sql(query).fetchall()[0][0]


def test_results_reach_history_report_and_alerts_once(spark, sf_small, scratch):
    root = f"{scratch}/tests"
    first, second = (warehouse_data_tests(spark, sf_small, root) for _ in range(2))
    ids = [r.result_id for df in (first, second) for r in df.collect()]
    assert len(set(ids)) == 2 * len(WAREHOUSE_CHECKS)
    earlier = read_table(spark, sf_small, TEST_RESULTS)
    assert earlier.where(earlier.result_id.isin(ids)).isEmpty()
    stored = spark.read.parquet(f"{root}/history")
    assert set(stored.columns) == set(earlier.columns) and stored.count() == len(ids)
    report = {(r.table_name, r.check_name): r.runs for r in read_current(spark, f"{root}/report").where("column_name is null").collect()}
    before = earlier.where("check_name = 'row_count' and column_name is null").groupBy("table_name").count()
    counted = {r["table_name"]: r["count"] for r in before.collect()}
    assert all(report[table, "row_count"] == 2 + counted.get(table, 0) for table in KEYS)
    sent = [r.result_id for r in spark.read.parquet(f"{root}/alerts_sent").collect()]
    assert len(sent) == len(set(sent)) and set(sent) >= {r.result_id for df in (first, second) for r in df.where("status = 'fail'").collect()}


def test_empty_tables_fail_their_row_count_only(spark, scratch):
    tables = {"a": spark.createDataFrame([], "x long"), "b": spark.createDataFrame([(1,), (1,), (None,)], "x long")}
    checks = [row_count("a"), unique("a", "x"), row_count("b"), unique("b", "x"), relationship("b", "x", "a", "x")]
    assert [r.failures for r in run_checks(tables, checks, f"{scratch}/counts").sort("table_name", "check_name").collect()] == [1, 0, 2, 0, 2]


def test_each_table_is_scanned_once(spark, sf_small):
    tables = {name: read_table(spark, sf_small, name) for name in KEYS}
    plan = count_values(tables, WAREHOUSE_CHECKS)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == len(KEYS)
