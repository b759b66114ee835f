"""Reading warehouse tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<name>.parquet`` under a root
folder (a local path or any Hadoop-compatible URI). Reads are lazy, so the
filters and column lists of the calling job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTINGS = "fak_kontanthovedbok"
STATE_ACCOUNTS = "dim_statsregnskapskonti"
NATURAL_ACCOUNTS = "dim_artskonti"
COST_CENTRES = "dim_kostnadssteder"
PRODUCTS = "dim_produkter"
TASKS = "dim_oppgaver"
SHARED = "dim_felles"
ACCOUNT_STRINGS = "mulige_kontostrenger"
JOB_RESPONSES = "job_responses"
PLAN_LINES = "plan_linjer"
TEST_RESULTS = "test_resultater"
OBJECTS = "db_objekter"
INVOICE_LINES = "faktura_leveranser"
ACCOUNT_STRING_YEARS = "kontostreng_ar"
PLAN_SEGMENTS = "plan_segmenter"

TABLES = (POSTINGS, STATE_ACCOUNTS, NATURAL_ACCOUNTS, COST_CENTRES, PRODUCTS, TASKS, SHARED, ACCOUNT_STRINGS,
          JOB_RESPONSES, PLAN_LINES, TEST_RESULTS, OBJECTS, INVOICE_LINES, ACCOUNT_STRING_YEARS, PLAN_SEGMENTS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))
