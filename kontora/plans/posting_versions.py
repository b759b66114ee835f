"""The posting table as it stood after each monthly refresh, kept small by upkeep."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.operators.aggregates import money_sum
from kontora.operators.dedupe import distinct_rows
from kontora.session import scratch_path
from kontora.sources.kept_versions import KeptVersions
from kontora.sources.tables import POSTINGS, read_table

MONTH = "_loaded_month"
SUMMARY_SCHEMA = "version int, month string, postings bigint, total_nok decimal(28,2)"


def stored_by_month(postings: DataFrame, path: str) -> DataFrame:
    """The postings with the calendar month in which they were loaded, stored in a folder per month.

    A refresh then reads its own month instead of the whole table.
    """
    dated = postings.where("loaded_at is not null").withColumn(MONTH, F.date_format("loaded_at", "yyyy-MM"))
    dated.write.partitionBy(MONTH).parquet(path)
    return postings.sparkSession.read.schema(dated.schema).parquet(path)


def refresh_months(by_month: DataFrame) -> list[str]:
    """The calendar months in which postings were loaded, in order."""
    return sorted(r[0] for r in by_month.select(MONTH).distinct().collect())


def loaded_in(by_month: DataFrame, month: str) -> DataFrame:
    """The distinct postings loaded in a month; only these are read.

    Copies of a posting share its load time, so no other month has them.
    """
    return distinct_rows(by_month.where(F.col(MONTH) == month).drop(MONTH))


def summarize_versions(table: KeptVersions) -> DataFrame:
    """One row per version that can be read: its number, month, postings and total, from its stored rows."""
    found = []
    for version in table.versions():
        totals = table.read(version).agg(F.count(F.lit(1)), money_sum("netto_nok")).first()
        found.append((version.number, version.notes["label"], *totals))
    return table.spark.createDataFrame(found, SUMMARY_SCHEMA)


def stored_versions_upkeep(spark: SparkSession, tables_dir: str, root: str | None = None, held_version: int = 12) -> DataFrame:
    """Refresh the posting table month by month with upkeep after each refresh, while a reader holds one version to the end.

    Returns the versions that are left.
    """
    postings = stored_by_month(read_table(spark, tables_dir, POSTINGS), scratch_path(spark, "postings_by_month"))
    table = KeptVersions(spark, root or scratch_path(spark, "posting_versions"))
    with ExitStack() as readers:
        for month in refresh_months(postings):
            number = table.append(loaded_in(postings, month), month)
            if number == held_version:
                readers.enter_context(table.held(number))
            table.upkeep()
        return summarize_versions(table)
