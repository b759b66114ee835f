"""Tables written as immutable versions with an append-only pointer.

A version is a Parquet folder ``<root>/versions/<id>``. Publishing appends
a small pointer record (time and version id) under ``<root>/_current``; the
current version is the one with the latest pointer. Readers never see a
half-written version, a failed check leaves the previous version current,
and nothing is ever overwritten or removed. Everything goes through Spark's
file sources, so the root may be any shared, Hadoop-compatible location.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    version = new_version_id()
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/versions/{version}")
    return version


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    spark.createDataFrame([(f"{time.time_ns():020d}\t{version}",)], "value string").coalesce(1).write.mode(
        "append").text(f"{root}/_current")


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where its path does not exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, root: str) -> str | None:
    pointers = read_if_present(lambda: spark.read.text(f"{root}/_current"))
    if pointers is None:
        return None
    latest = pointers.agg(F.max("value")).first()[0]
    return latest.split("\t", 1)[1] if latest else None


def read_version(spark: SparkSession, root: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{root}/versions/{version}")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    version = current_version(spark, root)
    return None if version is None else read_version(spark, root, version)


def materialize_table(df: DataFrame, root: str, checks: Callable[[DataFrame], bool] | None = None,
                      partition_by: list[str] | None = None) -> tuple[str, bool]:
    """Write ``df`` as a new version and publish it if ``checks`` pass on the stored copy.

    Returns the new version id and whether it became current.
    """
    spark = df.sparkSession
    version = write_version(df, root, partition_by)
    stored = read_version(spark, root, version)
    ok = True if checks is None else bool(checks(stored))
    if ok:
        publish_version(spark, root, version)
    return version, ok
