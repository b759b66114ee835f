"""Warehouse housekeeping reports over the object inventory (reports only;
nothing is ever dropped)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.functions.amounts import trim_space
from kontora.plans.quality import ntz_literal
from kontora.sources.tables import OBJECTS, read_table

UNUSED_SINCE = dt.datetime(2025, 1, 1)
REMOVAL_AS_OF = dt.date(2026, 1, 1)


def build_unused_objects(objects: DataFrame, since: dt.datetime = UNUSED_SINCE) -> DataFrame:
    """Objects no model declares and nobody has read since ``since``."""
    unread = F.col("last_read_at").isNull() | (F.col("last_read_at") < ntz_literal(since))
    return objects.where(F.col("declared_model").isNull() & unread).select(
        "object_id", "object_name", "object_type", "last_read_at", "bytes")


def unused_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_unused_objects(read_table(spark, tables_dir, OBJECTS))


def build_removal_candidates(objects: DataFrame, as_of: dt.date = REMOVAL_AS_OF) -> DataFrame:
    """Dry run: objects whose scheduled removal date has passed."""
    day = F.lit(as_of)
    return objects.where(F.col("remove_after").isNotNull() & (F.col("remove_after") <= day)).select(
        "object_id", "object_name", "remove_after", F.datediff(day, F.col("remove_after")).cast("int").alias("days_overdue"))


def removal_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_removal_candidates(read_table(spark, tables_dir, OBJECTS))


def build_storage_waste(objects: DataFrame) -> DataFrame:
    """Storage held by undeclared objects per database, schema and type."""
    parts = F.split(F.col("object_name"), r"\.")
    undeclared = objects.where(F.col("declared_model").isNull()).select(
        F.get(parts, 0).alias("database_name"), F.get(parts, 1).alias("schema_name"),
        F.upper(trim_space(F.col("object_type"))).alias("object_type"), "bytes", "row_count")
    return undeclared.groupBy("database_name", "schema_name", "object_type").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("bytes").cast("long").alias("total_bytes"),
        F.sum("row_count").cast("long").alias("total_rows"))


def storage_waste_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_storage_waste(read_table(spark, tables_dir, OBJECTS))
