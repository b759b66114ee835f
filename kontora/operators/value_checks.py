"""Data tests declared per column and compiled to one scan of each table.

All tests read from one aggregate: how often each value occurs in each tested
column. Copies of a value are counted where they are read, so a hot value is no burden, and
a table is scanned once however many tests it has, also as the target of
relationships. Values compare as text, byte for byte, so related
columns must have the same type.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontora.sources.export import materialize

RESULT_COLUMNS = ["table_name", "check_name", "column_name", "status", "failures"]


@dataclass(frozen=True)
class Check:
    """One test. ``failures`` counts rows: NULLs for 'not_null', rows with a repeated value for 'unique', rows whose value the
    target column lacks for 'relationships'. For 'row_count' it is 1 if the table is empty."""

    table: str
    name: str
    column: str | None = None
    target: tuple[str, str] | None = None


def row_count(table: str) -> Check:
    return Check(table, "row_count")


def not_null(table: str, column: str) -> Check:
    return Check(table, "not_null", column)


def unique(table: str, column: str) -> Check:
    return Check(table, "unique", column)


def relationship(table: str, column: str, target_table: str, target_column: str) -> Check:
    return Check(table, "relationships", column, (target_table, target_column))


def count_values(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Rows (table_name, column_name, value, n) of every column that the checks need; column '' stands for whole rows."""
    needed: dict[str, set[str]] = {}
    for check in checks:
        needed.setdefault(check.table, set()).add(check.column or "")
        if check.target:
            needed.setdefault(check.target[0], set()).add(check.target[1])
    parts = []
    for table, columns in needed.items():
        # Any other column counts the rows as well.
        columns = sorted(columns - {""}) or [""]
        cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), (F.col(c).cast("string") if c else F.lit(None).cast("string")).alias("value")) for c in columns)))
        parts.append(tables[table].select(cells.alias("cell")).select(F.lit(table).alias("table_name"), "cell.*"))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def run_checks(tables: dict[str, DataFrame], checks: list[Check], store: str) -> DataFrame:
    """One row per check in ``RESULT_COLUMNS``; the value counts are kept at the new path ``store``."""
    spark = next(iter(tables.values())).sparkSession
    counts = materialize(count_values(tables, checks), store)
    known = F.col("value").isNotNull()
    columns = counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(~known, F.col("n"))).alias("nulls"), F.sum(F.when(known & (F.col("n") > 1), F.col("n"))).alias("repeated"))
    rows = columns.groupBy(F.col("table_name").alias("_t")).agg(F.max("rows").alias("_rows"))

    # Both sides of all relationships meet in one join. The declared checks are a handful of rows.
    declared = spark.createDataFrame([(i, c.table, c.name, c.column, *(c.target or (None, None))) for i, c in enumerate(checks)],
                                     "id int, table_name string, check_name string, column_name string, target_table string, target_column string")
    related = F.broadcast(declared.where("target_table is not null"))
    sources = counts.where(known).join(related.select("id", "table_name", "column_name"), ["table_name", "column_name"]).select("id", "value", "n")
    targets = counts.where(known).join(related.select("id", F.col("target_table").alias("table_name"), F.col("target_column").alias("column_name")),
                                       ["table_name", "column_name"]).select("id", "value")
    lost = sources.join(targets, ["id", "value"], "left_anti").groupBy("id").agg(F.sum("n").alias("lost"))

    found = declared.join(columns, ["table_name", "column_name"], "left").join(rows, F.col("table_name") == F.col("_t"), "left").join(lost, "id", "left")
    failures = (F.when(F.col("check_name") == "row_count", F.when(F.coalesce("_rows", F.lit(0)) == 0, 1).otherwise(0))
                .when(F.col("check_name") == "not_null", F.col("nulls")).when(F.col("check_name") == "unique", F.col("repeated")).otherwise(F.col("lost")))
    counted = found.withColumn("failures", F.coalesce(failures, F.lit(0)).cast("long"))
    return counted.withColumn("status", F.when(F.col("failures") > 0, "fail").otherwise("pass")).select(*RESULT_COLUMNS)
