"""Streams over posting deliveries: staging without repeats, and budget consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kontora.operators.aggregates import latest_per_key, money_sum
from kontora.plans.planning import build_current_plan
from kontora.sources.versions import materialize_table, read_current
from kontora.streaming.common import BATCH_COLUMN, read_deliveries, run, use_disk_backed_state, with_trigger
from kontora.streaming.merged import MergedBatches


def start_postings_ingest(spark: SparkSession, deliveries: str, postings_schema: StructType, staged: str,
                          checkpoint: str, trigger: str = "available_now", max_files_per_trigger: int | None = None,
                          wait: bool = True) -> StreamingQuery:
    """Append each posting once to the staged table, across batches and restarts.

    Re-delivered copies are dropped by streaming deduplication on
    ``posting_id`` (state kept in the checkpoint, on disk); the file sink
    commits each batch exactly once through its metadata log, so a replayed
    batch is never written twice.
    """
    use_disk_backed_state(spark)
    stream = read_deliveries(spark, deliveries, postings_schema, max_files_per_trigger).dropDuplicates(["posting_id"])
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return run(with_trigger(writer, trigger).start(staged), wait)


def read_staged(spark: SparkSession, staged: str) -> DataFrame:
    """The staged table as committed by the file sink."""
    return spark.read.parquet(staged)


BUDGET_VERSION = "budsjett_2025"


def build_budget(plan_lines: DataFrame, version: str = BUDGET_VERSION) -> DataFrame:
    """Current budget per cost centre of one version."""
    return build_current_plan(plan_lines).where(F.col("versjon") == version).groupBy("kostnadssted").agg(
        money_sum("belop_nok").alias("budget_nok"))


def start_budget_consumption(spark: SparkSession, deliveries: str, postings_schema: StructType, plan_lines: DataFrame,
                             target: str, checkpoint: str, version: str = BUDGET_VERSION,
                             trigger: str = "available_now", max_files_per_trigger: int | None = None,
                             wait: bool = True) -> StreamingQuery:
    """Keep actual spend against one budget version current per cost centre.

    The stream deduplicates postings and keeps a running sum per cost
    centre in state (update mode emits only changed centres); each batch
    records the changed totals, merged in tiers, and writes a new version
    of the consumption table.
    """
    use_disk_backed_state(spark)
    year = version.rsplit("_", 1)[-1]
    budget = build_budget(plan_lines, version)
    changes = MergedBatches(spark, f"{target}/actuals", latest_actuals)
    stream = (read_deliveries(spark, deliveries, postings_schema, max_files_per_trigger)
              .where((F.col("er_bilagsposteringer") == 1) & F.col("periodenavn").startswith(f"{year}-"))
              .select("posting_id", "kostnadssted", "netto_nok")
              .dropDuplicates(["posting_id"])
              .groupBy("kostnadssted").agg(money_sum("netto_nok").alias("actual_nok")))

    def each(batch: DataFrame, batch_id: int) -> None:
        changes.add(batch.withColumn(BATCH_COLUMN, F.lit(batch_id)), batch_id)
        materialize_table(build_consumption(budget, changes.read(batch_id)), f"{target}/consumption")

    writer = stream.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return run(with_trigger(writer, trigger).start(), wait)


def latest_actuals(recorded: DataFrame) -> DataFrame:
    """Of the recorded running totals of each cost centre the one of the latest batch."""
    return latest_per_key(recorded, ["kostnadssted"], [BATCH_COLUMN])


def build_consumption(budget: DataFrame, actuals: DataFrame) -> DataFrame:
    """Budget, actual spend (0 when none) and the share used, per budgeted cost centre."""
    a = actuals.select(F.col("kostnadssted").alias("_cc"), "actual_nok")
    joined = budget.join(a, budget["kostnadssted"].eqNullSafe(a["_cc"]), "left")
    actual = F.coalesce(F.col("actual_nok"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    share = F.when(F.col("budget_nok") != 0, actual.cast("double") / F.col("budget_nok").cast("double"))
    return joined.select("kostnadssted", F.col("budget_nok").cast("decimal(28,2)").alias("budget_nok"),
                         actual.alias("actual_nok"), share.alias("used_share"))


def current_consumption(spark: SparkSession, target: str) -> DataFrame | None:
    return read_current(spark, f"{target}/consumption")
