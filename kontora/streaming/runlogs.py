"""Streams over job-status responses and test results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from kontora.functions.text import is_failing_status
from kontora.operators.aggregates import latest_per_key
from kontora.plans.quality import ALERT_COLUMNS
from kontora.plans.runlogs import with_outcome, with_parsed_status
from kontora.streaming.common import (
    BATCH_COLUMN, read_batches, read_deliveries, run, use_disk_backed_state, with_trigger, write_batch,
)

OUTCOME_COLUMNS = ["job_id", "job_name", "job_kind", "outcome", "reason"]


def start_job_outcome_stream(spark: SparkSession, deliveries: str, responses_schema: StructType, target: str,
                             checkpoint: str, trigger: str = "available_now", max_files_per_trigger: int | None = None,
                             wait: bool = True) -> StreamingQuery:
    """Keep every job's current outcome as responses arrive, late or repeated.

    Streaming state holds, per job, the latest response by (polled_at,
    response_id); an older response never wins the max. Update mode emits
    only jobs whose latest response changed; each batch classifies those
    and records them under its batch id.
    """
    use_disk_backed_state(spark)
    changes = f"{target}/changes"
    latest = read_deliveries(spark, deliveries, responses_schema, max_files_per_trigger).groupBy("job_id").agg(
        F.max_by(F.struct("response_id", "job_name", "job_kind", "polled_at", "body"),
                 F.struct("polled_at", "response_id")).alias("r"))

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("job_id", "r.response_id", "r.job_name", "r.job_kind", "r.polled_at", "r.body")
        classified = with_outcome(with_parsed_status(rows)).select(*OUTCOME_COLUMNS, "polled_at", "response_id")
        write_batch(classified, changes, batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return run(with_trigger(writer, trigger).start(), wait)


OUTCOME_CHANGE_SCHEMA = StructType([
    *[StructField(c, StringType()) for c in OUTCOME_COLUMNS],
    StructField("polled_at", TimestampNTZType()),
    StructField("response_id", LongType()),
])


def current_job_outcomes(spark: SparkSession, target: str) -> DataFrame:
    recorded = read_batches(spark, f"{target}/changes", OUTCOME_CHANGE_SCHEMA)
    return latest_per_key(recorded, ["job_id"], ["polled_at", "response_id", BATCH_COLUMN]).select(*OUTCOME_COLUMNS)


def start_test_alerts_stream(spark: SparkSession, deliveries: str, results_schema: StructType, outbox: str,
                             checkpoint: str, trigger: str = "available_now", max_files_per_trigger: int | None = None,
                             wait: bool = True) -> StreamingQuery:
    """Send one alert per new failing, not yet alerted result, never twice.

    The outbox is a file sink (exactly once per batch across restarts) fed
    by streaming deduplication on ``result_id``, so a result delivered again
    in a later batch is not alerted again. Alerts carry counts, never rows.
    """
    use_disk_backed_state(spark)
    stream = read_deliveries(spark, deliveries, results_schema, max_files_per_trigger)
    failing = stream.where(is_failing_status(F.col("status")) & F.col("alert_sent_at").isNull())
    alerts = failing.dropDuplicates(["result_id"]).select(
        *[F.lower("status").alias("status") if c == "status" else F.col(c) for c in ALERT_COLUMNS])
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return run(with_trigger(writer, trigger).start(outbox), wait)


def sent_alerts(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.read.parquet(outbox)
