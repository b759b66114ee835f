"""Run-log analytics over polled job-status documents.

A job is polled several times; its final response is the one with the latest
``polled_at`` (ties: greatest ``response_id``). Outcomes follow an ordered
rule list, the first match winning:

1. the body is not a valid JSON object: failed, 'invalid response'
2. status is 'error': failed, with the error message
3. status is anything but exactly 'done' (NULL too): pending
4. a load job: succeeded
5. the build raised an exception (not NULL, not empty): failed, with it
6. the build's success flag is false or NULL: failed, with the digest of
   its warning and error messages
7. otherwise: succeeded, with the summary of messages carrying the chosen
   result codes

Each response body is parsed once, before the final one is picked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.functions.amounts import trim_space
from kontora.functions.jobs import count_messages, join_messages, parsed_body, status_fields
from kontora.operators.aggregates import latest_per_key
from kontora.operators.dedupe import distinct_by_key
from kontora.sources.tables import JOB_RESPONSES, read_table

INVALID_RESPONSE = "invalid response"
# Log levels whose messages make up the failure digest.
DIGEST_LEVELS = ("warning", "error")
# Result codes whose messages make up the success summary; test jobs add Q007.
SUMMARY_CODES = ("E047",)
TEST_SUMMARY_CODES = ("E047", "Q007")
TEST_JOB_NAME = "test"

PARSED_COLUMNS = ["response_id", "job_id", "polled_at", "valid_json", "status", "error_message", "success",
                  "exception", "log"]


def with_parsed_status(responses: DataFrame) -> DataFrame:
    """Adds ``valid_json`` and the typed fields of the body."""
    v = parsed_body(F.col("body"))
    parsed = responses.withColumn("_v", v)
    fields = status_fields(F.col("_v"))
    return parsed.select("*", F.col("_v").isNotNull().alias("valid_json"),
                         *[c.alias(n) for n, c in fields.items()]).drop("_v")


def build_job_status_parse(responses: DataFrame) -> DataFrame:
    unique = distinct_by_key(responses, "response_id")
    return with_parsed_status(unique).select(*PARSED_COLUMNS)


def job_status_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every distinct polled response, flagging invalid JSON."""
    return build_job_status_parse(read_table(spark, tables_dir, JOB_RESPONSES))


def final_responses(responses: DataFrame) -> DataFrame:
    """The final, parsed response of every job.

    Bodies are parsed in the projection that feeds the map-side aggregate,
    once per response, and the typed fields travel through the pick. Parsing
    after the pick would let later filters be pushed through the parsing
    projection and parse the same body several times.
    """
    cols = ["response_id", "job_id", "job_name", "job_kind", "polled_at", "body"]
    parsed = with_parsed_status(responses.select(*cols)).drop("body")
    return latest_per_key(parsed, ["job_id"], ["polled_at", "response_id"])


def _digest_entry(e: Column) -> Column:
    return e["level"].isin(*DIGEST_LEVELS)


def _summary_entry(job_name: Column):
    def keep(e: Column) -> Column:
        codes = F.when(job_name == TEST_JOB_NAME, F.array(*map(F.lit, TEST_SUMMARY_CODES))).otherwise(
            F.array(*map(F.lit, SUMMARY_CODES)))
        return F.array_contains(codes, e["code"])
    return keep


def with_outcome(final: DataFrame) -> DataFrame:
    """Adds ``rule`` (1-7), ``outcome`` and ``reason`` to parsed final responses."""
    digest = join_messages(F.col("log"), _digest_entry)
    summary = join_messages(F.col("log"), _summary_entry(F.col("job_name")))
    status = F.col("status")
    exc = F.col("exception")
    rule = (F.when(~F.col("valid_json"), 1)
            .when(F.coalesce(status == "error", F.lit(False)), 2)
            .when(~F.coalesce(status == "done", F.lit(False)), 3)
            .when(F.col("job_kind") == "load", 4)
            .when(exc.isNotNull() & (exc != ""), 5)
            .when(~F.coalesce(F.col("success"), F.lit(False)), 6)
            .otherwise(7))
    outcome = (F.when(F.col("rule").isin(1, 2, 5, 6), "failed").when(F.col("rule") == 3, "pending")
               .otherwise("succeeded"))
    reason = (F.when(F.col("rule") == 1, F.lit(INVALID_RESPONSE)).when(F.col("rule") == 2, F.col("error_message"))
              .when(F.col("rule") == 5, exc).when(F.col("rule") == 6, digest).when(F.col("rule") == 7, summary))
    return final.withColumn("rule", rule).withColumn("outcome", outcome).withColumn("reason", reason.cast("string"))


def build_job_outcomes(responses: DataFrame) -> DataFrame:
    return with_outcome(final_responses(responses)).select("job_id", "job_name", "job_kind", "outcome", "reason")


def job_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and reason of every job from its final status document."""
    return build_job_outcomes(read_table(spark, tables_dir, JOB_RESPONSES))


def build_failure_digest(responses: DataFrame) -> DataFrame:
    ruled = with_outcome(final_responses(responses)).where(F.col("rule") == 6)
    return ruled.select("job_id", join_messages(F.col("log"), _digest_entry).alias("digest"),
                        count_messages(F.col("log"), _digest_entry).cast("int").alias("n_messages"))


def failure_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning and error messages of build jobs that ran but did not succeed."""
    return build_failure_digest(read_table(spark, tables_dir, JOB_RESPONSES))


def build_run_summary(responses: DataFrame) -> DataFrame:
    ruled = with_outcome(final_responses(responses)).where(F.col("rule") == 7)
    keep = _summary_entry(F.col("job_name"))
    return ruled.select("job_id", join_messages(F.col("log"), keep).alias("summary"),
                        count_messages(F.col("log"), keep).cast("int").alias("n_messages"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with the chosen result codes of build jobs that succeeded."""
    return build_run_summary(read_table(spark, tables_dir, JOB_RESPONSES))


def build_log_level_counts(responses: DataFrame) -> DataFrame:
    final = final_responses(responses).where(F.col("valid_json") & F.col("log").isNotNull())
    entries = final.select("job_id", F.explode("log").alias("e"))
    level = F.lower(trim_space(F.col("e.level")))
    return entries.groupBy("job_id", level.alias("level")).agg(F.count(F.lit(1)).alias("entries"))


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log entries per normalised level in every job's final document."""
    return build_log_level_counts(read_table(spark, tables_dir, JOB_RESPONSES))


def build_daily_job_outcomes(responses: DataFrame) -> DataFrame:
    out = with_outcome(final_responses(responses))
    return out.groupBy(F.to_date("polled_at").alias("day"), "job_name", "outcome").agg(
        F.count("job_id").alias("jobs"))


def daily_job_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs per day of their final poll, job name and outcome."""
    return build_daily_job_outcomes(read_table(spark, tables_dir, JOB_RESPONSES))


def build_job_poll_durations(responses: DataFrame) -> DataFrame:
    unique = distinct_by_key(responses, "response_id", ["job_id", "polled_at"])
    per_job = unique.groupBy("job_id").agg(
        F.count("response_id").alias("polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )
    wait = F.timestamp_diff("SECOND", F.col("first_polled_at"), F.col("last_polled_at"))
    return per_job.withColumn("wait_seconds", wait.cast("long"))


def job_poll_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long, and in how many distinct polls, each job was polled."""
    return build_job_poll_durations(read_table(spark, tables_dir, JOB_RESPONSES))
