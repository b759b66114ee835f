"""Source freshness, data tests on postings, and test-result reporting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.functions.text import is_failing_status
from kontora.plans.results_history import ResultsHistory
from kontora.session import checkpoint_root, scratch_path
from kontora.sources.export import materialize
from kontora.sources.tables import JOB_RESPONSES, PLAN_LINES, POSTINGS, STATE_ACCOUNTS, TEST_RESULTS, read_table
from kontora.sources.versions import read_if_present

FRESHNESS_AS_OF = dt.datetime(2026, 1, 1)
WARN_AFTER_HOURS = 24.0
ERROR_AFTER_HOURS = 48.0

# Sources and the load-time column that dates their newest row.
FRESHNESS_SOURCES = ((POSTINGS, "loaded_at"), (PLAN_LINES, "loaded_at"), (JOB_RESPONSES, "polled_at"))


def ntz_literal(value: dt.datetime) -> Column:
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")))


def build_freshness(sources: dict[str, tuple[DataFrame, str]], as_of: dt.datetime = FRESHNESS_AS_OF,
                    warn_after: float = WARN_AFTER_HOURS, error_after: float = ERROR_AFTER_HOURS) -> DataFrame:
    """One row per source: rows, newest load time, age in hours and a grade.

    Each source is one aggregate over a single pruned column.
    """
    parts = []
    for name, (df, time_col) in sources.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.max(time_col).alias("newest"))
                     .select(F.lit(name).alias("source"), "rows", "newest"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    age = F.timestamp_diff("MICROSECOND", F.col("newest"), ntz_literal(as_of)).cast("double") / 3.6e9
    status = (F.when((F.col("rows") == 0) | F.col("newest").isNull() | (F.col("age_hours") > error_after), "error")
              .when(F.col("age_hours") > warn_after, "warn").otherwise("pass"))
    return out.withColumn("age_hours", age).withColumn("status", status)


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age and grade of the newest load of each source."""
    sources = {name: (read_table(spark, tables_dir, name), col) for name, col in FRESHNESS_SOURCES}
    return build_freshness(sources)


def freshness_allows_build(freshness: DataFrame) -> bool:
    """True when no source is graded 'error' (reads one row per source)."""
    return freshness.where(F.col("status") == "error").limit(1).count() == 0


def run_if_fresh(freshness: DataFrame, build: Callable[[], object]):
    """Run ``build`` only when every source is fresh enough; None otherwise."""
    return build() if freshness_allows_build(freshness) else None


NOT_NULL_COLUMNS = ("posting_id", "periodenavn", "regnskapsdato", "fk_dim_statsregnskapskonti", "netto_nok")
ACCEPTED_FLAGS = (0, 1)


def build_posting_data_tests(postings: DataFrame, state_accounts: DataFrame) -> DataFrame:
    """Failure counts per check over the postings as stored.

    Not-null, accepted-values and row-count checks share one conditional
    aggregate; uniqueness aggregates per id (partial counts before the
    shuffle); the relationship check is an anti join to the dimension keys.
    """
    simple = postings.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in NOT_NULL_COLUMNS],
        F.count_if(F.col("er_bilagsposteringer").isNotNull()
                   & ~F.col("er_bilagsposteringer").isin(*ACCEPTED_FLAGS)).alias("accepted_values:er_bilagsposteringer"),
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("long").alias("row_count"),
    )
    names = simple.columns
    stacked = simple.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(f"`{n}`").cast("long").alias("failures")) for n in names
    ])).alias("r")).select("r.*")
    unique = (postings.where(F.col("posting_id").isNotNull()).groupBy("posting_id").count()
              .where(F.col("count") > 1)
              .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failures"))
              .select(F.lit("unique:posting_id").alias("check"), "failures"))
    keys = state_accounts.select(F.col("pk_dim_statsregnskapskonti").alias("_pk"))
    orphans = (postings.select("fk_dim_statsregnskapskonti").where(F.col("fk_dim_statsregnskapskonti").isNotNull())
               .join(keys, F.col("fk_dim_statsregnskapskonti") == F.col("_pk"), "left_anti")
               .agg(F.count(F.lit(1)).alias("failures"))
               .select(F.lit("relationships:fk_dim_statsregnskapskonti").alias("check"), "failures"))
    out = stacked.unionByName(unique).unionByName(orphans)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def as_results(checks: DataFrame, table_name: str) -> DataFrame:
    """Checks named ``name:column`` as rows of the test-result history."""
    parts = F.split("check", ":")
    return checks.select(F.lit(table_name).alias("table_name"), parts[0].alias("check_name"), F.try_element_at(parts, F.lit(2)).alias("column_name"), "status", "failures")


def posting_data_tests(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Run the posting data tests, append them to the history, return them."""
    history_path = history_path or f"{scratch_path(spark, 'posting_data_tests')}/history"
    results = build_posting_data_tests(read_table(spark, tables_dir, POSTINGS),
                                       read_table(spark, tables_dir, STATE_ACCOUNTS))
    stored = materialize(results, scratch_path(spark, "posting_data_tests_run"))
    ResultsHistory(spark, history_path, read_table(spark, tables_dir, TEST_RESULTS)).append(as_results(stored, POSTINGS), dt.datetime.now(dt.UTC).replace(tzinfo=None))
    return stored


ALERT_COLUMNS = ["result_id", "run_at", "table_name", "check_name", "column_name", "status", "failures"]


def build_unalerted_failures(results: DataFrame, sent: DataFrame | None = None) -> DataFrame:
    """Failing results with no alert sent, neither in the table nor in ``sent``.

    Only counts travel: the alert carries the failure count, never rows.
    """
    picked = results.where(is_failing_status(F.col("status")) & F.col("alert_sent_at").isNull())
    if sent is not None:
        picked = picked.join(sent.select("result_id"), "result_id", "left_anti")
    return picked.select(*[F.lower("status").alias("status") if c == "status" else F.col(c) for c in ALERT_COLUMNS])


def mark_alerted(alerts: DataFrame, sent_path: str) -> None:
    """Record the alerted results so that later runs skip them."""
    alerts.select("result_id", F.current_timestamp().alias("alerted_at")).write.mode("append").parquet(sent_path)


def read_sent(spark: SparkSession, sent_path: str) -> DataFrame | None:
    """The alerts sent so far, or None before the first."""
    return read_if_present(lambda: spark.read.schema("result_id bigint, alerted_at timestamp").parquet(sent_path))


def send_test_alerts(spark: SparkSession, results: DataFrame, sent_path: str, store_path: str) -> DataFrame:
    """Pick, store and mark the new alerts; returns the stored alerts."""
    alerts = materialize(build_unalerted_failures(results, read_sent(spark, sent_path)), store_path)
    mark_alerted(alerts, sent_path)
    return alerts


def test_alerts(spark: SparkSession, tables_dir: str, sent_path: str | None = None) -> DataFrame:
    """Alert every failing test result not alerted before, then mark it."""
    root = scratch_path(spark, "test_alerts")
    sent_path = sent_path or f"{root}/sent"
    return send_test_alerts(spark, read_table(spark, tables_dir, TEST_RESULTS), sent_path, f"{root}/alerts")


GROUP = ["table_name", "check_name", "column_name"]


def build_test_report(results: DataFrame) -> DataFrame:
    """Per table, check and column: runs, failing runs, failures, latest status."""
    return results.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(is_failing_status(F.col("status"))).alias("failing_runs"),
        F.sum("failures").cast("long").alias("total_failures"),
        F.max("run_at").alias("latest_run_at"),
        F.max_by(F.lower("status"), F.struct("run_at", "result_id")).alias("latest_status"),
    )


def test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_test_report(read_table(spark, tables_dir, TEST_RESULTS))


def build_flaky_checks(results: DataFrame, min_flips: int = 2, partitions: int | None = None) -> DataFrame:
    """Checks whose passing state changes at least ``min_flips`` times in run order.

    A check's history can be any share of the table, so it is never put in
    one task: results are range-partitioned in run order and checkpointed
    (pinning slice ids), flips are counted within each slice, and pairs that
    straddle two slices are added from one summary row per (check, slice).
    """
    spark = results.sparkSession
    checkpoint_root(spark)
    state = results.select(*GROUP, "run_at", "result_id", is_failing_status(F.col("status")).alias("failing"))
    keys = [*GROUP, "run_at", "result_id"]
    ranged = state.repartitionByRange(partitions, *keys) if partitions else state.repartitionByRange(*keys)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    w = Window.partitionBy("_part", *GROUP).orderBy("run_at", "result_id")
    local = ranged.select(*GROUP, "_part", "failing", F.lag("failing").over(w).alias("_prev"),
                          F.row_number().over(w).alias("_i"))
    per_slice = local.groupBy(*GROUP, "_part").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("failing"))).alias("_flips"),
        F.min_by("failing", "_i").alias("_first"),
        F.max_by("failing", "_i").alias("_last"))
    # One row per slice a check spans: bounded by the partition count.
    across = per_slice.withColumn("_before", F.lag("_last").over(Window.partitionBy(*GROUP).orderBy("_part")))
    straddle = F.when(F.col("_before").isNotNull() & (F.col("_before") != F.col("_first")), 1).otherwise(0)
    per = across.groupBy(*GROUP).agg(F.sum("_n").cast("long").alias("runs"),
                                     (F.sum("_flips") + F.sum(straddle)).cast("long").alias("flips"))
    return per.where(F.col("flips") >= min_flips)


def flaky_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_flaky_checks(read_table(spark, tables_dir, TEST_RESULTS))


def build_weekly_test_failures(results: DataFrame) -> DataFrame:
    week = F.to_date(F.date_trunc("week", F.col("run_at"))).alias("week_start")
    out = results.groupBy("table_name", week).agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(is_failing_status(F.col("status"))).alias("failing"),
    )
    return out.withColumn("failure_rate", F.col("failing").cast("double") / F.col("results"))


def weekly_test_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results and failing results per table and ISO week (Monday start)."""
    return build_weekly_test_failures(read_table(spark, tables_dir, TEST_RESULTS))
