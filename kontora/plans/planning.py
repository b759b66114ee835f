"""Budget and forecast lines delivered by the planning service.

Amounts arrive as text. A line is valid when its trimmed amount is an
optional minus, up to 16 digits and optionally one '.' or ',' with one or
two decimals; anything else goes to a quarantine with its original text.
Lines are restated by later deliveries; the current plan keeps, per
version, period and account string, the line with the latest load time
(ties: greatest line id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.functions.amounts import amount_is_valid, parse_amount
from kontora.operators.aggregates import money_sum
from kontora.operators.dedupe import distinct_postings
from kontora.operators.relational import filter_posted
from kontora.session import scratch_path
from kontora.sources.tables import PLAN_LINES, POSTINGS, read_table
from kontora.sources.versions import materialize_table, read_current, read_version, write_version

NATURAL_KEY = ["versjon", "periodenavn", "statsregnskapskonto", "artskonto", "kostnadssted", "oppgave"]
TYPED_COLUMNS = ["linje_id", "versjon", "periodenavn", "statsregnskapskonto", "artskonto", "kostnadssted", "oppgave",
                 "belop_nok", "kommentar", "loaded_at", "_run_id"]
INVALID_AMOUNT = "invalid amount"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with ``belop`` replaced by the decimal ``belop_nok``."""
    valid = lines.where(amount_is_valid(F.col("belop")))
    return valid.withColumn("belop_nok", parse_amount(F.col("belop"))).select(*TYPED_COLUMNS)


def ingest_plan_lines(lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Land typed lines and the quarantine as two tables under ``target``.

    Both are written from one pass: every line is tagged once and the
    tagged set is partitioned into the two outputs.
    """
    tagged = lines.withColumn("_valid", amount_is_valid(F.col("belop")))
    version = write_version(tagged, f"{target}/landed", ["_valid"])
    stored = lines.sparkSession.read.schema(tagged.schema).parquet(f"{target}/landed/versions/{version}")
    good = stored.where(F.col("_valid")).withColumn("belop_nok", parse_amount(F.col("belop"))).select(*TYPED_COLUMNS)
    bad = stored.where(~F.col("_valid")).drop("_valid").withColumn("reason", F.lit(INVALID_AMOUNT))
    return good, bad


def plan_lines_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Land plan lines with typed amounts; unreadable amounts go to quarantine."""
    target = target or scratch_path(spark, "plan_lines_ingest")
    good, _ = ingest_plan_lines(read_table(spark, tables_dir, PLAN_LINES), target)
    return good


UPSERT_COLUMNS = [*NATURAL_KEY, "belop_nok", "linje_id", "loaded_at"]


def build_current_plan(lines: DataFrame) -> DataFrame:
    """One current line per natural key: latest load, then greatest line id.

    The pick is a max over (loaded_at, linje_id), which is associative, so
    merging deliveries one at a time gives the same plan as merging all.
    """
    return latest_lines(typed_lines(lines), NATURAL_KEY)


def latest_lines(typed: DataFrame, key: list[str]) -> DataFrame:
    """Of the typed lines with equal ``key`` (NULL equals NULL) the latest loaded, then the one with the greatest id."""
    best = typed.groupBy(*key).agg(
        F.max_by(F.struct("belop_nok", "linje_id", "loaded_at"), F.struct("loaded_at", "linje_id")).alias("_w"))
    return best.select(*key, "_w.belop_nok", "_w.linje_id", "_w.loaded_at")


def merge_plan_delivery(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge one typed delivery into the current plan (latest line wins)."""
    return latest_lines(current.select(*UPSERT_COLUMNS).unionByName(delivery.select(*UPSERT_COLUMNS)), NATURAL_KEY)


def plan_lines_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the delivered lines into the current plan table under ``target`` and return it."""
    target = target or scratch_path(spark, "plan_lines_upsert")
    plan, current = build_current_plan(read_table(spark, tables_dir, PLAN_LINES)), read_current(spark, target)
    version, _ = materialize_table(plan if current is None else merge_plan_delivery(current, plan), target)
    return read_version(spark, target, version)


def build_plan_restatements(lines: DataFrame) -> DataFrame:
    """Per version: keys restated by a later delivery and how far their total moved."""
    typed = typed_lines(lines)
    per_key = typed.groupBy(*NATURAL_KEY).agg(
        F.count_distinct("loaded_at").alias("_loads"),
        F.min_by("belop_nok", F.struct("loaded_at", "linje_id")).alias("_first"),
        F.max_by("belop_nok", F.struct("loaded_at", "linje_id")).alias("_final"))
    restated = per_key.where(F.col("_loads") >= 2)
    per_version = restated.groupBy("versjon").agg(
        F.count(F.lit(1)).alias("restated_keys"), money_sum("_first").alias("first_nok"),
        money_sum("_final").alias("final_nok"))
    return per_version.withColumn("change_nok", (F.col("final_nok") - F.col("first_nok")).cast("decimal(29,2)"))


def plan_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_plan_restatements(read_table(spark, tables_dir, PLAN_LINES))


def _actuals(postings: DataFrame, keys: list[str], period_prefix: str | None = None) -> DataFrame:
    p = distinct_postings(filter_posted(postings), ["periodenavn", "kostnadssted", "artskonto", "netto_nok"])
    if period_prefix is not None:
        p = p.where(F.col("periodenavn").startswith(period_prefix))
    return p.groupBy(*keys).agg(money_sum("netto_nok").alias("actual_nok"))


BUDGET_VERSION = "budsjett_2024"


def build_plan_vs_actual(lines: DataFrame, postings: DataFrame, version: str = BUDGET_VERSION) -> DataFrame:
    """Budget of one version against actual postings per period, cost centre and account."""
    keys = ["periodenavn", "kostnadssted", "artskonto"]
    budget = build_current_plan(lines).where(F.col("versjon") == version).groupBy(*keys).agg(
        money_sum("belop_nok").alias("budget_nok"))
    year = version.rsplit("_", 1)[-1]
    actual = _actuals(postings, keys, f"{year}-")
    b = budget.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "budget_nok", F.lit(True).alias("_in_b"))
    a = actual.select(*[F.col(k).alias(f"_a_{k}") for k in keys], "actual_nok", F.lit(True).alias("_in_a"))
    cond = None
    for k in keys:
        c = F.col(f"_b_{k}").eqNullSafe(F.col(f"_a_{k}"))
        cond = c if cond is None else cond & c
    joined = b.join(a, cond, "full_outer")
    zero = F.lit(0).cast("decimal(28,2)")
    return joined.select(
        *[F.when(F.col("_in_b"), F.col(f"_b_{k}")).otherwise(F.col(f"_a_{k}")).alias(k) for k in keys],
        "budget_nok", "actual_nok",
        (F.coalesce("actual_nok", zero) - F.coalesce("budget_nok", zero)).cast("decimal(29,2)").alias("deviation_nok"))


def plan_vs_actual(spark: SparkSession, tables_dir: str, version: str = BUDGET_VERSION) -> DataFrame:
    return build_plan_vs_actual(read_table(spark, tables_dir, PLAN_LINES), read_table(spark, tables_dir, POSTINGS),
                                version)


FORECAST_PREFIX = "prognose_"


def build_forecast_accuracy(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Forecast total per version and period against the actual posted total."""
    forecast = build_current_plan(lines).where(F.col("versjon").startswith(FORECAST_PREFIX)).groupBy(
        "versjon", "periodenavn").agg(money_sum("belop_nok").alias("forecast_nok"))
    actual = _actuals(postings, ["periodenavn"])
    joined = forecast.join(actual, "periodenavn", "left")
    act = F.coalesce(F.col("actual_nok"), F.lit(0).cast("decimal(28,2)"))
    return joined.select("versjon", "periodenavn", "forecast_nok", act.alias("actual_nok"),
                         F.abs(F.col("forecast_nok") - act).cast("decimal(29,2)").alias("abs_error_nok"))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_forecast_accuracy(read_table(spark, tables_dir, PLAN_LINES), read_table(spark, tables_dir, POSTINGS))


def build_spend_forecast(postings: DataFrame, lines: DataFrame | None = None, history_quarters: int = 4) -> DataFrame:
    """Next quarter's net spend per cost centre from its posting history.

    The forecast is the mean quarterly net over the last ``history_quarters``
    complete quarters before the next one, plus the average
    quarter-over-quarter trend in that window (a least-squares slope over
    the quarters, computed with aggregate sums). Quarters without postings
    count as zero, so a cost centre without any in the window has a forecast of 0. When plan lines are given, the latest forecast version's
    total for that quarter and cost centre is shown beside it.
    """
    p = distinct_postings(filter_posted(postings), ["kostnadssted", "regnskapsdato", "netto_nok"])
    q_index = (F.year("regnskapsdato") * 4 + F.quarter("regnskapsdato") - 1).alias("q")
    per_q = p.groupBy("kostnadssted", q_index).agg(money_sum("netto_nok").alias("net"))
    last_day = filter_posted(postings).agg(F.max("regnskapsdato")).first()[0]
    if last_day is None:
        schema = ("kostnadssted string, quarter string, forecast_nok decimal(28,2), history_quarters int, "
                  "planned_nok decimal(28,2)")
        return postings.sparkSession.createDataFrame([], schema)
    target_q = last_day.year * 4 + (last_day.month - 1) // 3 + 1
    recent = F.col("q") > target_q - 1 - history_quarters
    # x is the quarter's position in the window (1..n); missing quarters are zeros.
    n = float(history_quarters)
    x = (F.col("q") - (target_q - 1 - history_quarters)).cast("double")
    y = F.when(recent & F.col("net").isNotNull(), F.col("net").cast("double")).otherwise(0.0)
    sums = per_q.groupBy("kostnadssted").agg(F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
    sx = n * (n + 1) / 2
    sxx = n * (n + 1) * (2 * n + 1) / 6
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    mean = F.col("sy") / F.lit(n)
    # Value of the fitted line at x = n + 1.
    forecast = mean + slope * F.lit(n + 1 - (n + 1) / 2)
    label = f"{target_q // 4}-Q{target_q % 4 + 1}"
    out = sums.select("kostnadssted", F.lit(label).alias("quarter"),
                      forecast.cast("decimal(28,2)").alias("forecast_nok"),
                      F.lit(history_quarters).cast("int").alias("history_quarters"))
    if lines is None:
        return out.withColumn("planned_nok", F.lit(None).cast("decimal(28,2)"))
    plan = build_current_plan(lines).where(F.col("versjon").startswith(FORECAST_PREFIX))
    pq_index = (F.substring("periodenavn", 1, 4).cast("int") * 4
                + F.floor((F.least(F.substring("periodenavn", 6, 2).cast("int"), F.lit(12)) - 1) / 3)).cast("int")
    plan = plan.withColumn("_q", pq_index).where(F.col("_q") == target_q)
    # The latest forecast version covering the quarter, per cost centre.
    planned = (plan.groupBy(F.col("kostnadssted").alias("_cc"), "versjon").agg(money_sum("belop_nok").alias("_nok"))
               .groupBy("_cc").agg(F.max_by("_nok", "versjon").alias("planned_nok")))
    return out.join(planned, out["kostnadssted"].eqNullSafe(planned["_cc"]), "left").drop("_cc")


def spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-quarter spend forecast per cost centre, beside the planning forecast."""
    return build_spend_forecast(read_table(spark, tables_dir, POSTINGS), read_table(spark, tables_dir, PLAN_LINES))




def build_plan_version_coverage(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Cost centre and account pairs with actual postings in a budget year but no line in that budget.

    For every budget version 'budsjett_YYYY' in the current plan: the
    (kostnadssted, artskonto) pairs that have voucher postings (distinct
    rows) in periods of year YYYY and no current plan line of the version,
    with how many postings and how much money went unbudgeted. Both sides
    are aggregated to one row per pair before the anti join.
    """
    plan = build_current_plan(lines).where(F.col("versjon").startswith("budsjett_"))
    budgeted = plan.select("versjon", F.substring_index("versjon", "_", -1).alias("_year"),
                           "kostnadssted", "artskonto").distinct()
    versions = budgeted.select("versjon", "_year").distinct()
    p = distinct_postings(filter_posted(postings), ["periodenavn", "kostnadssted", "artskonto", "netto_nok"])
    actual = p.groupBy(F.substring("periodenavn", 1, 4).alias("_year"), "kostnadssted", "artskonto").agg(
        F.count(F.lit(1)).alias("postings"), money_sum("netto_nok").alias("actual_nok"))
    per_version = actual.join(versions, "_year")
    cond = ((per_version["versjon"] == budgeted["versjon"])
            & per_version["kostnadssted"].eqNullSafe(budgeted["kostnadssted"])
            & per_version["artskonto"].eqNullSafe(budgeted["artskonto"]))
    missing = per_version.join(budgeted, cond, "left_anti")
    return missing.select("versjon", "kostnadssted", "artskonto", "postings", "actual_nok")


def plan_version_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual spend that no line of the year's budget covers."""
    return build_plan_version_coverage(read_table(spark, tables_dir, PLAN_LINES), read_table(spark, tables_dir, POSTINGS))


def build_budget_phasing(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """How each yearly budget spreads over its months, against the monthly actuals.

    For every budget version 'budsjett_YYYY' and every period of year YYYY
    that has budget lines or voucher postings: the month's budget (current
    plan lines) and actual (distinct postings), and the year-to-date share of
    the year's total for each (NULL when the year's total is 0 or NULL).
    Both sides are aggregated per period first; the running sums then run
    over at most 13 rows per version.
    """
    plan = build_current_plan(lines).where(F.col("versjon").startswith("budsjett_"))
    budget = plan.groupBy("versjon", "periodenavn").agg(money_sum("belop_nok").alias("budget_nok"))
    versions = plan.select("versjon", F.substring_index("versjon", "_", -1).alias("_year")).distinct()
    p = distinct_postings(filter_posted(postings), ["periodenavn", "netto_nok"])
    actual = p.groupBy("periodenavn").agg(money_sum("netto_nok").alias("actual_nok"))
    actual = actual.join(versions, F.substring(actual["periodenavn"], 1, 4) == versions["_year"]).drop("_year")
    months = budget.join(actual, ["versjon", "periodenavn"], "full_outer")
    zero = F.lit(0).cast("decimal(28,2)")
    running = Window.partitionBy("versjon").orderBy("periodenavn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("versjon")

    def share(c: str):
        total = F.sum(F.coalesce(F.col(c), zero)).over(whole)
        ytd = F.sum(F.coalesce(F.col(c), zero)).over(running)
        return F.when(total != 0, ytd.cast("double") / total.cast("double"))

    return months.select("versjon", "periodenavn", "budget_nok", "actual_nok",
                         share("budget_nok").alias("budget_share_ytd"), share("actual_nok").alias("actual_share_ytd"))


def budget_phasing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly phasing of each yearly budget against actual postings."""
    return build_budget_phasing(read_table(spark, tables_dir, PLAN_LINES), read_table(spark, tables_dir, POSTINGS))
