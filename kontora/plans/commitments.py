"""What cost centres can still spend: budget less what is posted and what open purchase orders commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.operators.aggregates import money_sum
from kontora.operators.dedupe import distinct_postings
from kontora.operators.relational import filter_posted
from kontora.plans.invoices import RECORD_KEYS, build_purchase_order_balance, latest_records, readable_records
from kontora.plans.planning import build_current_plan
from kontora.sources.tables import PLAN_LINES, POSTINGS, read_table

ORDER_LINES = "invoice_polines"


def build_commitments(records: DataFrame) -> DataFrame:
    """What each open order still commits on each cost centre: ``ordrenr``, ``kostnadssted``, ``committed_nok``.

    An order is open while something was ordered and not all of it is invoiced. The
    rest is shared among its cost centres by what its lines ordered for them.
    """
    open_ = build_purchase_order_balance(records).where("ordered_nok > 0 and remaining_nok > 0").select("ordrenr", "ordered_nok", "remaining_nok")
    lines = latest_records(records, {ORDER_LINES: RECORD_KEYS[ORDER_LINES]}, ["ordrenr", "kostnadssted", "belop_nok"])
    shares = lines.groupBy("ordrenr", "kostnadssted").agg(F.coalesce(money_sum("belop_nok"), F.lit(0)).cast("double").alias("nok"))
    share = F.col("remaining_nok").cast("double") * F.col("nok") / F.col("ordered_nok").cast("double")
    return shares.join(open_, "ordrenr").select("ordrenr", "kostnadssted", share.alias("committed_nok"))


def build_available_budget(lines: DataFrame, postings: DataFrame, records: DataFrame, year: int = 2025) -> DataFrame:
    """Budget, posted and committed amounts of ``year`` per cost centre, and what is left; orders commit whatever their date."""
    budget = build_current_plan(lines).where(F.col("versjon") == f"budsjett_{year}").groupBy("kostnadssted").agg(money_sum("belop_nok").alias("budget_nok"))
    posted = distinct_postings(filter_posted(postings).where(F.col("periodenavn").startswith(f"{year}-")), ["kostnadssted", "netto_nok"])
    actual = posted.groupBy("kostnadssted").agg(money_sum("netto_nok").alias("actual_nok"))
    committed = build_commitments(records).groupBy("kostnadssted").agg(F.sum("committed_nok").alias("committed_nok"))
    # Each side is one row per cost centre by now; adding them up treats a missing code as a value and a missing side as 0.
    sides = budget.unionByName(actual, allowMissingColumns=True).unionByName(committed, allowMissingColumns=True)
    sums = sides.groupBy("kostnadssted").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("budget_nok", "actual_nok")), F.coalesce(F.sum("committed_nok"), F.lit(0.0)).alias("committed_nok"))
    return sums.withColumn("available_nok", (F.col("budget_nok") - F.col("actual_nok")).cast("double") - F.col("committed_nok"))


def available_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each cost centre can still spend this year."""
    return build_available_budget(read_table(spark, tables_dir, PLAN_LINES), read_table(spark, tables_dir, POSTINGS), readable_records(spark, tables_dir))
