"""Checks of delivered invoices: whether their coding adds up and is valid, and which may have been sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.functions.text import normalized
from kontora.operators.aggregates import money_sum
from kontora.plans.invoices import latest_records, readable_records
from kontora.sources.tables import COST_CENTRES, NATURAL_ACCOUNTS, read_table

CODED_KEYS = {"invoice": ("fakturanr",), "invoice_ko": ("fakturanr", "linjenr")}


def _years(dimension: DataFrame, code: str, name: str) -> DataFrame:
    """Per code the years in which the dimension has it."""
    return dimension.where(F.col(code).isNotNull()).groupBy(F.col(code).alias(f"_{name}")).agg(F.array_sort(F.collect_set("ar")).alias(f"_{name}_years"))


def build_invoice_coding_check(records: DataFrame, cost_centres: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per invoice its amount, the sum of its coding lines, and how many of these use codes that its year lacks.

    Each coding line first finds the years in which both its codes exist. Lines are then
    summed per invoice and set of years, so an invoice with very many lines is
    small before it meets its date.
    """
    latest = latest_records(records, CODED_KEYS, ["fakturanr", "dato", "belop_nok", "kostnadssted", "artskonto"])
    coding = latest.where("kilde = 'invoice_ko'")
    coding = coding.join(_years(cost_centres, "kostnadssted", "centre"), F.col("kostnadssted") == F.col("_centre"), "left")
    coding = coding.join(_years(accounts, "kode", "account"), F.col("artskonto") == F.col("_account"), "left")
    both = F.coalesce(F.array_intersect("_centre_years", "_account_years"), F.array().cast("array<int>"))
    coded = coding.groupBy("fakturanr", both.alias("years")).agg(F.count(F.lit(1)).alias("lines"), money_sum("belop_nok").alias("nok"))
    invoices = latest.where("kilde = 'invoice'").select("fakturanr", "dato", F.col("belop_nok").alias("invoiced_nok"))

    zero = F.lit(0)
    invalid = F.when(F.array_contains("years", F.year("dato")), zero).otherwise(F.coalesce("lines", zero))
    sums = invoices.join(coded, "fakturanr", "full").groupBy("fakturanr").agg(
        F.max("dato").alias("dato"), F.max("invoiced_nok").alias("invoiced_nok"), F.coalesce(F.sum("lines"), zero).cast("long").alias("coding_lines"),
        F.coalesce(F.sum("nok"), zero).cast("decimal(28,2)").alias("coded_nok"), F.sum(invalid).cast("long").alias("_invalid"))
    return sums.select("fakturanr", "dato", "invoiced_nok", "coding_lines", "coded_nok", (F.col("invoiced_nok") - F.col("coded_nok")).cast("decimal(29,2)").alias("difference_nok"),
                       F.when(F.col("dato").isNotNull(), F.col("_invalid")).alias("invalid_lines"))


def invoice_coding_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the coding lines of each delivered invoice add up and use valid codes."""
    return build_invoice_coding_check(readable_records(spark, tables_dir), read_table(spark, tables_dir, COST_CENTRES), read_table(spark, tables_dir, NATURAL_ACCOUNTS))


def build_possible_double_invoices(records: DataFrame, max_days: int = 30) -> DataFrame:
    """Pairs of invoices of one supplier with amounts less than 1.00 and dates at most ``max_days`` apart.

    Invoices are laid on a grid of whole kroner and of spans of days. The earlier invoice of a pair looks
    into the few cells around its own, so a supplier with very many invoices is
    spread over its cells and only near neighbours meet.
    """
    latest = latest_records(records, {"invoice": ("fakturanr",)}, ["fakturanr", "leverandor", "dato", "belop_nok"])
    whole, span = F.floor("belop_nok").cast("long"), F.floor(F.unix_date("dato") / (max_days + 1)).cast("long")
    invoices = latest.where("leverandor is not null and dato is not null and belop_nok > 0").select(
        normalized(F.col("leverandor")).alias("supplier"), whole.alias("whole"), span.alias("span"), "fakturanr", "leverandor", "dato", "belop_nok")

    first = (invoices.withColumn("whole", F.explode(F.array(*(F.col("whole") + i for i in (-1, 0, 1)))))
             .withColumn("span", F.explode(F.array(F.col("span"), F.col("span") + 1))).alias("a"))
    a, b = (lambda name: F.col(f"a.{name}")), (lambda name: F.col(f"b.{name}"))
    days = F.date_diff(b("dato"), a("dato"))
    in_order = (a("dato") < b("dato")) | ((a("dato") == b("dato")) & (a("fakturanr") < b("fakturanr")))
    near = (F.abs(a("belop_nok") - b("belop_nok")) < 1) & (days <= max_days) & in_order
    same_cell = (a("supplier") == b("supplier")) & (a("whole") == b("whole")) & (a("span") == b("span"))
    return first.join(invoices.alias("b"), same_cell & near).select(
        a("fakturanr").alias("first_fakturanr"), b("fakturanr").alias("second_fakturanr"), a("leverandor").alias("leverandor"),
        a("belop_nok").alias("first_nok"), b("belop_nok").alias("second_nok"), days.alias("days_apart"))


def possible_double_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered invoices that may have been sent twice under different numbers."""
    return build_possible_double_invoices(readable_records(spark, tables_dir))
