"""Whether state accounts were open in the years in which they were posted to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.operators.aggregates import money_sum
from kontora.operators.dedupe import distinct_postings
from kontora.operators.relational import filter_posted
from kontora.sources.tables import ACCOUNT_STRING_YEARS, ACCOUNT_STRINGS, POSTINGS, STATE_ACCOUNTS, read_table


def build_state_account_year_check(strings: DataFrame, years: DataFrame, postings: DataFrame, state_accounts: DataFrame) -> DataFrame:
    """Per state account and year: open account strings, voucher postings, their sum and a finding.

    Postings are summed per dimension key and year before they meet the dimension.
    """
    opened = (strings.where("statsregnskapskonto is not null").select("kontostreng_id", F.col("statsregnskapskonto").alias("kode")).distinct()
              .join(years.select("kontostreng_id", "ar").distinct(), "kontostreng_id")
              .groupBy("kode", "ar").agg(F.count(F.lit(1)).alias("open_strings")))
    key = "fk_dim_statsregnskapskonti"
    per_key = (distinct_postings(filter_posted(postings), [key, "regnskapsdato", "netto_nok"]).groupBy(key, F.year("regnskapsdato").alias("ar"))
               .agg(F.count(F.lit(1)).alias("n"), money_sum("netto_nok").alias("nok")))
    codes = state_accounts.where("kode is not null").select(F.col("pk_dim_statsregnskapskonti").alias(key), "kode")
    used = per_key.join(codes, key).groupBy("kode", "ar").agg(F.sum("n").alias("postings"), F.sum("nok").alias("posted_nok"))
    both = opened.join(used, ["kode", "ar"], "full_outer").select(
        "kode", "ar", F.coalesce("open_strings", F.lit(0)).cast("long").alias("open_strings"), F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
        F.coalesce("posted_nok", F.lit(0)).cast("decimal(28,2)").alias("posted_nok"))
    finding = F.when(F.col("open_strings") == 0, "posted but not open").when(F.col("postings") == 0, "open but unused").otherwise("in use")
    return both.withColumn("finding", finding)


def state_account_year_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State accounts posted to without an open account string, or open but unused, per year."""
    return build_state_account_year_check(*(read_table(spark, tables_dir, t) for t in (ACCOUNT_STRINGS, ACCOUNT_STRING_YEARS, POSTINGS, STATE_ACCOUNTS)))
