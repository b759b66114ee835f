"""Following up the yearly budget on every account segment."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.operators.aggregates import money_sum
from kontora.operators.dedupe import distinct_postings
from kontora.operators.relational import filter_posted
from kontora.plans.planning import latest_lines, typed_lines
from kontora.sources.tables import PLAN_LINES, PLAN_SEGMENTS, POSTINGS, STATE_ACCOUNTS, read_table

SEGMENTS = ["statsregnskapskonto", "artskonto", "kostnadssted", "produkt", "oppgave", "felles"]
AMOUNTS = ["budget_nok", "forecast_nok", "actual_nok"]


def followed_versions(versions: list[str]) -> dict[int, tuple[str, str | None]]:
    """Per year its budget version and its latest forecast, the one with the greatest number, if there is one."""
    forecasts: dict[int, str] = {}
    years = set()
    for version in sorted(versions):
        if found := re.fullmatch(r"budsjett_([0-9]{4})|prognose_([0-9]{4})_t[0-9]", version):
            years.add(int(found[1] or found[2]))
            if found[2]:
                forecasts[int(found[2])] = version
    return {year: (f"budsjett_{year}", forecasts.get(year)) for year in sorted(years)}


def build_budget_follow_up(lines: DataFrame, segments: DataFrame, postings: DataFrame, state_accounts: DataFrame) -> DataFrame:
    """Budget, latest forecast and actual amounts per year, segment and code.

    The versions to follow are found first; they are a few names, so the plan lines and postings of other years are
    skipped while reading. Plan lines and postings then pass one aggregate over six grouping sets, one for
    each segment, so each row is read once for all of them and summed where it is read.
    """
    typed = typed_lines(lines)
    years = followed_versions([r[0] for r in typed.select("versjon").distinct().collect()])
    if not years:
        return lines.sparkSession.createDataFrame([], "ar int, segment string, code string, budget_nok decimal(28,2), forecast_nok decimal(28,2), actual_nok decimal(28,2)")

    followed = typed.where(F.col("versjon").isin([v for both in years.values() for v in both if v]))
    coded = followed.join(segments.select("linje_id", "produkt", "felles"), "linje_id", "left")
    plan = latest_lines(coded, ["versjon", "periodenavn", *SEGMENTS])
    is_budget = F.col("versjon").startswith("budsjett_")
    plan = plan.select(F.split("versjon", "_")[1].cast("int").alias("ar"), *SEGMENTS, F.when(is_budget, F.col("belop_nok")).alias("budget_nok"),
                       F.when(~is_budget, F.col("belop_nok")).alias("forecast_nok"))

    of_years = [F.col("periodenavn").startswith(f"{year}-") for year in years]
    posted = filter_posted(postings).where(_any(of_years))
    posted = distinct_postings(posted, ["periodenavn", "fk_dim_statsregnskapskonti", *SEGMENTS[1:], "netto_nok"])
    accounts = state_accounts.select("pk_dim_statsregnskapskonti", F.col("kode").alias("statsregnskapskonto"))
    posted = posted.join(accounts, F.col("fk_dim_statsregnskapskonti") == F.col("pk_dim_statsregnskapskonti"), "left")
    actual = posted.select(F.substring("periodenavn", 1, 4).cast("int").alias("ar"), *SEGMENTS, F.col("netto_nok").alias("actual_nok"))

    both = plan.unionByName(actual, allowMissingColumns=True)
    sums = both.groupingSets([["ar", s] for s in SEGMENTS], "ar", *SEGMENTS).agg(
        *(F.coalesce(money_sum(c), F.lit(0).cast("decimal(28,2)")).alias(c) for c in AMOUNTS), *(F.grouping(s).alias(f"_no_{s}") for s in SEGMENTS))
    own = [(s, F.col(f"_no_{s}") == 0) for s in SEGMENTS]
    return sums.select("ar", F.coalesce(*(F.when(here, s) for s, here in own)).alias("segment"), F.coalesce(*(F.when(here, F.col(s)) for s, here in own)).alias("code"), *AMOUNTS)


def _any(conditions: list[Column]) -> Column:
    found = conditions[0]
    for condition in conditions[1:]:
        found = found | condition
    return found


def budget_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget, latest forecast and actual amounts of each budget year on all six account segments."""
    return build_budget_follow_up(*(read_table(spark, tables_dir, t) for t in (PLAN_LINES, PLAN_SEGMENTS, POSTINGS, STATE_ACCOUNTS)))
