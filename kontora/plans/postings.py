"""Analytics over the cash-ledger postings.

Unless a job says otherwise, postings are taken with exact repeats counted
once (collapsed on ``posting_id``, which identifies copies) and only voucher
postings (``er_bilagsposteringer = 1``) count; NULL amounts are ignored in
sums, and a sum over only NULL amounts is NULL. Aggregations run partially
before their shuffle, so a hot cost centre or account is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.functions.periods import is_calendar_month, period_close, previous_month
from kontora.operators.aggregates import latest_per_key, money_sum
from kontora.operators.dedupe import distinct_postings
from kontora.operators.relational import filter_posted
from kontora.session import checkpoint_root
from kontora.sources.tables import ACCOUNT_STRINGS, COST_CENTRES, POSTINGS, STATE_ACCOUNTS, read_table


def posted(postings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct voucher postings carrying only ``columns``."""
    return distinct_postings(filter_posted(postings), list(columns))


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSTINGS)


# -- Late deliveries -------------------------------------------------------

def build_late_postings(postings: DataFrame) -> DataFrame:
    """Postings loaded at or after their period closed (day 5 of the next month)."""
    unique = distinct_postings(postings, ["periodenavn", "regnskapsdato", "loaded_at", "netto_nok"])
    close = period_close(F.col("periodenavn"))
    late = unique.withColumn("_close", close).where(F.col("loaded_at") >= F.col("_close"))
    return late.select("posting_id", "periodenavn", "regnskapsdato", "loaded_at", "netto_nok",
                       F.timestamp_diff("DAY", F.col("_close"), F.col("loaded_at")).cast("int").alias("days_late"))


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_late_postings(_postings(spark, tables_dir))


def build_late_amounts_by_period(postings: DataFrame) -> DataFrame:
    return build_late_postings(postings).groupBy("periodenavn").agg(
        F.count(F.lit(1)).alias("late_postings"), money_sum("netto_nok").alias("late_nok"),
        F.max("days_late").alias("max_days_late"))


def late_amounts_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money that arrived after each period closed."""
    return build_late_amounts_by_period(_postings(spark, tables_dir))


# -- Referential checks ----------------------------------------------------

def build_orphan_postings(postings: DataFrame, state_accounts: DataFrame) -> DataFrame:
    unique = distinct_postings(postings, ["fk_dim_statsregnskapskonti", "periodenavn", "netto_nok"])
    keys = state_accounts.select(F.col("pk_dim_statsregnskapskonti").alias("_pk"))
    null_keys = unique.where(F.col("fk_dim_statsregnskapskonti").isNull()).withColumn("reason", F.lit("null key"))
    unknown = (unique.where(F.col("fk_dim_statsregnskapskonti").isNotNull())
               .join(keys, F.col("fk_dim_statsregnskapskonti") == F.col("_pk"), "left_anti")
               .withColumn("reason", F.lit("unknown key")))
    return null_keys.unionByName(unknown).select("posting_id", "fk_dim_statsregnskapskonti", "periodenavn",
                                                 "netto_nok", "reason")


def orphan_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose state-account key is NULL or points to no dimension row."""
    return build_orphan_postings(_postings(spark, tables_dir), read_table(spark, tables_dir, STATE_ACCOUNTS))


def build_invalid_cost_centre_postings(postings: DataFrame, cost_centres: DataFrame) -> DataFrame:
    unique = distinct_postings(postings, ["kostnadssted", "regnskapsdato", "netto_nok"]).withColumn(
        "ar", F.year("regnskapsdato"))
    members = cost_centres.select(F.col("kostnadssted").alias("_cc"), F.col("ar").alias("_ar")).distinct()
    bad = unique.join(members, (F.col("kostnadssted") == F.col("_cc")) & (F.col("ar") == F.col("_ar")), "left_anti")
    return bad.select("posting_id", "kostnadssted", F.col("ar").cast("int"), "netto_nok")


def invalid_cost_centre_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose cost centre is not a member of the dimension in the posting's year."""
    return build_invalid_cost_centre_postings(_postings(spark, tables_dir), read_table(spark, tables_dir, COST_CENTRES))


def build_unbalanced_vouchers(postings: DataFrame) -> DataFrame:
    unique = distinct_postings(postings, ["bilag_id", "netto_nok"])
    per = unique.groupBy("bilag_id").agg(F.count(F.lit(1)).alias("lines"), money_sum("netto_nok").alias("net_nok"))
    return per.where(F.col("net_nok").isNotNull() & (F.col("net_nok") != 0))


def unbalanced_vouchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vouchers whose lines do not net to zero."""
    return build_unbalanced_vouchers(_postings(spark, tables_dir))


# -- Load audit ------------------------------------------------------------

def build_load_run_audit(postings: DataFrame) -> DataFrame:
    """Per load run: rows as stored, distinct postings, repeats, date and load spans.

    Copies share ``posting_id`` (and so their run), so the first aggregate
    collapses them per id and counts them; the second combines per run.
    """
    per_posting = postings.groupBy("_run_id", "posting_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("netto_nok").alias("netto_nok"),
        F.min("regnskapsdato").alias("_d0"), F.max("regnskapsdato").alias("_d1"),
        F.min("loaded_at").alias("_l0"), F.max("loaded_at").alias("_l1"))
    per_run = per_posting.groupBy("_run_id").agg(
        F.sum("_copies").cast("long").alias("rows"), F.count("posting_id").alias("distinct_postings"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.min("_d0").alias("first_date"), F.max("_d1").alias("last_date"),
        F.min("_l0").alias("loaded_from"), F.max("_l1").alias("loaded_to"),
        money_sum("netto_nok").alias("total_nok"))
    return per_run.select("_run_id", "rows", "distinct_postings",
                          (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
                          "first_date", "last_date", "loaded_from", "loaded_to", "total_nok")


def load_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_load_run_audit(_postings(spark, tables_dir))


# -- Balances and totals ---------------------------------------------------

def build_trial_balance(postings: DataFrame) -> DataFrame:
    p = posted(postings, ["periodenavn", "artskonto", "netto_nok"])
    amt = F.col("netto_nok")
    per = p.groupBy("periodenavn", "artskonto").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(money_sum(F.when(amt > 0, amt)), F.lit(0).cast("decimal(28,2)")).alias("debit_nok"),
        F.coalesce(money_sum(F.when(amt < 0, amt)), F.lit(0).cast("decimal(28,2)")).alias("credit_nok"))
    return per.withColumn("net_nok", (F.col("debit_nok") + F.col("credit_nok")).cast("decimal(28,2)"))


def trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debits, credits and net per period and natural account."""
    return build_trial_balance(_postings(spark, tables_dir))


# Levels of the cost-centre hierarchy and the dimension column holding each code.
COST_CENTRE_LEVELS = (
    ("kostnadssted", "kostnadssted"),
    ("niva_5", "kostnadsstedsniva_5"),
    ("niva_4", "kostnadsstedsniva_4"),
    ("niva_3", "kostnadsstedsniva_3"),
    ("niva_2", "kostnadsstedsniva_2"),
    ("niva_1", "kostnadsstedsniva_1"),
    ("totalniva", "kostnadssted_totalniva"),
)


def build_cost_centre_rollup(postings: DataFrame, cost_centres: DataFrame) -> DataFrame:
    """Totals for every hierarchy level code in every year.

    Postings are first reduced to one row per (year, cost centre); only
    that small aggregate is joined to the dimension and fanned out over
    the seven levels.
    """
    p = posted(postings, ["kostnadssted", "regnskapsdato", "netto_nok"])
    per_cc = p.groupBy(F.year("regnskapsdato").alias("ar"), "kostnadssted").agg(
        F.count(F.lit(1)).alias("_n"), money_sum("netto_nok").alias("_sum"))
    members = latest_per_key(cost_centres, ["kostnadssted", "ar"], ["pk_dim_kostnadssteder"])
    levels = F.array(*[F.struct(F.lit(name).alias("level"), F.col(col).alias("code")) for name, col in COST_CENTRE_LEVELS])
    fanned = (per_cc.join(members.select("kostnadssted", "ar", levels.alias("_levels")), ["kostnadssted", "ar"])
              .select("ar", "_n", "_sum", F.explode("_levels").alias("_l")))
    return fanned.groupBy("ar", F.col("_l.level").alias("level"), F.col("_l.code").alias("code")).agg(
        F.sum("_n").cast("long").alias("postings"), money_sum("_sum").alias("total_nok"))


def cost_centre_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_cost_centre_rollup(_postings(spark, tables_dir), read_table(spark, tables_dir, COST_CENTRES))


def build_chapter_totals(postings: DataFrame, state_accounts: DataFrame) -> DataFrame:
    p = posted(postings, ["fk_dim_statsregnskapskonti", "regnskapsdato", "netto_nok"])
    per_key = p.groupBy(F.year("regnskapsdato").alias("ar"), "fk_dim_statsregnskapskonti").agg(
        F.count(F.lit(1)).alias("_n"), money_sum("netto_nok").alias("_sum"))
    dim = state_accounts.select("pk_dim_statsregnskapskonti", "kapittel")
    joined = per_key.join(dim, per_key["fk_dim_statsregnskapskonti"] == dim["pk_dim_statsregnskapskonti"])
    return joined.groupBy("ar", "kapittel").agg(F.sum("_n").cast("long").alias("postings"),
                                              money_sum("_sum").alias("total_nok"))


def chapter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted totals per state-budget chapter and year."""
    return build_chapter_totals(_postings(spark, tables_dir), read_table(spark, tables_dir, STATE_ACCOUNTS))


def build_ytd_balances(postings: DataFrame) -> DataFrame:
    """Period net and year-to-date balance per natural account.

    The running sum runs over the per-period aggregate, at most 13 rows per
    account and year, so no window partition grows with the postings.
    """
    p = posted(postings, ["periodenavn", "artskonto", "netto_nok"])
    per = p.groupBy("periodenavn", "artskonto").agg(money_sum("netto_nok").alias("period_nok"))
    w = (Window.partitionBy("artskonto", F.substring("periodenavn", 1, 4)).orderBy("periodenavn")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ytd = F.sum(F.coalesce(F.col("period_nok"), F.lit(0).cast("decimal(28,2)"))).over(w)
    return per.withColumn("ytd_nok", ytd.cast("decimal(38,2)"))


def ytd_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_ytd_balances(_postings(spark, tables_dir))


def build_month_over_month(postings: DataFrame) -> DataFrame:
    p = posted(postings, ["periodenavn", "kostnadssted", "netto_nok"]).where(is_calendar_month(F.col("periodenavn")))
    per = p.groupBy("periodenavn", "kostnadssted").agg(money_sum("netto_nok").alias("net_nok"))
    prev = per.select(F.col("periodenavn").alias("_prev_period"), F.col("kostnadssted").alias("_cc"),
                      F.col("net_nok").alias("prev_nok"))
    cond = (previous_month(F.col("periodenavn")) == F.col("_prev_period")) & F.col("kostnadssted").eqNullSafe(F.col("_cc"))
    joined = per.join(prev, cond, "left")
    return joined.select("periodenavn", "kostnadssted", "net_nok", "prev_nok",
                         (F.col("net_nok") - F.col("prev_nok")).cast("decimal(29,2)").alias("change_nok"))


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each cost centre's net from the previous calendar month."""
    return build_month_over_month(_postings(spark, tables_dir))


def build_top_cost_centres(postings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cost centres with the largest net per year (the limit is the report)."""
    p = posted(postings, ["kostnadssted", "regnskapsdato", "netto_nok"]).where(F.col("kostnadssted").isNotNull())
    per = p.groupBy(F.year("regnskapsdato").alias("ar"), "kostnadssted").agg(money_sum("netto_nok").alias("net_nok"))
    per = per.where(F.col("net_nok").isNotNull())
    w = Window.partitionBy("ar").orderBy(F.col("net_nok").desc(), F.col("kostnadssted").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("ar", "rank", "kostnadssted", "net_nok")


def top_cost_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_top_cost_centres(_postings(spark, tables_dir))


def build_year_end_adjustments(postings: DataFrame) -> DataFrame:
    p = posted(postings, ["periodenavn", "artskonto", "netto_nok"]).where(F.col("periodenavn").endswith("-13"))
    return p.groupBy(F.substring("periodenavn", 1, 4).alias("ar"), "artskonto").agg(
        F.count(F.lit(1)).alias("postings"), money_sum("netto_nok").alias("total_nok"))


def year_end_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the year-end adjustment period per year and natural account."""
    return build_year_end_adjustments(_postings(spark, tables_dir))


# -- Statistics ------------------------------------------------------------

MIN_POSTINGS_FOR_OUTLIERS = 30
OUTLIER_Z = 4.0


def build_amount_outliers(postings: DataFrame, min_postings: int = MIN_POSTINGS_FOR_OUTLIERS,
                          z_limit: float = OUTLIER_Z) -> DataFrame:
    """Postings more than ``z_limit`` population standard deviations from their account's mean."""
    p = posted(postings, ["artskonto", "netto_nok"]).where(F.col("netto_nok").isNotNull())
    amt = F.col("netto_nok").cast("double")
    stats = p.groupBy(F.col("artskonto").alias("_acct")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(amt).alias("_mean"), F.stddev_pop(amt).alias("_std"))
    stats = stats.where((F.col("_n") >= min_postings) & (F.col("_std") > 0))
    scored = p.join(stats, F.col("artskonto").eqNullSafe(F.col("_acct"))).withColumn(
        "z", (amt - F.col("_mean")) / F.col("_std"))
    return scored.where(F.abs(F.col("z")) > z_limit).select("posting_id", "artskonto", "netto_nok", "z")


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_amount_outliers(_postings(spark, tables_dir))


SEGMENTS = ("artskonto", "kostnadssted", "produkt", "oppgave", "felles")


def build_approx_distinct_account_strings(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct segment combinations per period.

    A distinct count ignores repeats by nature, so no deduplication shuffle
    is needed; sketches merge map-side.
    """
    p = filter_posted(postings)
    return p.groupBy("periodenavn").agg(
        F.approx_count_distinct(F.struct(*SEGMENTS), rsd).cast("double").alias("distinct_estimate"))


def approx_distinct_account_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_approx_distinct_account_strings(_postings(spark, tables_dir))


QUANTILES = (0.5, 0.9, 0.99)


def build_approx_amount_quantiles(postings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per year (rank error 1/accuracy)."""
    p = posted(postings, ["regnskapsdato", "netto_nok"]).where(F.col("netto_nok").isNotNull())
    q = F.percentile_approx("netto_nok", list(QUANTILES), accuracy)
    per = p.groupBy(F.year("regnskapsdato").alias("ar")).agg(q.alias("_q"))
    return per.select(F.col("ar").cast("int"), *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                                  for i, n in enumerate(["p50_nok", "p90_nok", "p99_nok"])])


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_approx_amount_quantiles(_postings(spark, tables_dir))


HEAVY_SHARE = 0.01


def build_heavy_cost_centres(postings: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Cost centres carrying at least ``share`` of all posting rows as stored.

    Counts per cost centre are exact (partial counts before the shuffle);
    the small per-centre table is checkpointed so the total is taken from
    it rather than from a second scan of the postings.
    """
    checkpoint_root(postings.sparkSession)
    counts = postings.groupBy("kostnadssted").agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= F.lit(share * total)).select(
        "kostnadssted", F.col("_n").cast("double").alias("estimated_rows"))


def heavy_cost_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_heavy_cost_centres(_postings(spark, tables_dir))


# -- Usage of state accounts -----------------------------------------------

def build_account_string_usage(usage: DataFrame, postings: DataFrame, state_accounts: DataFrame) -> DataFrame:
    """Usage rows and voucher postings per state-account code of the usage set."""
    codes = usage.where(F.col("statsregnskapskonto").isNotNull()).groupBy("statsregnskapskonto").agg(
        F.count(F.lit(1)).alias("usage_rows"))
    p = posted(postings, ["fk_dim_statsregnskapskonti", "netto_nok"])
    per_key = p.groupBy("fk_dim_statsregnskapskonti").agg(F.count(F.lit(1)).alias("_n"),
                                                         money_sum("netto_nok").alias("_sum"))
    dim = state_accounts.select("pk_dim_statsregnskapskonti", "kode").where(F.col("kode").isNotNull())
    per_code = (per_key.join(dim, per_key["fk_dim_statsregnskapskonti"] == dim["pk_dim_statsregnskapskonti"])
                .groupBy(F.col("kode").alias("_code")).agg(F.sum("_n").alias("_n"), money_sum("_sum").alias("_sum")))
    joined = codes.join(per_code, codes["statsregnskapskonto"] == per_code["_code"], "left")
    return joined.select("statsregnskapskonto", "usage_rows",
                         F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("postings"),
                         F.col("_sum").cast("decimal(28,2)").alias("posted_nok"))


def account_string_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_account_string_usage(read_table(spark, tables_dir, ACCOUNT_STRINGS), _postings(spark, tables_dir),
                                      read_table(spark, tables_dir, STATE_ACCOUNTS))


# -- Account-string quality ------------------------------------------------

# Each posting segment and the dimension table and column holding its members.
SEGMENT_DIMENSIONS = (
    ("artskonto", "dim_artskonti", "kode"),
    ("kostnadssted", "dim_kostnadssteder", "kostnadssted"),
    ("produkt", "dim_produkter", "kode"),
    ("oppgave", "dim_oppgaver", "kode"),
    ("felles", "dim_felles", "felles"),
)


def build_unknown_segment_codes(postings: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Segment codes of postings that are not members of their dimension in the posting's year.

    Postings are distinct rows; a NULL code is never a member. Codes are
    counted per (segment, year, code) before the membership check, so the
    anti join sees one row per code and year, not one per posting.
    """
    p = distinct_postings(postings, ["regnskapsdato", "netto_nok", *[s for s, _, _ in SEGMENT_DIMENSIONS]])
    codes = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).alias("code")) for s, _, _ in SEGMENT_DIMENSIONS])
    per_code = (p.select(F.year("regnskapsdato").cast("int").alias("ar"), "netto_nok", F.explode(codes).alias("_s"))
                .groupBy(F.col("_s.segment").alias("segment"), "ar", F.col("_s.code").alias("code"))
                .agg(F.count(F.lit(1)).alias("postings"), money_sum("netto_nok").alias("total_nok")))
    members = None
    for segment, table, column in SEGMENT_DIMENSIONS:
        m = dimensions[table].select(F.lit(segment).alias("_seg"), F.col("ar").alias("_ar"), F.col(column).alias("_code"))
        members = m if members is None else members.unionByName(m)
    members = members.where(F.col("_code").isNotNull()).distinct()
    cond = (F.col("segment") == F.col("_seg")) & (F.col("ar") == F.col("_ar")) & (F.col("code") == F.col("_code"))
    return per_code.join(members, cond, "left_anti")


def unknown_segment_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = {table: read_table(spark, tables_dir, table) for _, table, _ in SEGMENT_DIMENSIONS}
    return build_unknown_segment_codes(_postings(spark, tables_dir), dims)


def build_voucher_line_gaps(postings: DataFrame) -> DataFrame:
    """Vouchers whose line numbers do not run 1..n, each exactly once.

    Per voucher over distinct postings: the number of distinct line numbers,
    the first and last, and how many postings repeat a line number already
    used. Counted per (voucher, line) first, then per voucher, both partially
    aggregated before their shuffle.
    """
    p = distinct_postings(postings, ["bilag_id", "bilagslinje"])
    per_line = p.groupBy("bilag_id", "bilagslinje").agg(F.count(F.lit(1)).alias("_n"))
    per_voucher = per_line.groupBy("bilag_id").agg(
        F.count("bilagslinje").alias("lines"), F.min("bilagslinje").alias("first_line"),
        F.max("bilagslinje").alias("last_line"), (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated_lines"))
    gap = ((F.col("first_line") != 1) | (F.col("last_line") != F.col("lines")) | (F.col("repeated_lines") > 0)
           | F.col("first_line").isNull())
    return per_voucher.where(gap)


def voucher_line_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_voucher_line_gaps(_postings(spark, tables_dir))


def build_posting_id_reuse(postings: DataFrame) -> DataFrame:
    """Posting ids that carry more than one distinct row.

    Re-deliveries are exact copies, so an id with two different rows means
    a changed re-delivery or a reused id; staging would refuse it. Only ids
    that occur more than once can qualify, so they are found first with a
    count per id (a shuffle of ids only); whole rows are made distinct just
    for those ids and counted per id, with the load runs and amounts involved.
    """
    repeated = postings.groupBy("posting_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    candidates = postings.join(repeated.select("posting_id"), "posting_id", "left_semi")
    variants = candidates.distinct().groupBy("posting_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_set("_run_id")).alias("runs"),
        F.count_distinct("netto_nok").alias("distinct_amounts"))
    return variants.where(F.col("variants") > 1)


def posting_id_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_posting_id_reuse(_postings(spark, tables_dir))


def build_period_close_report(postings: DataFrame) -> DataFrame:
    """Late postings per period by whole weeks after the period closed.

    Uses the late postings (distinct rows loaded at or after their period's
    close): one row per (periodenavn, weeks_late) with how many postings
    and how much money arrived in that week after close, so the close day
    can be set where little still arrives.
    """
    late = build_late_postings(postings).withColumn("weeks_late", F.floor(F.col("days_late") / 7).cast("int"))
    return late.groupBy("periodenavn", "weeks_late").agg(
        F.count(F.lit(1)).alias("postings"), money_sum("netto_nok").alias("late_nok"))


def period_close_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_period_close_report(_postings(spark, tables_dir))
