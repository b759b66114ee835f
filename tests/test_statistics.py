"""Approximate jobs stay within their promised error of a brute-force answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from kontora.plans.postings import (
    build_approx_amount_quantiles, build_approx_distinct_account_strings, build_heavy_cost_centres,
)
from kontora.sources.tables import POSTINGS, read_table


def test_distinct_estimate_within_five_percent(spark, sf_mid):
    postings = read_table(spark, sf_mid, POSTINGS)
    est = {r[0]: r[1] for r in build_approx_distinct_account_strings(postings).collect()}
    p = postings.where(F.col("er_bilagsposteringer") == 1).toPandas()
    p = p.fillna({"artskonto": "\0", "felles": "\0"})
    exact = p.groupby("periodenavn")[["artskonto", "kostnadssted", "produkt", "oppgave", "felles"]].apply(
        lambda g: len(g.drop_duplicates()))
    assert set(est) == set(exact.index)
    for period, n in exact.items():
        assert abs(est[period] - n) <= 0.05 * n


def test_quantiles_are_amounts_of_the_right_rank(spark, sf_mid):
    postings = read_table(spark, sf_mid, POSTINGS)
    got = {r["ar"]: r for r in build_approx_amount_quantiles(postings).collect()}
    p = postings.where(F.col("er_bilagsposteringer") == 1).dropDuplicates(["posting_id"]).toPandas()
    p = p[p.netto_nok.notna()]
    p["ar"] = p.regnskapsdato.map(lambda d: d.year)
    for year, g in p.groupby("ar"):
        values = sorted(g.netto_nok)
        n = len(values)
        for q, col in ((0.5, "p50_nok"), (0.9, "p90_nok"), (0.99, "p99_nok")):
            v = got[year][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any((q - 0.01) * n <= r <= (q + 0.01) * n for r in ranks)


def test_heavy_cost_centres_bounds(spark, sf_mid):
    postings = read_table(spark, sf_mid, POSTINGS)
    got = {r[0]: r[1] for r in build_heavy_cost_centres(postings).collect()}
    counts = postings.groupBy("kostnadssted").count().toPandas()
    n = int(counts["count"].sum())
    for cc, c in zip(counts.kostnadssted, counts["count"]):
        if c >= 0.01 * n:
            assert cc in got and abs(got[cc] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert cc not in got


def test_flaky_checks_count_flips_across_slices(spark):
    import datetime as dt

    from kontora.plans.quality import build_flaky_checks

    # Results made up for the test: one check with many runs, cut into many slices.
    statuses = ["pass", "FAIL", " error ", "pass", "warn", "fail", "pass", "pass", "fail", "pass"] * 7
    rows = [(i, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), "t", "c", None, s, None, None)
            for i, s in enumerate(statuses)]
    rows += [(1000 + i, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), "t", "steady", "col", "pass", 0, None)
             for i in range(20)]
    df = spark.createDataFrame(rows, "result_id bigint, run_at timestamp_ntz, table_name string, check_name string, "
                                     "column_name string, status string, failures bigint, alert_sent_at timestamp_ntz")
    failing = [s.strip().lower() in ("fail", "error") for s in statuses]
    expected = sum(a != b for a, b in zip(failing, failing[1:]))
    for parts in (1, 3, 16):
        got = {(r["check_name"]): (r["runs"], r["flips"]) for r in build_flaky_checks(df, partitions=parts).collect()}
        assert got == {"c": (len(statuses), expected)}


def test_spend_forecast_matches_least_squares(spark, sf_mid):
    import numpy as np

    from kontora.plans.planning import build_spend_forecast

    postings = read_table(spark, sf_mid, POSTINGS)
    got = {r["kostnadssted"]: (r["quarter"], float(r["forecast_nok"])) for r in build_spend_forecast(postings).collect()}
    p = postings.where(F.col("er_bilagsposteringer") == 1).dropDuplicates(["posting_id"]).toPandas()
    p["q"] = p.regnskapsdato.map(lambda d: d.year * 4 + (d.month - 1) // 3)
    p["amt"] = p.netto_nok.map(lambda v: float(v) if v is not None else 0.0)
    target = int(p.q.max()) + 1
    window = p[(p.q > target - 5) & (p.q <= target - 1)]
    expected = {}
    for cc in p.kostnadssted.unique():
        g = window[window.kostnadssted == cc]
        y = [g[g.q == q].amt.sum() for q in range(target - 4, target)]
        slope, intercept = np.polyfit([1, 2, 3, 4], y, 1)
        expected[cc] = slope * 5 + intercept
    assert set(got) == set(expected)
    label = f"{target // 4}-Q{target % 4 + 1}"
    for cc, value in expected.items():
        assert got[cc][0] == label
        assert abs(got[cc][1] - value) <= 0.011 + 1e-9 * abs(value)
