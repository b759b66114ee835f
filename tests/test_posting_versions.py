"""Monthly refreshes of the posting table read each posting once."""

from __future__ import annotations

from pyspark.sql import functions as F

from kontora.plans.posting_versions import MONTH, loaded_in, refresh_months, stored_by_month


def test_a_refresh_reads_the_files_of_its_own_month_only(spark, scratch):
    postings = spark.range(60).select(
        F.col("id").alias("posting_id"), F.expr("timestamp_ntz '2023-12-31 23:59:59.999999' + make_interval(0, id % 3) + make_interval(0, 0, 0, 0, 0, 0, id % 2)").alias("loaded_at"))
    copied = postings.union(postings.where("posting_id < 7"))
    by_month = stored_by_month(copied, f"{scratch}/by_month")
    months = refresh_months(by_month)
    assert months == sorted({f"{r[0]:%Y-%m}" for r in postings.select("loaded_at").collect()}) and len(months) == 4
    found = {month: loaded_in(by_month, month) for month in months}
    for month, df in found.items():
        assert df.columns == postings.columns
        assert sorted(df.collect()) == sorted(r for r in postings.collect() if f"{r.loaded_at:%Y-%m}" == month)
        scan = next(n for n in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in n)
        assert f"PartitionFilters: [isnotnull({MONTH}" in scan and month in scan
