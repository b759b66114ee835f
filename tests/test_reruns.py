"""Writing jobs run twice on one target; status bodies that are not one JSON object."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kontora.functions.jobs import parsed_body
from kontora.plans import maintenance, planning, quality


def test_check_results_are_appended_on_every_run(spark, sf_small, scratch):
    history = os.path.join(scratch, "history")
    first = quality.posting_data_tests(spark, sf_small, history).count()
    quality.posting_data_tests(spark, sf_small, history)
    assert spark.read.parquet(history).count() == 2 * first


def test_plan_deliveries_merge_into_the_current_plan(spark, sf_small, scratch):
    # Delivered later than all others, with amounts made up for the test.
    folder, target = os.path.join(scratch, "later"), os.path.join(scratch, "plan")
    before = planning.plan_lines_upsert(spark, sf_small, target)
    lines = spark.read.parquet(f"{sf_small}/plan_linjer.parquet").join(before.select("linje_id").orderBy("linje_id").limit(3), "linje_id", "left_semi")
    lines.withColumn("belop", F.lit("1.25")).withColumn("loaded_at", F.expr("loaded_at + interval 9 years")).write.parquet(f"{folder}/plan_linjer.parquet")
    after = planning.plan_lines_upsert(spark, folder, target)
    assert after.count() == before.count()
    assert after.join(lines.select("linje_id"), "linje_id").where("belop_nok = 1.25").count() == 3


def test_plan_lines_land_twice(spark, sf_small, scratch):
    target = os.path.join(scratch, "lines")
    assert planning.plan_lines_ingest(spark, sf_small, target).count() == planning.plan_lines_ingest(spark, sf_small, target).count() > 0


def test_extracts_join_tables(spark, sf_small):
    query = "SELECT d.post, count(*) n FROM fak_kontanthovedbok p JOIN dim_statsregnskapskonti d ON p.fk_dim_statsregnskapskonti = d.pk_dim_statsregnskapskonti GROUP BY d.post"
    assert maintenance.sql_extract(spark, sf_small, query).count() > 1


def test_only_single_objects_are_valid_bodies(spark):
    # Broken status documents, made up for the test.
    bodies = {'{"status":"done"}': True, ' {"status":"done"}\n': True, '{"status":"done"}{"x":1}': False, '{"status":"done"} junk}': False,
              '{"status":"done"},{"x":1}': False, '{"status":"done"}] }': False, '{"status":"do': False, "[1]": False, "": False}
    table = spark.createDataFrame([(b,) for b in [*bodies, None]], "body string").withColumn("v", parsed_body(F.col("body")))
    got = {r["body"]: r["status"] for r in table.select("body", F.try_variant_get("v", "$.status", "string").alias("status")).collect()}
    assert got == {b: "done" if ok else None for b, ok in bodies.items()} | {None: None}
