"""The star schema: which member a code means on a day, and what a failed build leaves in place."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kontora.operators.validity import member_on, members_by_code
from kontora.plans import reporting_star
from kontora.plans.reporting_star import DIMENSIONS, TARGETS, BrokenRelease, build_reporting_star, check_star, release_star, reporting_star_build
from kontora.sources.snapshots import TableSet
from kontora.sources.tables import POSTINGS, read_table

from .test_plans import plan_text

DAY = dt.date


def test_the_latest_valid_member_counts(spark):
    dimension = spark.createDataFrame([
        (1, "a", None, DAY(2022, 12, 31)), (2, "a", DAY(2022, 6, 1), None), (3, "a", DAY(2022, 6, 1), DAY(2022, 6, 30)),
        (3, "a", DAY(2022, 6, 1), DAY(2022, 6, 30)), (4, None, None, None), (None, "a", None, None), (5, "b", None, None),
    ], "pk long, code string, since date, until date")
    asked = [("a", DAY(2022, 5, 31), 1), ("a", DAY(2022, 6, 1), 3), ("a", DAY(2022, 6, 30), 3), ("a", DAY(2022, 7, 1), 2), ("a", None, -1),
             ("b", DAY(1900, 1, 1), 5), ("A", DAY(2022, 6, 1), -1), (None, DAY(2022, 6, 1), -1)]
    rows = spark.createDataFrame(asked, "own string, day date, wanted long")
    found = rows.join(members_by_code(dimension, "pk", "code", "since", "until"), F.col("own") == F.col("code"), "left")
    assert found.where(member_on(F.col("members"), F.col("day")) != F.col("wanted")).collect() == []
    assert found.count() == len(asked)


def test_lookups_shuffle_no_postings_beyond_the_removal_of_repeats(spark, sf_small):
    dimensions = {name: read_table(spark, sf_small, name) for name in DIMENSIONS}
    plan = plan_text(build_reporting_star(read_table(spark, sf_small, POSTINGS), dimensions)).split("\n\n")[0]
    assert plan.count("BroadcastHashJoin") == 6 and "SortMergeJoin" not in plan
    assert "tekst" not in plan


def test_a_failed_target_keeps_its_release_and_stops_the_next(spark, sf_small, scratch, monkeypatch):
    first = reporting_star_build(spark, sf_small, scratch).count()
    monkeypatch.setattr(reporting_star, "build_reporting_star", lambda postings, dimensions: build_reporting_star(postings, dimensions).limit(5))
    with pytest.raises(BrokenRelease):
        reporting_star_build(spark, sf_small, scratch)
    for target in TARGETS:
        tables = TableSet(spark, f"{scratch}/{target}")
        assert tables.current().number == 1
        assert tables.read_from(tables.current(), POSTINGS).count() == first


def test_unknown_keys_and_doubled_postings_are_refused(spark, sf_small, scratch):
    postings = read_table(spark, sf_small, POSTINGS)
    dimensions = {name: read_table(spark, sf_small, name) for name in DIMENSIONS}
    tables = TableSet(spark, scratch)
    star = tables.read_from(release_star(tables, postings, dimensions), POSTINGS)
    check_star(star, postings, dimensions)
    for wrong in (star.unionByName(star.limit(1)), star.withColumn("fk_dim_felles", F.lit(1).cast("long"))):
        with pytest.raises(BrokenRelease):
            check_star(wrong, postings, dimensions)
