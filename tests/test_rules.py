"""Hand-built rows for the ledger export, member pruning and job-outcome rules."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from kontora.functions.jobs import parsed_body
from kontora.functions.keys import surrogate_key
from kontora.operators.joins import prune_unused_members, unused_members
from kontora.plans.runlogs import build_failure_digest, build_job_outcomes, build_job_status_parse, build_run_summary

POSTING_SCHEMA = ("posting_id bigint, periodenavn string, regnskapsdato date, fk_dim_statsregnskapskonti bigint, "
                  "artskonto string, kostnadssted string, produkt string, oppgave string, felles string, "
                  "er_bilagsposteringer int, netto_nok decimal(18,2)")
DIM_SCHEMA = "pk_dim_statsregnskapskonti bigint, kode string, post string"


def posting(pid, day, fk=1, art="1", cc="23", amount="10.00", flag=1, felles="000000", period=None):
    d = dt.date.fromisoformat(day)
    return (pid, period or day[:7], d, fk, art, cc, "P", "O", felles, flag, None if amount is None else D(amount))


def test_surrogate_key_is_md5_of_concatenation(spark):
    import hashlib

    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys == [hashlib.md5(b"ab").hexdigest(), None]


def test_pruning_keeps_used_and_null_codes(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "C")], "pk bigint, kode string")
    usage = spark.createDataFrame([("A",), ("A",), (None,), ("C",), ("X",)], "code string")
    kept = sorted(r["pk"] for r in prune_unused_members(dim, usage, "kode", "code").collect())
    assert kept == [1, 3, 4]
    unused = sorted(r["pk"] for r in unused_members(dim, usage, "kode", "code").collect())
    assert unused == [2]
    empty = spark.createDataFrame([], "code string")
    assert sorted(r["pk"] for r in prune_unused_members(dim, empty, "kode", "code").collect()) == [3]


RESPONSE_SCHEMA = ("response_id bigint, job_id string, job_name string, job_kind string, polled_at timestamp_ntz, "
                   "http_status int, body string")


def doc(status, result=None, job_id="j"):
    d = {"job_id": job_id, "status": status}
    if result is not None:
        d["job_result"] = result
    return json.dumps(d)


def build_log(*entries):
    return [{"level": lv, "code": c, "msg": m} for lv, c, m in entries]


def test_job_outcome_rules(spark):
    t0 = dt.datetime(2025, 1, 1, 3, 0)
    t1 = dt.datetime(2025, 1, 1, 3, 5)
    log = build_log(("warning", "W1", "careful"), ("error", "E047", "broke"), ("info", "E047", "done it"),
                    ("INFO", "Q007", "tested"), ("error", "X", None))
    # Status documents below are made up for the test.
    rows = [
        (1, "bad", "build", "transform", t0, 200, '{"job_id": "bad", "status": "done", "job_res'),
        (2, "err", "build", "transform", t0, 500, doc("error", {"error_message": "boom"})),
        (3, "run", "build", "transform", t0, 200, doc("running")),
        (4, "odd", "build", "transform", t0, 200, doc("DONE")),
        (5, "nost", "build", "transform", t0, 200, json.dumps({"job_id": "nost"})),
        (6, "load", "invoice", "load", t0, 200, doc("done", {"rows_loaded": 5})),
        (7, "exc", "build", "transform", t0, 200, doc("done", {"dbt_run_result": {"success": True, "exception": "kaboom"}})),
        (8, "fail", "build", "transform", t0, 200, doc("done", {"dbt_run_result": {"success": False, "exception": ""},
                                                                  "dbt_log": log})),
        (9, "nul", "build", "transform", t0, 200, doc("done", {"dbt_run_result": {"success": None}})),
        (10, "ok", "build", "transform", t0, 200, doc("done", {"dbt_run_result": {"success": True}, "dbt_log": log})),
        (11, "test", "test", "transform", t0, 200, doc("done", {"dbt_run_result": {"success": True}, "dbt_log": log})),
        (12, "late", "build", "transform", t1, 200, doc("done", {"dbt_run_result": {"success": True}, "dbt_log": []})),
        (13, "late", "build", "transform", t0, 200, doc("error", {"error_message": "older"})),
        (14, "tie", "build", "transform", t0, 200, doc("running")),
        (15, "tie", "build", "transform", t0, 200, doc("error", {"error_message": "newer id"})),
        (16, "esc", "build", "transform", t0, 200, '{"job_id": "esc", "status": "error", "job_result": '
                                                     '{"error_message": "m\\u00f8te"}}'),
    ]
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    got = {r["job_id"]: (r["outcome"], r["reason"]) for r in build_job_outcomes(df).collect()}
    assert got == {
        "bad": ("failed", "invalid response"),
        "err": ("failed", "boom"),
        "run": ("pending", None),
        "odd": ("pending", None),
        "nost": ("pending", None),
        "load": ("succeeded", None),
        "exc": ("failed", "kaboom"),
        "fail": ("failed", "careful\nbroke"),
        "nul": ("failed", ""),
        "ok": ("succeeded", "broke\ndone it"),
        "test": ("succeeded", "broke\ndone it\ntested"),
        "late": ("succeeded", ""),
        "tie": ("failed", "newer id"),
        "esc": ("failed", "møte"),
    }
    digests = {r["job_id"]: (r["digest"], r["n_messages"]) for r in build_failure_digest(df).collect()}
    assert digests == {"fail": ("careful\nbroke", 2), "nul": ("", 0)}
    summaries = {r["job_id"]: r["n_messages"] for r in build_run_summary(df).collect()}
    assert summaries == {"ok": 2, "test": 3, "late": 0}
    parsed = {r["response_id"]: r for r in build_job_status_parse(df).collect()}
    assert parsed[1]["valid_json"] is False and parsed[1]["status"] is None
    assert parsed[8]["success"] is False and parsed[8]["exception"] == ""
    assert [e["code"] for e in parsed[8]["log"]] == ["W1", "E047", "E047", "Q007", "X"]


def test_voucher_line_gaps_and_dimension_gaps(spark):
    from kontora.plans.dimensions import DIMENSION_CODES, build_dimension_validity_gaps
    from kontora.plans.postings import build_voucher_line_gaps

    # Voucher lines made up for the test: 1 is fine, 2 skips a line, 3 starts at 2, 4 repeats a line.
    rows = [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 2, 3), (5, 3, 2), (6, 4, 1), (7, 4, 1), (7, 4, 1)]
    postings = spark.createDataFrame(rows, "posting_id bigint, bilag_id bigint, bilagslinje int")
    got = {r["bilag_id"]: (r["lines"], r["first_line"], r["last_line"], r["repeated_lines"])
           for r in build_voucher_line_gaps(postings).collect()}
    assert got == {2: (2, 1, 3, 0), 3: (1, 2, 2, 0), 4: (1, 1, 1, 1)}

    empty = {t: spark.createDataFrame([], f"{c} string, ar int") for t, c in DIMENSION_CODES}
    empty["dim_artskonti"] = spark.createDataFrame(
        [("A", 2022), ("A", 2025), ("A", 2025), ("B", 2023), (None, 2024)], "kode string, ar int")
    gaps = sorted((r["dimension"], r["code"], r["missing_year"]) for r in build_dimension_validity_gaps(empty).collect())
    assert gaps == [("dim_artskonti", "A", 2023), ("dim_artskonti", "A", 2024)]


def test_posting_id_reuse_finds_changed_redeliveries(spark):
    from kontora.plans.postings import build_posting_id_reuse

    # Postings made up for the test: id 1 is an exact copy, id 2 came back with a new amount.
    rows = [(1, "r1", D("5.00")), (1, "r1", D("5.00")), (2, "r1", D("7.00")), (2, "r2", D("8.00")), (3, "r2", None)]
    df = spark.createDataFrame(rows, "posting_id bigint, _run_id string, netto_nok decimal(18,2)")
    got = [(r["posting_id"], r["variants"], r["runs"], r["distinct_amounts"]) for r in build_posting_id_reuse(df).collect()]
    assert got == [(2, 2, ["r1", "r2"], 2)]


def test_an_object_that_repeats_a_key_is_valid_and_its_last_value_counts(spark):
    bodies = ['{"status": "running", "status": "done"}', '{"status": "done"} x', '{"a": 1}{"status": "done"}', ' {"status": "done"}\n', "{", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    read = df.select("i", F.try_variant_get(parsed_body(F.col("body")), "$.status", "string").alias("status")).orderBy("i")
    assert [r.status for r in read.collect()] == ["done", None, None, "done", None, None]
