"""Invoice checks, commitments and named suppliers against plain loops over the same records, on the tables and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kontora.plans.commitments import available_budget, build_commitments
from kontora.plans.invoice_checks import build_invoice_coding_check, build_possible_double_invoices
from kontora.plans.invoices import build_purchase_order_balance, readable_records
from kontora.plans.suppliers import build_voucher_suppliers
from kontora.sources.tables import COST_CENTRES, NATURAL_ACCOUNTS, POSTINGS, read_table

RECORDS = ("leveranse_id long, kilde string, fakturanr string, ordrenr string, linjenr string, leverandor string, dato date, belop_nok decimal(18,2), "
           "kostnadssted string, artskonto string, loaded_at timestamp_ntz, _run_id string")
LOADED = dt.datetime(2025, 1, 1)


def record(number: int, kind: str, nok: str | None = None, day: dt.date | None = None, later: int = 0, **fields: str) -> tuple:
    texts = [fields.get(name) for name in ("fakturanr", "ordrenr", "linjenr", "leverandor")]
    return (number, kind, *texts, day, nok and Decimal(nok), fields.get("kostnadssted"), fields.get("artskonto"), LOADED + dt.timedelta(later), "r")


def latest(records: list, keys: dict[str, tuple[str, ...]]) -> list:
    found = {}
    for r in sorted(records, key=lambda r: (r["loaded_at"], r["leveranse_id"])):
        key = tuple(r[k] for k in keys.get(r["kilde"], ()))
        if key and None not in key:
            found[r["kilde"], key] = r
    return list(found.values())


def odd_invoices() -> list[tuple]:
    day = dt.date(2024, 1, 31)
    return [
        record(1, "invoice", "100.00", day, fakturanr="a", leverandor="L AS"), record(2, "invoice", "100.99", day, fakturanr="b", leverandor=" l as\n"),
        record(3, "invoice", "99.99", day + dt.timedelta(30), fakturanr="c", leverandor="l as"), record(4, "invoice", "101.00", day + dt.timedelta(31), fakturanr="d", leverandor="L AS"),
        record(5, "invoice", "0.00", day, fakturanr="e", leverandor="L AS"), record(6, "invoice", None, day, fakturanr="f", leverandor="L AS"),
        record(7, "invoice", "100", None, fakturanr="g", leverandor="L AS"), record(8, "invoice", "100", day, fakturanr="h"),
        record(9, "invoice", "100.00", day, 1, fakturanr="a", leverandor="L AS"), record(10, "invoice", "100", day, leverandor="L AS"),
        record(11, "invoice", "0.50", dt.date(1969, 12, 31), fakturanr="i", leverandor="M"), record(12, "invoice", "1.49", dt.date(1970, 1, 2), fakturanr="j", leverandor="M"),
        record(13, "invoice_ko", "60", fakturanr="a", linjenr="1", kostnadssted="1", artskonto="x"), record(14, "invoice_ko", None, fakturanr="a", linjenr="2", kostnadssted="1", artskonto="y"),
        record(15, "invoice_ko", "1", fakturanr="a", linjenr="3", artskonto="x"), record(16, "invoice_ko", "5", fakturanr="z", linjenr="1", kostnadssted="1", artskonto="x"),
        record(17, "invoice_ko", "5", fakturanr="g", linjenr="1"), record(18, "invoice_ko", "7", fakturanr="a"),
    ]


@pytest.fixture(params=["tables", "odd rows alone"])
def records(request, spark, sf_mid):
    odd = spark.createDataFrame(odd_invoices(), RECORDS)
    return readable_records(spark, sf_mid).unionByName(odd) if request.param == "tables" else odd


def test_possible_double_invoices(records):
    invoices = [r for r in latest(records.collect(), {"invoice": ("fakturanr",)}) if r["leverandor"] is not None and r["dato"] and r["belop_nok"] and r["belop_nok"] > 0]
    wanted = set()
    for a, b in combinations(sorted(invoices, key=lambda r: (r["dato"], r["fakturanr"].encode())), 2):
        days = (b["dato"] - a["dato"]).days
        if a["leverandor"].strip().lower() == b["leverandor"].strip().lower() and abs(a["belop_nok"] - b["belop_nok"]) < 1 and days <= 30:
            wanted.add((a["fakturanr"], b["fakturanr"], a["leverandor"], a["belop_nok"], b["belop_nok"], days))
    found = [tuple(r) for r in build_possible_double_invoices(records).collect()]
    assert wanted and len(found) == len(wanted) and set(found) == wanted


def test_invoice_coding_check(spark, sf_mid, records):
    centres, accounts = read_table(spark, sf_mid, COST_CENTRES), read_table(spark, sf_mid, NATURAL_ACCOUNTS)
    centres = centres.select("kostnadssted", "ar").union(spark.createDataFrame([("1", 2024), ("1", 2024), (None, 2024)], "kostnadssted string, ar int"))
    accounts = accounts.select("kode", "ar").union(spark.createDataFrame([("x", 2024), ("y", 2023), (None, 2024)], "kode string, ar int"))
    known = [{tuple(r) for r in table.collect() if r[0] is not None} for table in (centres, accounts)]
    invoices, lines = {}, defaultdict(list)
    for r in latest(records.collect(), {"invoice": ("fakturanr",), "invoice_ko": ("fakturanr", "linjenr")}):
        if r["kilde"] == "invoice":
            invoices[r["fakturanr"]] = r
        else:
            lines[r["fakturanr"]].append(r)
    wanted = set()
    for number in {*invoices, *lines}:
        day, nok = (invoices[number]["dato"], invoices[number]["belop_nok"]) if number in invoices else (None, None)
        coded = sum((r["belop_nok"] or Decimal(0) for r in lines[number]), Decimal(0))
        invalid = day and sum((r["kostnadssted"], day.year) not in known[0] or (r["artskonto"], day.year) not in known[1] for r in lines[number])
        wanted.add((number, day, nok, len(lines[number]), coded, None if nok is None else nok - coded, invalid))
    found = [tuple(r) for r in build_invoice_coding_check(records, centres, accounts).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_commitments_add_up_to_what_open_orders_leave(spark, sf_mid):
    records = readable_records(spark, sf_mid)
    open_ = build_purchase_order_balance(records).where("ordered_nok > 0 and remaining_nok > 0").agg(F.sum("remaining_nok")).first()[0]
    assert open_ > 0
    assert build_commitments(records).agg(F.sum("committed_nok")).first()[0] == pytest.approx(float(open_))
    assert available_budget(spark, sf_mid).agg(F.sum("committed_nok")).first()[0] == pytest.approx(float(open_))


def test_an_open_order_is_shared_by_its_lines(spark):
    rows = [
        record(1, "invoice_polines", "30", ordrenr="o", linjenr="1", kostnadssted="a"), record(2, "invoice_polines", "60", ordrenr="o", linjenr="2", kostnadssted="b"),
        record(3, "invoice_polines", "10", ordrenr="o", linjenr="3"), record(4, "invoice_polines", None, ordrenr="o", linjenr="4", kostnadssted="c"),
        record(5, "invoice", "50", fakturanr="f", ordrenr="o"), record(6, "invoice_polines", "5", ordrenr="p", linjenr="1", kostnadssted="a"), record(7, "invoice", "5", fakturanr="g", ordrenr="p"),
    ]
    found = build_commitments(spark.createDataFrame(rows, RECORDS)).collect()
    assert {(r["ordrenr"], r["kostnadssted"], r["committed_nok"]) for r in found} == {("o", "a", 15.0), ("o", "b", 30.0), ("o", None, 5.0), ("o", "c", 0.0)}


def named_suppliers(postings: list, names: list[str | None]) -> set[tuple]:
    def plain(text: str) -> str:
        return re.sub(r"[ \t\n\v\f\r]+", " ", text.strip(" \t\n\v\f\r").lower())

    found = defaultdict(set)
    for name in {plain(n) for n in names if n} - {""}:
        for r in postings:
            text = plain(r["tekst"] or "")
            at = text.find(name)
            while at >= 0:
                around = text[max(at - 1, 0): at] + text[at + len(name): at + len(name) + 1]
                if not any(c.isalnum() for c in around):
                    found[r["bilag_id"], name].add((r["posting_id"], r["netto_nok"]))
                    break
                at = text.find(name, at + 1)
    return {(*key, len(lines), sum((nok or Decimal(0) for _, nok in lines), Decimal(0))) for key, lines in found.items()}


def test_suppliers_named_by_the_tables(spark, sf_small):
    postings, records = read_table(spark, sf_small, POSTINGS), readable_records(spark, sf_small)
    found = [tuple(r) for r in build_voucher_suppliers(postings, records).collect()]
    wanted = named_suppliers(postings.where("er_bilagsposteringer = 1").collect(), [r[0] for r in records.select("leverandor").distinct().collect()])
    assert wanted and len(found) == len(wanted) and set(found) == wanted


def test_suppliers_named_by_odd_texts(spark):
    names = ["Ås  Bygg", "Bygg", "A.B (x)", '"Lager" AS', "&&", "", None, " \n", "bygg as oslo", r"c\E d", "$1"]
    texts = ["ås\tbygg as", "ÅS BYGG, bygg", "åsbygg", "bygg as oslo1 bygg as oslo", "xa.b (x) a.b (x)", "a-b (x)", 'ny "lager" as', "x && y", "&&&", None, "", "byggås bygg2", r"C\e d", "for $1"]
    rows = [(i, i // 3, 1, text, Decimal(i) if i % 2 else None) for i, text in enumerate(texts)]
    postings = spark.createDataFrame([*rows, rows[0], (99, 0, 0, "bygg", Decimal(1))], "posting_id long, bilag_id long, er_bilagsposteringer int, tekst string, netto_nok decimal(18,2)")
    found = [tuple(r) for r in build_voucher_suppliers(postings, spark.createDataFrame([(n,) for n in names], "leverandor string")).collect()]
    wanted = named_suppliers(postings.where("er_bilagsposteringer = 1").collect(), names)
    assert len(found) == len(wanted) and set(found) == wanted
