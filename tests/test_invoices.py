"""Delivered extracts: what counts as a record, what a reload replaces, and how order balances follow corrections.
All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kontora.plans.invoices import build_purchase_order_balance, land_invoice_lines, landed_invoice_lines, typed_invoice_lines

SCHEMA = "leveranse_id bigint, kilde string, filnavn string, innhold string, loaded_at timestamp_ntz, _run_id string"
DAY = dt.datetime(2025, 1, 1)


def delivered(spark, rows: list[tuple[str, str | None]], run: str = "a", first: int = 1, day: int = 0):
    return spark.createDataFrame([(first + i, kind, "f", text, DAY + dt.timedelta(day), run) for i, (kind, text) in enumerate(rows)], SCHEMA)


def test_each_line_is_a_record_or_has_a_reason(spark):
    texts = [
        ('{"fakturanr": "F\\u00f81", "belop": " 12,5 ", "dato": "2024-02-29"}', None),
        (' {"fakturanr": null} \n', None),
        ('{"belop": "1,234.50 kr", "dato": "no date"}', "invalid amount"),
        ('{"belop": "1", "dato": "2023-02-29"}', "invalid date"),
        ('{"dato": "2023-2-9"}', "invalid date"),
        ('{"belop": ""}', "invalid amount"),
        ('{"fakturanr": "1"', "invalid json"), ('{"a": "1"} {"b": "2"}', "invalid json"), ("[1]", "invalid json"), ("", "invalid json"), (None, "invalid json"),
    ]
    rows = typed_invoice_lines(delivered(spark, [("invoice", t) for t, _ in texts])).orderBy("leveranse_id").collect()
    assert [r["reason"] for r in rows] == [reason for _, reason in texts]
    assert (rows[0]["fakturanr"], rows[0]["belop_nok"], rows[0]["dato"]) == ("Fø1", Decimal("12.50"), dt.date(2024, 2, 29))


def test_a_reload_replaces_its_run_only(spark, scratch):
    assert landed_invoice_lines(spark, scratch) is None
    land_invoice_lines(delivered(spark, [("invoice", "{}"), ("invoice", "junk")], "a"), scratch)
    land_invoice_lines(delivered(spark, [("invoice", "{}")], "b", 10), scratch)

    def ids() -> list[list[int]]:
        return [sorted(r["leveranse_id"] for r in part.collect()) for part in landed_invoice_lines(spark, scratch)]

    assert ids() == [[1, 10], [2]]
    land_invoice_lines(delivered(spark, [("invoice", "{}")], "a", 5), scratch)
    assert ids() == [[5, 10], []]
    land_invoice_lines(delivered(spark, []), scratch, ["b"])
    assert ids() == [[5], []]


def test_a_corrected_invoice_counts_under_its_latest_order(spark):
    first = delivered(spark, [
        ("invoice_poheader", '{"ordrenr": "1", "leverandor": "L"}'), ("invoice_polines", '{"ordrenr": "1", "linjenr": "1", "belop": "100"}'),
        ("invoice_polines", '{"ordrenr": "1", "linjenr": "2", "belop": "50.5"}'), ("invoice", '{"fakturanr": "f", "ordrenr": "1", "belop": "70"}'),
        ("invoice", '{"ordrenr": "1", "belop": "999"}'), ("invoice", '{"fakturanr": "g", "ordrenr": "1"}'), ("invoice_ko", '{"fakturanr": "f", "ordrenr": "3", "belop": "5"}'),
    ])
    later = delivered(spark, [("invoice", '{"fakturanr": "f", "ordrenr": "2", "belop": "80"}')], "b", 20, 1)
    found = build_purchase_order_balance(typed_invoice_lines(first.unionByName(later)))
    assert sorted(tuple(map(str, r)) for r in found.collect()) == [("1", "L", "150.50", "1", "0.00", "150.50"), ("2", "None", "0.00", "1", "80.00", "-80.00")]
