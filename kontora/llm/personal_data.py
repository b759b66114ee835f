"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score.

Mail addresses, IP addresses, payment cards (Luhn) and phone numbers that pass
their checks always count. Bank accounts (IBAN, mod 97), national numbers in
three groups and shorter card numbers are less certain: each starts with a score
of its own, raised when a word that belongs to it stands near, and counts from
``THRESHOLD`` on. Everything is a built-in SQL function on one row, so no data
moves between tasks.

Defined results: null text counts as empty and has no spans; ids and other
columns are carried as they are; repeated rows each give a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.spans import all_matches, characters, digits_of, joined_spans, match_spans
from kontora.sources.tables import read_table

# Possessive repeats and a look behind keep long runs of one kind of character cheap; they match what plain repeats would.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "short_card": r"(?<![0-9 -])[0-9](?:[ -]?[0-9]){12,14}+(?![0-9])",
}
CERTAIN = ("email", "ip", "card", "phone")
#: Score without and the words that raise it by ``CONTEXT_BONUS`` when they stand within ``CONTEXT_CHARS`` characters.
SCORES = {"iban": 0.8, "national_id": 0.3, "short_card": 0.3}
CONTEXT = {
    "iban": r"(?i)\b(iban|bank|account|konto|cuenta|compte)\b",
    "national_id": r"(?i)\b(ssn|social security|national id|personnummer)\b",
    "short_card": r"(?i)\b(card|visa|amex|credit|karte|tarjeta|carte)\b",
}
CONTEXT_BONUS = 0.4
CONTEXT_CHARS = 40
THRESHOLD = 0.6


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` carry a right Luhn check digit."""
    doubled = F.transform(characters(F.reverse(digits_of(value)), lambda c: c.cast("int")),
                          lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an IBAN, spaces aside, carries right check digits."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, F.lit(1), F.lit(4)))
    numbers = characters(turned, lambda c: F.when(F.ascii(c) >= 65, F.ascii(c) - 55).otherwise(F.ascii(c) - 48))
    return F.aggregate(numbers, F.lit(0), lambda a, x: (a * F.when(x > 9, 100).otherwise(10) + x) % 97) == 1


def _digits_between(value: Column, least: int, most: int) -> Column:
    return F.length(digits_of(value)).between(least, most)


CHECKS = {
    "ip": lambda v: F.regexp_like(v, F.lit(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}$")),
    "card": lambda v: _digits_between(v, 16, 19) & passes_luhn(v),
    "phone": lambda v: _digits_between(v, 8, 15),
    "iban": passes_mod97,
    "short_card": passes_luhn,
}


def _checked(kind: str) -> Column:
    """Spans of ``kind`` that pass its check."""
    check = CHECKS.get(kind)
    return F.filter(F.col(kind), lambda s: check(s["value"])) if check else F.col(kind)


def _scored(text: Column, kind: str, spans: Column) -> Column:
    """Spans of ``kind`` as (rank, start, end, kind, score)."""
    rank = list(PATTERNS).index(kind)

    def one(s: Column) -> Column:
        score = F.lit(1.0)
        if kind in SCORES:
            begin = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
            near = F.substring(text, (begin + 1).cast("int"), (s["end"] - begin + CONTEXT_CHARS).cast("int"))
            score = F.lit(SCORES[kind]) + F.when(F.regexp_like(near, F.lit(CONTEXT[kind])), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), score.alias("score"))

    return F.transform(spans, one)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``findings``, an array of (rank, start, end, kind, score) by kind and start."""
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = rows.select("doc_id", "text", *(all_matches(F.col("text"), p).alias(k) for k, p in PATTERNS.items()))
    placed = found.select("doc_id", "text", *(match_spans(F.col("text"), p, F.col(k)).alias(k) for k, p in PATTERNS.items()))
    kept = [_scored(F.col("text"), k, _checked(k)) for k in PATTERNS]
    findings = F.array_sort(F.filter(F.concat(*kept), lambda s: s["score"] >= THRESHOLD))
    # Most documents have no match at all, and need no more than the patterns.
    any_match = reduce(lambda a, b: a | b, (F.size(k) > 0 for k in PATTERNS))
    kind = "array<struct<rank:int,start:bigint,end:bigint,kind:string,score:double>>"
    return placed.select("doc_id", F.when(any_match, findings).otherwise(F.array().cast(kind)).alias("findings"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every text of the ``documents`` table."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    certain = F.filter("findings", lambda s: s["rank"] < len(CERTAIN))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, CERTAIN), F.sha2(joined_spans(certain).cast("binary"), 256).alias("base_sha256"), joined_spans(F.col("findings")).alias("spans"))
