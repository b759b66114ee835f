"""Secrets in text: known forms, and tokens that a battery of randomness tests singles out.

Assignments to names such as ``password``, access keys and long hexadecimal
strings count by their form. Any other token of 20 or more characters is tested:
its encoding is inferred from its characters, then chi-squared uniformity over
that alphabet, runs above and below its middle and serial correlation are
compared with what random characters give. Two Benjamini-Hochberg controls, each by class
of lengths over all tokens of the corpus, decide:

- The battery gives the probability that random characters deviate as much as the token. Tokens
  that deviate significantly are ordinary text; less than ``FALSE_DISMISSALS`` of those set
  aside are expected to be random.
- How unlikely ordinary text would give the token is bounded by a likelihood ratio, which falls with
  its length. Of the tokens reported, less than ``FALSE_DISCOVERIES`` are expected to be ordinary.

The work grows in proportion to the length of a token.

Only built-in SQL functions run. Defined results: null text counts as empty and has no
spans; repeated rows each give a row; columns other than id and text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.spans import all_matches, characters, joined_spans, match_spans
from kontora.llm.stored import stored
from kontora.sources.tables import read_table

PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"[0-9a-f]{16,}+",
    "random": r"[A-Za-z0-9+/_-]{20,}+=*",
}
KNOWN = ("assign", "access", "hex")
LEAST_VALUE = 12
#: Alphabets in order of their symbols' values; the first that holds all characters of a token is its encoding.
ENCODINGS = {
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: How often ordinary text has one character of each class; all characters together make 1.
TEXT_CHARACTERS = {"[etaoinshr]": 0.07, "[bcdfgjklmpquvwxyz]": 0.017, "[A-Z]": 0.0012, "[0-9]": 0.0025, "[+/]": 0.004}
FALSE_DISCOVERIES = 0.01
FALSE_DISMISSALS = 0.001
#: Deviations from randomness are counted in tenths of a standard deviation up to this one.
MOST_DEVIATION = 100
#: Strengths of evidence (-10 log10 of the bound) are counted in whole steps up to this one.
MOST_STRENGTH = 600
FOUND = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _tested(spans: Column) -> Column:
    """Tokens with the length class, the strength of the evidence against ordinary text and the largest deviation from randomness."""

    def plain(s: Column) -> Column:
        token = F.translate(F.rtrim(s["value"], F.lit("=")), "-_", "+/")
        size = F.lit(64)
        alphabet = F.lit(ENCODINGS[""])
        for form, symbols in list(ENCODINGS.items())[-2::-1]:
            fits = F.regexp_like(token, F.lit(form))
            size, alphabet = F.when(fits, len(symbols)).otherwise(size), F.when(fits, symbols).otherwise(alphabet)
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), token.alias("token"), size.alias("size"), alphabet.alias("alphabet"),
                        F.length(token).cast("double").alias("n"))

    def measured(t: Column) -> Column:
        token, n, size = t["token"], t["n"], t["size"]
        squares = _sum(characters(t["alphabet"], lambda c: F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0))))
        values = characters(token, lambda c: (F.instr(t["alphabet"], c) - 1).cast("double"))
        ratio = -n * F.ln(size)
        for form, share in TEXT_CHARACTERS.items():
            ratio -= F.regexp_count(token, F.lit(form)) * math.log(share)
        return F.struct(t["start"].alias("start"), t["end"].alias("end"), n.alias("n"), size.alias("size"), squares.alias("squares"), values.alias("values"),
                        (_sum(values) / n).alias("mean"), ratio.alias("ratio"))

    def judged(m: Column) -> Column:
        n, size, values, mean = m["n"], m["size"], m["values"], m["mean"]
        free = size - 1
        chi = F.greatest(size * m["squares"] / n - n, F.lit(0.0))
        uniform = (F.pow(chi / free, F.lit(1 / 3)) - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free))
        high = _sum(F.transform(values, lambda v: F.when(v >= size / 2, 1.0).otherwise(0.0)))
        nexts = F.slice(values, F.lit(2), F.size(values))
        pairs = F.slice(values, F.lit(1), F.size(values) - 1)
        runs = 1 + _sum(F.zip_with(pairs, nexts, lambda a, b: F.when((a >= size / 2) != (b >= size / 2), 1.0).otherwise(0.0)))
        both = 2 * high * (n - high)
        spread = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
        order = (runs - both / n - 1) / spread
        variance = _sum(F.transform(values, lambda v: (v - mean) * (v - mean)))
        serial = F.sqrt(n) * _sum(F.zip_with(pairs, nexts, lambda a, b: (a - mean) * (b - mean))) / F.greatest(variance, F.lit(1e-9))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), F.floor(F.log2(n)).cast("int").alias("length_class"),
                        F.greatest(F.lit(0), F.least(F.lit(MOST_STRENGTH), F.floor(m["ratio"] * (10 / math.log(10))))).cast("int").alias("strength"),
                        F.least(F.lit(MOST_DEVIATION), F.floor(10 * F.greatest(F.abs(uniform), F.abs(order), F.abs(serial)))).cast("int").alias("deviation"))

    return F.transform(F.transform(F.transform(spans, plain), measured), judged)


def _thresholds(tokens: DataFrame, measure: str, probability: Callable[[int], float], share: float) -> dict[int, int]:
    """For each class of lengths the least value of ``measure`` that is significant, by Benjamini and Hochberg; classes without any are left out.

    The tokens are counted by value first, which leaves a bounded number of rows.
    """
    counts: dict[int, dict[int, int]] = {}
    for row in tokens.groupBy("length_class", F.col(measure).alias("value")).agg(F.count(F.lit(1)).alias("n")).collect():
        counts.setdefault(row["length_class"], {})[row["value"]] = row["n"]
    found = {}
    for length, by_value in counts.items():
        rank, every = 0, sum(by_value.values())
        for value in sorted(by_value, reverse=True):
            rank += by_value[value]
            if probability(value) <= share * rank / every:
                found[length] = value
    return found


def _limit(thresholds: dict[int, int], token: Column, otherwise: int) -> Column:
    pairs = F.create_map(*(F.lit(x) for pair in (thresholds or {-1: 0}).items() for x in pair))
    return F.coalesce(F.try_element_at(pairs, token["length_class"]), F.lit(otherwise))


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``findings``, an array of (start, rank, end, kind) by start."""
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    matched = rows.select("doc_id", "text", *(all_matches(F.col("text"), p).alias(k) for k, p in PATTERNS.items()))
    placed = matched.select("doc_id", *(match_spans(F.col("text"), p, F.col(k)).alias(k) for k, p in PATTERNS.items()))
    long_value = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], PATTERNS["assign"], 2)) >= LEAST_VALUE)

    def finding(kind: str, spans: Column) -> Column:
        rank = list(PATTERNS).index(kind)
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    known = F.concat(finding("assign", long_value), finding("access", F.col("access")), finding("hex", F.col("hex")))
    tested = F.when(F.size("random") > 0, _tested(F.col("random")))
    scanned = stored(placed.select("doc_id", known.cast(FOUND).alias("known"), tested.alias("tokens")), "scanned-tokens")

    tokens = scanned.select(F.explode("tokens").alias("t")).select("t.*")
    # Under ordinary text a strength of s has a probability of at most 10 ** (-s / 10); under random characters one of three tests deviates by d / 10 with this one.
    least_strength = _thresholds(tokens, "strength", lambda s: 10 ** (-s / 10), FALSE_DISCOVERIES)
    least_deviation = _thresholds(tokens, "deviation", lambda d: min(1.0, 3 * math.erfc(d / 10 / math.sqrt(2))), FALSE_DISMISSALS)
    secret = F.filter("tokens", lambda t: (t["deviation"] < _limit(least_deviation, t, MOST_DEVIATION + 1)) & (t["strength"] >= _limit(least_strength, t, MOST_STRENGTH + 1)))
    return scanned.select("doc_id", F.array_sort(F.concat("known", F.coalesce(finding("random", secret).cast(FOUND), F.array().cast(FOUND)))).alias("findings"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every text of the ``documents`` table."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("findings", lambda s: s["rank"] < len(KNOWN))
    return found.select("doc_id", *map(count, KNOWN), F.sha2(joined_spans(known).cast("binary"), 256).alias("base_sha256"), joined_spans(F.col("findings")).alias("spans"))
