"""Places of pattern matches in text, with built-in SQL functions only.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sums are built in stretches of so many elements, so that long arrays stay cheap.
STRETCH = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def _sums_before(values: Column, levels: int = 3) -> Column:
    """For each element of a named array the sum of all elements before it: that of whole stretches before its own, and of its own up to it."""
    if not levels:
        return F.transform(values, lambda _, i: _total(F.slice(values, F.lit(1), i)))
    last = F.ceil(F.size(values) / STRETCH).cast("int") - 1
    stretches = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda s: _total(F.slice(values, s * STRETCH + 1, F.lit(STRETCH))))

    def each(before: Column) -> Column:
        return F.transform(values, lambda _, i: F.element_at(before, F.floor(i / STRETCH).cast("int") + 1)
                           + _total(F.slice(values, F.floor(i / STRETCH).cast("int") * STRETCH + 1, i % STRETCH)))

    return bound(bound(stretches, lambda s: _sums_before(s, levels - 1)), each)


def match_spans(text: Column, pattern: str, matches: Column) -> Column:
    """``matches`` (all matches of ``pattern`` in ``text``, none empty) as an array of (value, start, end)."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g).cast("long"))
    lengths = F.transform(matches, lambda m: F.length(m).cast("long"))
    # what precedes match i: gaps 0 to i and matches 0 to i - 1
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), F.concat(F.array(F.lit(0).cast("long")), F.slice(lengths, F.lit(1), F.size(matches) - 1)), lambda g, m: g + m)
    starts = bound(steps, lambda own: F.zip_with(_sums_before(own), own, lambda before, step: before + step))
    placed = F.zip_with(matches, starts, lambda m, s: F.struct(m.alias("value"), s.alias("start"), (s + F.length(m)).alias("end")))
    return F.when(F.size(matches) > 0, placed).otherwise(F.array().cast("array<struct<value:string,start:bigint,end:bigint>>"))


def all_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def characters(value: Column, convert: Callable[[Column], Column] = lambda c: c) -> Column:
    """The characters of a text that isn't empty, each passed through ``convert``."""
    return F.transform(F.split(value, ""), convert)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of all spans, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
