"""Stretches of text that repeat with a short period, such as a phrase said over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are
identical) that is several periods long and can't be extended by a neighbouring word.
Runs are found from the suffixes of a text in order, with the number of words that
neighbours have in common (LCP). As in Kruskal's algorithm for spanning
trees, classes of suffixes are united by descending LCP. Each class keeps its positions in order. Two
positions that become neighbours in a united class, at a distance of no more than a share
of the LCP, lie in a run with that distance as its period; the first such pair begins it.
A smaller period would have put another position between them.

Texts are independent of each other, so nothing is shuffled: a task orders the suffixes of
some MB of text at once, by doubling, and only suffixes whose first words
occur again in the same text go on.

Defined results: words are separated by ASCII spaces and control spaces and compared byte for
byte; null text has no words; repeated rows each give a row; columns other than id and text are ignored.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontora.llm.words import slices


@dataclass(frozen=True)
class RunRule:
    """A run has at least ``words`` words and ``periods`` (two or more) times its period."""

    words: int = 6
    periods: int = 4

    def least(self, period: int) -> int:
        return max(self.words, self.periods * period)

    @property
    def least_lcp(self) -> int:
        """The fewest words that the suffixes at the start of a run and one period later have in common."""
        return min(self.least(p) - p for p in range(1, self.words + 1))


def repeated_suffixes(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share ``least`` symbols or more with another one, in order, and the LCP of each with the one before it.

    The last symbol must occur once. The first suffix of each class of suffixes that share so many symbols has an LCP below ``least``.
    """
    values, rank, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    # A class is named by the place in suffix order at which it begins, so it stays in place when it splits.
    rank = (np.cumsum(counts) - counts)[rank]
    tied = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
    levels, chosen, length = [rank.astype(np.int32)], tied, 1
    while len(tied):
        if length <= least:
            chosen = tied
        keys = rank[tied] * len(rank) + rank[tied + length]
        order = np.argsort(keys, kind="stable")
        tied, keys = tied[order], keys[order]
        old, at = rank[tied], np.arange(len(tied))
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        begins = np.maximum.accumulate(np.where(new, at, 0))
        rank[tied] = old + begins - np.maximum.accumulate(np.where(np.concatenate(([True], old[1:] != old[:-1])), at, 0))
        levels.append(rank.astype(np.int32))
        tied = tied[~(new & np.concatenate((new[1:], [True])))]
        length *= 2
    chosen = chosen[np.argsort(rank[chosen])]
    lcp = np.zeros(len(chosen), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][chosen[1:] + lcp[1:]] == levels[level][chosen[:-1] + lcp[1:]]
        lcp[1:] += same.astype(np.int64) << level
    return chosen, lcp


def _close_enough(suffixes: np.ndarray, lcp: np.ndarray, rule: RunRule) -> np.ndarray:
    """Which suffixes are in a class that may hold a run: one in which the least distance fits the greatest LCP."""
    number = np.cumsum(lcp < rule.least_lcp)
    begins = np.flatnonzero(np.diff(number, prepend=-1))
    order = np.lexsort((suffixes, number))
    gaps = np.diff(suffixes[order], prepend=0)
    gaps[begins] = np.iinfo(np.int64).max // rule.periods
    fits = np.minimum.reduceat(gaps, begins) * (rule.periods - 1) <= np.maximum.reduceat(np.where(lcp < rule.least_lcp, 0, lcp), begins)
    return np.repeat(fits, np.diff(begins, append=len(number)))


def find_runs(symbols: np.ndarray, rule: RunRule = RunRule()) -> list[tuple[int, int, int]]:
    """All runs (start, length, period), by start and period, of a sequence whose last symbol occurs once."""
    suffixes, lcp = repeated_suffixes(symbols, rule.least_lcp)
    if not len(suffixes):
        return []
    close = _close_enough(suffixes, lcp, rule)
    joins = np.flatnonzero(close & (lcp >= rule.least_lcp))
    joins = joins[np.argsort(-lcp[joins], kind="stable")]
    classes = {p: [p] for p in suffixes[close].tolist()}
    starts: dict[tuple[int, int], int] = {}

    def meet(left: int, right: int, common: int) -> None:
        period = right - left
        if common + period >= rule.least(period):
            found = (right + common, period)
            starts[found] = min(left, starts.get(found, left))

    for one, other, common in zip(suffixes[joins - 1].tolist(), suffixes[joins].tolist(), lcp[joins].tolist(), strict=True):
        large, small = classes[one], classes[other]
        if len(large) < len(small):
            large, small = small, large
        before = -1
        for i, place in enumerate(small):
            at = bisect(large, place)
            # Only positions of different classes meet, and only if none lies between them.
            if at and large[at - 1] != before:
                meet(large[at - 1], place, common)
            if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
                meet(place, large[at], common)
            large.insert(at, place)
            classes[place] = large
            before = place
    return sorted((start, end - start, period) for (end, period), start in starts.items())


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, each run cut down to its first period, joined by spaces."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period: start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def collapse_runs(documents: DataFrame, rule: RunRule = RunRule(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``runs`` (start, length and period in words, by start and period) and ``collapsed``, the text with one period of each run."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(t or b"").split() for t in part.column("text").cast(pa.binary()).to_pylist()]
                ends = np.cumsum([len(t) + 1 for t in texts])
                # Each text gets symbols of its own, and one that ends it.
                codes = pa.array([w for t in texts for w in (*t, None)], pa.binary()).dictionary_encode().indices
                codes = codes.fill_null(-1).to_numpy().astype(np.int64) + 1
                runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for start, length, period in find_runs(codes + np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0)) * (int(codes.max()) + 1), rule):
                    row = int(np.searchsorted(ends, start, "right"))
                    runs[row].append((start - (int(ends[row - 1]) if row else 0), length, period))
                found = pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs],
                                 pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])))
                kept = pa.array([_collapsed(*both) for both in zip(texts, runs, strict=True)], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), found, kept], ["doc_id", "runs", "collapsed"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def _longest(runs: Column) -> Column:
    """The run of most periods; of several, the first."""

    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """The results of ``collapse_runs`` as counts and digests, with the run of most periods."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    rows = collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), _longest(F.col("runs")).alias("top"),
                            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return rows.select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                       F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
