"""Benchmark decontamination with suffix arrays of the training text.

Each task builds suffix arrays over the words of its documents, a few megabytes
of text at a time, and binary-searches every suffix of the benchmark texts in
them. A benchmark text matches where 13 of its words in a row occur, or all of
them if it has fewer; matches that continue each other are reported as one, so a
report shows the longest verbatim matches and where they lie. A document is
contaminated when matches cover at least a twentieth of its words.

Only suffixes that begin with a benchmark word enter an array, as no others can
match. The benchmark is sent to the tasks in blocks of bounded size.

Defined results: words are runs of letters, digits and non-ASCII characters, A-Z
as a-z; null or empty text has no words and matches nothing; benchmark rows that
repeat an id count as one item, rows without an id match but are not listed; an
empty benchmark leaves all documents clean. Columns other than those named are
ignored by the report and returned unchanged by ``decontaminate``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.suffixes import find, suffix_array
from kontora.llm.words import NON_ALPHANUMERIC, slices, words
from kontora.sources.tables import read_table

WINDOW = 13
#: Contaminated from one matched word in so many.
SHARE = 20
#: Characters of benchmark text searched in one pass over the documents.
BLOCK_CHARS = 32 << 20
MATCHES = "matches array<struct<item_id: string, start: int, n_words: int>>"


class TestSuffixes:
    """All windows of the benchmark texts of one block, each with its item and place."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        found = words(pa.array(texts, pa.string()), NON_ALPHANUMERIC)
        counts = found.counts
        runs = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        self.ids, self.window = ids, window
        self.item = np.repeat(np.arange(len(ids)), runs)
        self.place = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        self.length = np.minimum(counts, window)[self.item]
        self.vocabulary, ranks = np.unique(found.hashes, return_inverse=True)
        at = (found.rows[self.item] + self.place)[:, None] + np.arange(window)
        # symbol 0 is every word the benchmark lacks
        self.symbols = np.concatenate((ranks + 1, np.zeros(window, np.int64)))[np.minimum(at, len(ranks))]

    def matches(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(words per row, hit words per row) and the row, item, first word and number of words of each longest match."""
        found = words(column, NON_ALPHANUMERIC)
        n, none = len(found.hashes), np.zeros(0, np.int64)
        if not n or not len(self.vocabulary):
            return found.counts, np.zeros(len(column), np.int64), none, none, none, none
        rank = np.minimum(np.searchsorted(self.vocabulary, found.hashes), len(self.vocabulary) - 1)
        # a row ends with a symbol that no benchmark text has, so that matches stay within it
        where = np.arange(n) + found.row_of()
        symbols = np.zeros(n + len(column) + self.window, np.int64)
        symbols[where] = np.where(self.vocabulary[rank] == found.hashes, rank + 1, 0)
        starts = np.flatnonzero(symbols)
        suffixes, _ = suffix_array(symbols, starts, range(self.window))
        low, high = find(symbols, suffixes, self.symbols, self.length)
        times = high - low
        query = np.repeat(np.arange(len(times)), times)
        at = suffixes[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)]
        covered = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + self.length[query], -1)
        hit = np.concatenate(([0], np.cumsum(np.cumsum(covered)[where] > 0)))
        # windows that follow each other in both texts are one match
        item, place = self.item[query], self.place[query]
        order = np.lexsort((at, at - place, item))
        at, place, item, length = at[order], place[order], item[order], self.length[query][order]
        first = np.ones(len(at), bool)
        first[1:] = (item[1:] != item[:-1]) | (np.diff(at - place) != 0) | (np.diff(at) != 1)
        begins = np.flatnonzero(first)
        ends = np.concatenate((begins[1:], [len(at)]))[: len(begins)] - 1
        row = np.searchsorted(found.rows + np.arange(len(found.rows)), at[begins], side="right") - 1
        return (found.counts, hit[found.rows[1:]] - hit[found.rows[:-1]], row, item[begins],
                at[begins] - found.rows[row] - row, at[ends] - at[begins] + length[begins])


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[TestSuffixes]:
    """The benchmark in blocks of bounded size; one block, empty or not, at least."""
    ids: list[str | None] = []
    texts: list[str | None] = []
    size, blocks = 0, 0
    for row in benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield TestSuffixes(ids, texts)
            ids, texts, size, blocks = [], [], 0, blocks + 1
    if ids or not blocks:
        yield TestSuffixes(ids, texts)


def contamination_report(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated`` and the longest ``matches``."""
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, {MATCHES}"
    blocks = list(_blocks(benchmark, item_id_col, item_text_col))
    shared = [documents.sparkSession.sparkContext.broadcast(b) for b in blocks]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("n_words", pa.int32())]))
        for batch in batches:
            for part in slices(batch, "text"):
                counts, lists, hits = None, [[] for _ in range(part.num_rows)], np.zeros(part.num_rows, np.int64)
                for n, one in enumerate(shared):
                    counts, block_hits, row, item, start, length = one.value.matches(part.column("text"))
                    for r, i, s, w in zip(row.tolist(), item.tolist(), start.tolist(), length.tolist(), strict=True):
                        lists[r].append((one.value.ids[i], s, w))
                    hits = block_hits if not n else np.array([_covered(x) for x in lists], np.int64)
                items = [sorted({x[0] for x in found if x[0] is not None}) if found else [] for found in lists]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array([len(x) for x in items], pa.int64()),
                    pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()),
                    pa.array((hits > 0) & (SHARE * hits >= counts)),
                    pa.array([[dict(zip(("item_id", "start", "n_words"), x, strict=True)) for x in found] for found in lists], kind),
                ], ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "matches"])

    return rows.mapInArrow(search, schema)


def _covered(matches: list[tuple[str | None, int, int]]) -> int:
    """Words covered by matches that may overlap."""
    total, end = 0, 0
    for _, start, length in sorted(matches, key=lambda x: x[1]):
        total += max(0, start + length - max(start, end))
        end = max(end, start + length)
    return total


def decontaminate(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents without the contaminated ones; columns stay as they are."""
    shared = [documents.sparkSession.sparkContext.broadcast(b) for b in _blocks(benchmark, "item_id", "text")]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                spans: list[list[tuple[None, int, int]]] = [[] for _ in range(part.num_rows)]
                for one in shared:
                    counts, _, row, _, start, length = one.value.matches(part.column(text_col))
                    for r, s, w in zip(row.tolist(), start.tolist(), length.tolist(), strict=True):
                        spans[r].append((None, s, w))
                hits = np.array([_covered(x) for x in spans], np.int64)
                yield part.filter(pa.array((hits == 0) | (SHARE * hits < counts)))

    return documents.mapInArrow(clean, documents.schema)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` hold passages of the ``benchmark`` texts, which ones and where."""
    return contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
