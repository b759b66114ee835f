"""Language-model scores from the exact counts of all words and word pairs of the training text.

    P(word | previous) = BLEND * pair / previous + (1 - BLEND) * smoothed word frequency

The counts of a large corpus fit no single machine, so they are never gathered. Texts are dealt out to pages of
bounded size. Each page sends its distinct words and pairs, with their counts in its training texts, to buckets by hash.
A bucket adds the counts up and returns to each page the totals of what that page asked for,
so each count is known in full where a text is scored, also those of pairs seen once.

``base_score`` uses words alone.

Defined results: null text has no words but still its end, which counts as a token;
repeated rows each give a row; without training text every count is 0. Columns other than id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.stored import stored
from kontora.llm.words import mix, slices, words
from kontora.sources.tables import read_table

#: Hashes of words are even, those of pairs odd.
PAIR = np.uint64(1)
END = np.uint64(0x5851F42D4C957F2C)
BLEND = 0.4
SMOOTHING = 0.1
PAGE_BYTES = 16 << 20
LEAST_PAGES = 32
#: Within its bucket an n-gram is known by the lower 48 bits of its hash; the bucket stands for the upper ones.
KEY_BYTES = 6


def held_out(id_col: str = "doc_id") -> Column:
    """A tenth of the documents, by a checksum of the id; the model doesn't learn from them."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens, the last of each row its end; the pairs they form with what precedes them; where each row begins."""
    found = words(column)
    rows = found.rows + np.arange(len(found.rows))
    out = np.full(rows[-1], END, np.uint64)
    out[np.arange(len(found.hashes)) + found.row_of()] = found.hashes & ~PAIR
    # an end also stands before the first word
    before = np.concatenate(([END], out[:-1]))[: len(out)]
    return out, mix(before * np.uint64(0x9FB21C651E98DF25) + out) | PAIR, rows


def _page_tokens(page: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words and pairs of a page in order; where each word, then each pair, stands among them; the row of each word; tokens per row."""
    parts = [tokens(part.column("text")) for batch in page.select(["text"]).combine_chunks().to_batches() for part in slices(batch, "text")]
    sizes = np.concatenate([np.diff(rows) for _, _, rows in parts])
    found = np.concatenate([single for single, _, _ in parts] + [pair for _, pair, _ in parts])
    del parts
    keys, places = np.unique(found, return_inverse=True)
    return keys, places, np.repeat(np.arange(len(sizes)), sizes), sizes


def _narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in as few bytes as the largest one needs."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _total_counts(pages: DataFrame, buckets: int) -> DataFrame:
    """A row per page and bucket: the bucket's tokens and distinct words, and the counts of the page's n-grams in order of their hashes."""
    shift = np.uint64(64 - buckets.bit_length() + 1)

    def ask(page: pa.Table) -> pa.Table:
        keys, places, owner, _ = _page_tokens(page)
        learnt = ~page["held_out"].to_numpy()[owner]
        counts = np.bincount(places[np.tile(learnt, 2)], minlength=len(keys))
        cuts = np.searchsorted((keys >> shift).astype(np.int64), np.arange(buckets + 1))
        short = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        parts = [_narrow(counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        # every bucket is asked, if only for its totals
        return pa.Table.from_batches([_batch(
            bucket=pa.array(np.arange(buckets), pa.int32()), page=pa.array(np.full(buckets, page["page"][0].as_py()), pa.int64()),
            keys=pa.array([short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
            width=pa.array([c.itemsize for c in parts], pa.int32()), counts=pa.array([c.tobytes() for c in parts], pa.binary()))])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def replies(bucket: int, asked: list[tuple[int, bytes, int, bytes]]) -> pa.RecordBatch:
            short = np.frombuffer(b"".join(k for _, k, _, _ in asked), np.uint8).reshape(-1, KEY_BYTES)
            keys = np.zeros((len(short), 8), np.uint8)
            keys[:, :KEY_BYTES] = short
            keys, inverse = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
            totals = np.bincount(inverse, np.concatenate([np.frombuffer(c, f"u{w}") for _, _, w, c in asked]), len(keys)).astype(np.int64)
            of_words = totals[keys & PAIR == 0]
            cuts = np.cumsum([len(k) // KEY_BYTES for _, k, _, _ in asked])[:-1]
            found = [_narrow(c) for c in np.split(totals[inverse], cuts)]
            n = len(asked)
            return _batch(page=pa.array([p for p, *_ in asked], pa.int64()), bucket=pa.array(np.full(n, bucket), pa.int32()),
                          n_tokens=pa.array(np.full(n, of_words.sum()), pa.int64()), n_types=pa.array(np.full(n, (of_words > 0).sum()), pa.int64()),
                          width=pa.array([c.itemsize for c in found], pa.int32()), counts=pa.array([c.tobytes() for c in found], pa.binary()))

        current, asked = None, []
        for batch in batches:
            for bucket, *request in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bucket != current and asked:
                    yield replies(current, asked)
                    asked = []
                current = bucket
                asked.append(request)
        if asked:
            yield replies(current, asked)

    sent = pages.groupBy("page").applyInArrow(ask, "bucket int, page long, keys binary, width int, counts binary")
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        answer, "page long, bucket int, n_tokens long, n_types long, width int, counts binary")


def _score_page(page: pa.Table, replies: pa.Table) -> pa.Table:
    """Scores of the texts of one page, given the total counts of all its words and pairs."""
    replies = replies.sort_by("bucket")
    n_tokens, n_types = (int(replies[c].to_numpy().sum()) for c in ("n_tokens", "n_types"))
    counts = np.concatenate([np.frombuffer(c, f"u{w}").astype(np.int64) for c, w in zip(replies["counts"].to_pylist(), replies["width"].to_pylist(), strict=True)])
    keys, places, owner, sizes = _page_tokens(page)
    alone, together = np.split(counts[places], 2)
    before = np.concatenate((counts[np.searchsorted(keys, [END])], alone[:-1]))
    frequency = (alone + SMOOTHING) / (n_tokens + SMOOTHING * (n_types + 1))
    blended = np.where(before > 0, BLEND * together / np.maximum(before, 1) + (1 - BLEND) * frequency, frequency)
    n = page.num_rows
    return pa.Table.from_batches([_batch(
        doc_id=page["doc_id"].combine_chunks(), held_out=page["held_out"].combine_chunks(), n_tokens=pa.array(sizes, pa.int64()),
        n_known=pa.array(np.bincount(owner, alone > 0, n).astype(np.int64)), train_tokens=pa.array(np.full(n, n_tokens), pa.int64()),
        base_score=pa.array(np.bincount(owner, np.log10(frequency), n)), score=pa.array(np.bincount(owner, np.log10(blended), n)))])


def score_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", training: Column | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``training`` picks the documents to learn from; by default all that aren't ``held_out``.
    """
    out = held_out(id_col) if training is None else ~F.coalesce(training, F.lit(False))
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), out.alias("held_out"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    buckets = 1 << max(4, min(16, (size["rows"] // 1000).bit_length()))
    n_pages = max(LEAST_PAGES, (size["bytes"] or 0) // PAGE_BYTES)
    # Stored, as the pages are read twice and must hold the same rows each time.
    pages = stored(rows.withColumn("page", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_pages).cast("long"))), "pages").repartition("page")
    return pages.groupBy("page").cogroup(_total_counts(pages, buckets).groupBy("page")).applyInArrow(
        _score_page, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text of the ``documents`` table is under a model of nine tenths of them."""
    return score_texts(read_table(spark, tables_dir, "documents"))
