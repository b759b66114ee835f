"""Similarity join on word n-grams: documents whose shingle sets have a Jaccard similarity above a threshold.

A document is the set of its distinct word shingles.

1. Shingles are ordered from rare to common. Two similar sets share a shingle among
   the rarest of each: the overlap they need leaves room for only so many others before it.
   Documents that share one of these may belong together. A shared passage or common
   phrases bring nobody together while a text has enough words of its own.
2. Documents that may belong together are hashed into groups and indexed as points of group counts, in a
   tree of pages packed by size. Summed minima of coordinates bound the overlap with a page and with a
   point; only pairs that pass both are compared exactly.

No pair above the threshold is lost. Equal sets are joined once and represented by their least id; within a group,
pairs that are connected already are not compared again, so large groups of near
copies cost one comparison per document.

Defined results: null text, and text without words, has an empty set and no links;
fewer words than a shingle make one shingle. Each row is a document of its own, also
if its id is null or repeats. A null id counts as the least one. Other columns are ignored by
``link_documents`` and returned unchanged by ``keep_one_each``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.batches import in_small_batches
from kontora.llm.bloom import fill_filter, number_hashes
from kontora.llm.components import connected_components
from kontora.llm.row_keys import NO_ID, with_row_keys
from kontora.llm.stored import stored
from kontora.llm.words import mix, shingles, slices, words
from kontora.sources.tables import read_table

#: Coordinates of the points in the tree, and points on a page.
COORDINATES = 32
PAGE = 64
#: Shingles that a task gathers before it passes them on.
GATHERED = 1_000_000
#: Bytes of text that a task splits into shingles at once; it needs about 40 times as much memory for them.
TEXT_AT_ONCE = 1 << 19
#: Shingles in so many documents or more are all equally common; the number fits the six bits above ``_RANK``.
COMMON = 63
_RANK = np.uint64(58)
_EDGES = (np.arange(1, COORDINATES, dtype=np.uint64) << np.uint64(59))


@dataclass(frozen=True)
class Similarity:
    """``percent``: the least Jaccard similarity of linked documents; ``words``: the length of a shingle."""

    words: int = 5
    percent: int = 80

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """The least overlap with any other set that makes a link, for sets of these sizes."""
        return -(-self.percent * sizes // 100)

    def linked(self, a: int, b: int, common: int) -> bool:
        return 100 * common >= self.percent * (a + b - common)

    def sets(self, column: pa.Array) -> list[np.ndarray]:
        """The distinct shingles of each text, in order."""
        found = shingles(words(column), self.words)
        return [np.unique(found.hashes[a:b]) for a, b in zip(found.rows[:-1], found.rows[1:], strict=True)]


def _link_equal(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the least id of each, and links (id, least id) between ids with a key in common."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))
    least = ids[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))] if len(keys) else ids
    other = ids != least
    return keys[new], ids[new], np.unique(np.stack((ids[other], least[other]), axis=1), axis=0)


def _packets(batches: Iterator[pa.RecordBatch], *kinds: str) -> Iterator[tuple[pa.RecordBatch | None, list[tuple]]]:
    """Rows of other kinds as they came, and the packets (bucket, kind, a, b) of these kinds, one bucket at a time."""
    bucket, packets = None, []
    for batch in batches:
        ours = pc.is_in(batch.column("kind"), pa.array(kinds))
        yield batch.filter(pc.invert(ours)), []
        batch = batch.filter(ours)
        for packet in zip(*(batch.column(c).to_pylist() for c in ("bucket", "kind", "a", "b")), strict=True):
            if packet[0] != bucket and packets:
                yield None, packets
                packets = []
            bucket = packet[0]
            packets.append(packet)
    if packets:
        yield None, packets


def _deal(kind: str, bucket: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Pack values (a, b) by bucket; their order within a bucket stays."""
    order = np.argsort(bucket.astype(np.uint16) if bucket.max(initial=0) < 1 << 16 else bucket, kind="stable")
    bucket, a, b = bucket[order], a[order], b[order]
    cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)]
    return _rows(kind, [(int(bucket[i]), a[i:j], b[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)])


def rarest(similarity: Similarity, ids: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shared shingles, with their documents, of which each document has one in common with every document linked to it.

    ``ranked`` holds the size of each document's set and its shingles that
    other documents have too, with their frequency in the upper bits.
    """
    order = np.lexsort((ranked, ids))
    ids, ranked = ids[order], ranked[order]
    begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(ids)), bool), ids[1:] != ids[:-1])))
    if not len(begins):
        return ranked, ids
    lengths = np.diff(begins, append=len(ids))
    sizes = np.add.reduceat((ranked >> _RANK == 0).astype(np.int64), begins)
    # The last ones, fewer than the overlap a link needs, can't hold a whole overlap. What no other document has comes before all these.
    taken = lengths - sizes + 1 - similarity.needed(ranked[begins].astype(np.int64))
    place = np.arange(len(ids)) - np.repeat(begins + sizes, lengths)
    chosen = (place >= 0) & (place < np.repeat(taken, lengths))
    return ranked[chosen], ids[chosen]


def _meet(documents: DataFrame, similarity: Similarity, buckets: int) -> DataFrame:
    """Rows (doc_id, n_shingles, digest) for all documents and rows (doc_id, other) for those that share a rare shingle."""
    bits = np.uint64(64 - buckets.bit_length() + 1)
    low = np.uint64(32)

    def count(sets: list[np.ndarray], names: list[int]) -> Iterator[pa.RecordBatch]:
        """Deal shingles out to be counted, 32 bits of each besides its bucket; a chance match makes a shingle look more common in all documents alike."""
        keys = np.concatenate(sets) >> (bits - low)
        sizes = np.array([len(s) for s in sets], np.int64)
        ids = np.repeat(np.array(names, np.int64), sizes)
        # Shingles common within this task are known to be common everywhere: one mark stands for all their documents.
        ordered = np.sort(keys)
        common = np.unique(ordered[COMMON - 1:][ordered[COMMON - 1:] == ordered[: len(ordered) - COMMON + 1]]) if len(ordered) >= COMMON else ordered[:0]
        hot = np.isin(keys, common)
        yield _deal("common", (common >> low).astype(np.int64), common.astype(np.uint32), np.zeros(len(common), np.int64))
        yield _deal("shingle", (keys[~hot] >> low).astype(np.int64), keys[~hot].astype(np.uint32), ids[~hot])
        names, ranked = np.array(names, np.int64), sizes.astype(np.uint64)
        names, ranked = np.concatenate((names[sizes > 0], ids[hot])), np.concatenate((ranked[sizes > 0], keys[hot] | np.uint64(COMMON) << _RANK))
        yield _deal("ranked", names % buckets, ranked, names)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, ids, held = [], [], 0
        for batch in batches:
            for part in slices(batch, "text", TEXT_AT_ONCE):
                sets, names = similarity.sets(part.column("text")), part.column("doc_id").to_numpy()
                marks = b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets)
                yield _rows("document", [(int(names[0] % buckets), names, np.array([len(s) for s in sets], np.int64), marks)])
                gathered += sets
                ids += names.tolist()
                held += sum(map(len, sets))
                if held > GATHERED:
                    yield from count(gathered, ids)
                    gathered, ids, held = [], [], 0
        if gathered:
            yield from count(gathered, ids)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return shingles of several documents to these, with the number of documents."""
        ranked, names, held = [], [], 0
        for rest, packets in _packets(batches, "shingle", "common"):
            if rest is not None:
                yield rest
                continue
            number = np.uint64(packets[0][0]) << low
            common = np.concatenate([np.frombuffer(a, np.uint32) for _, kind, a, _ in packets if kind == "common"] or [np.zeros(0, np.uint32)])
            keys = np.concatenate([np.frombuffer(a, np.uint32) for _, kind, a, _ in packets if kind == "shingle"] or [np.zeros(0, np.uint32)])
            ids = np.concatenate([np.frombuffer(b, np.int64) for _, kind, _, b in packets if kind == "shingle"] or [np.zeros(0, np.int64)])
            order = np.argsort(keys)
            keys, ids = keys[order], ids[order]
            begins = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
            lengths = np.diff(begins, append=len(keys))
            found = np.where(np.isin(keys[begins], common), COMMON, np.minimum(lengths, COMMON)).repeat(lengths).astype(np.uint64)
            shared = found > 1
            ranked.append(keys[shared] | number | found[shared] << _RANK)
            names.append(ids[shared])
            held += len(names[-1])
            if held > GATHERED:
                yield _deal("ranked", np.concatenate(names) % buckets, np.concatenate(ranked), np.concatenate(names))
                ranked, names, held = [], [], 0
        if names:
            yield _deal("ranked", np.concatenate(names) % buckets, np.concatenate(ranked), np.concatenate(names))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for rest, packets in _packets(batches, "ranked"):
            if rest is not None:
                yield rest
                continue
            shared, names = rarest(similarity, np.concatenate([np.frombuffer(p[-1], np.int64) for p in packets]), np.concatenate([np.frombuffer(p[-2], np.uint64) for p in packets]))
            keys.append(mix(shared))
            ids.append(names)
            held += len(names)
            if held > GATHERED:
                yield from meet(keys, ids)
                keys, ids, held = [], [], 0
        if keys:
            yield from meet(keys, ids)

    def meet(keys: list[np.ndarray], ids: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        # Documents of one task that share a shingle are linked here; only one of them goes on, so hot shingles stay small.
        found, least, links = _link_equal(np.concatenate(keys), np.concatenate(ids))
        yield _deal("group", (found >> bits).astype(np.int64), found, least)
        if len(links):
            yield dealt_links(links)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link what shares a shingle; links stay packed, as one pair of documents shares many."""
        links, held = [], 0
        for rest, packets in _packets(batches, "group"):
            if rest is not None:
                yield rest
                continue
            links.append(_link_equal(np.concatenate([np.frombuffer(p[-2], np.uint64) for p in packets]), np.concatenate([np.frombuffer(p[-1], np.int64) for p in packets]))[2])
            held += len(links[-1])
            if held > GATHERED:
                yield dealt_links(np.concatenate(links))
                links, held = [], 0
        if links:
            yield dealt_links(np.concatenate(links))

    def dealt_links(links: np.ndarray) -> pa.RecordBatch:
        """Each link once, in packets by the document it starts from."""
        links = np.unique(links, axis=0)
        return _deal("link", links[:, 0] % buckets, links[:, 0], links[:, 1])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, links = None, []
        for batch in batches:
            for number, kind, a, b, marks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == "document":
                    yield _found(np.frombuffer(a, np.int64), sizes=np.frombuffer(b, np.int64), marks=marks)
                    continue
                if number != bucket and links:
                    found = np.unique(np.concatenate(links), axis=0)
                    yield _found(found[:, 0], others=found[:, 1])
                    links = []
                bucket = number
                links.append(np.stack((np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)), axis=1))
        if links:
            found = np.unique(np.concatenate(links), axis=0)
            yield _found(found[:, 0], others=found[:, 1])

    packed = "bucket int, kind string, a binary, b binary, marks binary"
    for step in (shingle, rank, choose, merge):
        documents = documents.mapInArrow(step, packed).repartition("bucket").sortWithinPartitions("bucket")
    return documents.mapInArrow(unpack, "doc_id long, other long, n_shingles long, digest binary")


def _rows(kind: str, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([r[0] for r in rows], pa.int32()), pa.array([kind] * len(rows), pa.string()), pa.array([r[1].tobytes() for r in rows], pa.binary()),
        pa.array([r[2].tobytes() for r in rows], pa.binary()), pa.array([r[3] if len(r) > 3 else None for r in rows], pa.binary()),
    ], ["bucket", "kind", "a", "b", "marks"])


def _found(ids: np.ndarray, others: np.ndarray | None = None, sizes: np.ndarray | None = None, marks: bytes = b"") -> pa.RecordBatch:
    n = len(ids)
    digests = [marks[16 * i: 16 * i + 16] for i in range(n)] if marks else [None] * n
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array(others, pa.int64()) if others is not None else pa.nulls(n, pa.int64()),
        pa.array(sizes, pa.int64()) if sizes is not None else pa.nulls(n, pa.int64()), pa.array(digests, pa.binary()),
    ], ["doc_id", "other", "n_shingles", "digest"])


class CountTree:
    """Sets that may be linked, given in order of size, as points of group counts on pages; finds which are connected."""

    def __init__(self, similarity: Similarity):
        self.similarity = similarity
        self.ids: list[int] = []
        self.sets: list[np.ndarray | None] = []
        self.sizes = np.zeros(PAGE, np.int64)
        self.points = np.zeros((PAGE, COORDINATES), np.int32)
        self.pages = np.zeros((1, COORDINATES), np.int32)
        self.roots = np.zeros(PAGE, np.int64)
        self.first = 0

    def add(self, name: int, own: np.ndarray) -> None:
        i = len(self.ids)
        if i == len(self.sizes):
            self.sizes, self.points, self.pages, self.roots = (np.concatenate((x, np.zeros_like(x))) for x in (self.sizes, self.points, self.pages, self.roots))
        point = np.diff(np.searchsorted(own, _EDGES), prepend=0, append=0).astype(np.int32)
        point[-1] = len(own) - point[:-1].sum()
        # Smaller sets than this can't be linked with this one or any later one.
        while self.first < i and 100 * self.sizes[self.first] < self.similarity.percent * len(own):
            self.sets[self.first] = None
            self.first += 1
        self.ids.append(name)
        self.sets.append(own)
        self.sizes[i], self.points[i], self.roots[i] = len(own), point, i
        self._link(i, np.arange(max(self.first, i - PAGE), i))
        rest = self.first + np.flatnonzero(self.roots[self.first: i] != self.roots[i])
        if len(rest):
            page = np.unique(rest // PAGE)
            least = self._needed(i, np.maximum(self.sizes[page * PAGE], self.sizes[self.first]))
            near = page[np.minimum(self.pages[page], point).sum(axis=1) >= least]
            self._link(i, rest[np.isin(rest // PAGE, near)])
        self.pages[i // PAGE] = np.maximum(self.pages[i // PAGE], point)

    def _needed(self, i: int, sizes: np.ndarray) -> np.ndarray:
        """The least overlap with sets of these sizes that makes a link."""
        percent = self.similarity.percent
        return -(-percent * (sizes + self.sizes[i]) // (100 + percent))

    def _link(self, i: int, others: np.ndarray) -> None:
        bound = np.minimum(self.points[others], self.points[i]).sum(axis=1)
        for j in others[bound >= self._needed(i, self.sizes[others])][::-1]:
            if self.roots[j] != self.roots[i]:
                a, b = self.sets[i], self.sets[j]
                at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                if self.similarity.linked(len(a), len(b), int((a[at] == b).sum())):
                    old, new = max(self.roots[i], self.roots[j]), min(self.roots[i], self.roots[j])
                    self.roots[: i + 1][self.roots[: i + 1] == old] = new

    def components(self) -> tuple[list[int], np.ndarray]:
        """The ids and the least id connected with each."""
        roots, ids = self.roots[: len(self.ids)], np.array(self.ids, np.int64)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, roots, ids)
        return self.ids, least[roots]


def link_documents(documents: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the least id that links lead to."""
    keyed, key, are_ids = with_row_keys(documents, id_col, text_col)
    linked = _link_rows(keyed.select(F.col(key).alias("doc_id"), F.col(text_col).cast("string").alias("text")), similarity)
    if are_ids:
        return linked.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles", F.nullif("component_id", F.lit(NO_ID)).alias("component_id"))
    ids = keyed.select(F.col(key).alias("key"), F.col(id_col).cast("long").alias("id"))
    own, least = ids.toDF("doc_id", "own"), ids.toDF("component_id", "least")
    return linked.join(own, "doc_id").join(least, "component_id").select(F.col("own").alias("doc_id"), "n_shingles", F.col("least").alias("component_id"))


def _link_rows(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """``link_documents`` for rows (doc_id, text) whose ids are all different and not null."""
    buckets = 1 << max(4, min(16, (rows.count() // 1000).bit_length()))
    met = stored(_meet(rows, similarity, buckets), "shared-shingles")
    known = met.filter("n_shingles is not null").drop("other")
    first = stored(known.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "distinct-sets")
    copies = known.join(first, "digest").filter("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    maybe = connected_components(met.filter("other is not null").select(F.col("doc_id").alias("a"), F.col("other").alias("b")).unionByName(copies))
    # Only sets that differ from all others in their group of candidates need a look at their texts.
    distinct = maybe.join(first.select(F.col("first").alias("vertex")).distinct(), "vertex")
    several = distinct.groupBy("component").count().filter("count > 1").select("component")
    open_ = stored(distinct.join(several, "component"), "candidates")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, current = CountTree(similarity), None
        for batch in batches:
            for part in slices(batch, "text", TEXT_AT_ONCE):
                for group, name, own in zip(part.column("component").to_pylist(), part.column("doc_id").to_pylist(), similarity.sets(part.column("text")), strict=True):
                    if group != current:
                        if current is not None:
                            yield _result(tree)
                        tree, current = CountTree(similarity), group
                    tree.add(name, own)
        if current is not None:
            yield _result(tree)

    sizes = known.select(F.col("doc_id").alias("vertex"), "n_shingles")
    texts = (rows.join(open_.join(sizes, "vertex"), F.col("doc_id") == F.col("vertex"))
             .select("component", "n_shingles", "doc_id", "text").repartition("component").sortWithinPartitions("component", "n_shingles", "doc_id"))
    linked = stored(texts.mapInArrow(verify, "first long, linked long"), "verified-links")
    named = known.join(first, "digest", "left").join(linked, "first", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("linked", "first", "doc_id").alias("component_id"))


def _result(tree: CountTree) -> pa.RecordBatch:
    ids, least = tree.components()
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(least, pa.int64())], ["first", "linked"])


def keep_one_each(documents: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one, that with the least id, of each group of linked ones; columns stay as they are."""
    keyed, key, _ = with_row_keys(in_small_batches(documents), id_col, text_col)
    linked = _link_rows(keyed.select(F.col(key).alias("doc_id"), F.col(text_col).cast("string").alias("text")), similarity)
    gone = stored(linked.filter("component_id <> doc_id").select(F.col("doc_id").alias(f"{key}_gone")), "near-duplicates")
    # Most documents stay. A filter tells nearly all of them while they are read, so only the others are shuffled for the join.
    shared = documents.sparkSession.sparkContext.broadcast(fill_filter(gone, number_hashes))
    maybe = F.arrow_udf(lambda keys: pa.array(shared.value.holds(keys)), "boolean")
    probed = keyed.withColumn(f"{key}_maybe", maybe(F.col(key)))
    left = probed.filter(F.col(f"{key}_maybe")).join(gone, F.col(key) == F.col(f"{key}_gone"), "left_anti")
    return probed.filter(~F.col(f"{key}_maybe")).unionByName(left).drop(key, f"{key}_maybe")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates in the ``documents`` table: four-word shingles, similarity from 0.85."""
    return link_documents(read_table(spark, tables_dir, "documents"), Similarity(words=4, percent=85))
