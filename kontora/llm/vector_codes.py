"""Short codes for vectors: each quarter of a vector becomes the number of the nearest of 256 learned entries.

Components are scaled to integers, so all arithmetic is exact and every run
gives the same codes. The nearest entry is found by slices. For each dimension
the entries are sorted by their coordinate, and a mask tells which entries lie
among the first so many. A few entries give every vector an initial radius that
surely holds its nearest one. In each dimension two binary searches and an XOR of two prefix masks give
the entries within that radius; the masks of all dimensions, ANDed, leave the
candidates, 64 to a word. Distances are computed for words with candidates only.

Each round moves an entry to the mean of its vectors. Tasks add up their own
vectors first, so a round moves at most one row per entry and task, and
the entries are all that the driver ever holds.

Defined results: vectors that are null, hold null or non-finite components or differ in length from most
others get no code and no row. Components beyond +-4096 count as +-4096. Vectors whose length is no
multiple of four are filled up with zeros. Rows with a null or repeated id are vectors of their own;
null ids come last where order matters. Columns other than id, vector and label are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.stored import stored
from kontora.llm.vectors import common_width, finite_vectors
from kontora.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Sums of squares of integers up to this one are exact in double precision.
MOST = 4096 * SCALE
#: Entries that give the initial radius.
FIRST_LOOK = 16
#: Vectors searched at once.
CHUNK = 4096


class SlicedEntries:
    """The entries of one part, sorted in every dimension, with prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        self.squares = (self.entries**2).sum(axis=1)
        n, width = entries.shape
        words = -(-n // 64)
        self.sorted = np.sort(self.entries, axis=0)
        own = np.zeros((n, words), np.uint64)
        own[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        #: prefix[d, i] marks the i entries with the least coordinates in dimension d.
        self.prefix = np.zeros((width, n + 1, words), np.uint64)
        for d in range(width):
            self.prefix[d, 1:] = np.bitwise_or.accumulate(own[np.argsort(self.entries[:, d], kind="stable")], axis=0)

    def _distances(self, vectors: np.ndarray, squares: np.ndarray, entries: slice) -> np.ndarray:
        return squares[:, None] - 2 * vectors @ self.entries[entries].T + self.squares[entries]

    def candidates(self, vectors: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that differ from a vector by no more than its radius in every dimension."""
        masks = np.full((len(vectors), self.prefix.shape[2]), ~np.uint64(0))
        for d, (prefix, coordinates) in enumerate(zip(self.prefix, self.sorted.T, strict=True)):
            low = np.searchsorted(coordinates, vectors[:, d] - radius, "left")
            high = np.searchsorted(coordinates, vectors[:, d] + radius, "right")
            masks &= prefix[high] ^ prefix[low]
        return masks

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry of each vector, the lowest of several, and the squared distance."""
        code, error = np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        look = slice(None, None, -(-len(self.entries) // FIRST_LOOK))
        for begin in range(0, len(vectors), CHUNK):
            part = vectors[begin: begin + CHUNK].astype(np.float64)
            squares = (part**2).sum(axis=1)
            masks = self.candidates(part, np.floor(np.sqrt(self._distances(part, squares, look).min(axis=1))))
            best, at = np.full(len(part), np.inf), np.zeros(len(part), np.int64)
            for word in range(masks.shape[1]):
                rows = np.flatnonzero(masks[:, word])
                found = self._distances(part[rows], squares[rows], slice(64 * word, 64 * word + 64))
                marked = np.unpackbits(masks[rows, word].astype("<u8")[:, None].view(np.uint8), axis=1, bitorder="little")[:, : found.shape[1]]
                found[marked == 0] = np.inf
                nearest = found.argmin(axis=1)
                distance = found[np.arange(len(rows)), nearest]
                nearer = distance < best[rows]
                best[rows[nearer]], at[rows[nearer]] = distance[nearer], 64 * word + nearest[nearer]
            code[begin: begin + CHUNK], error[begin: begin + CHUNK] = at, best
        return code, error.astype(np.int64)


@dataclass
class Codebooks:
    """The entries of all parts as integers: part, entry, position."""

    entries: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector the nearest entry of each part, and the squared distance of each part."""
        parts = np.split(vectors, PARTS, axis=1)
        found = [SlicedEntries(entries).nearest(part) for entries, part in zip(self.entries, parts, strict=True)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _integers(table: DataFrame, id_col: str, vector_col: str, label_col: str | None) -> DataFrame:
    """Rows (id, label, packed): the usable vectors as 32-bit integers, stored for the passes that follow."""
    width = common_width(table, vector_col)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, places = finite_vectors(batch.column("vector"), width)
            whole = np.clip(np.floor(np.clip(values, -MOST, MOST) * SCALE), -MOST, MOST).astype(np.int32)
            whole = np.pad(whole, ((0, 0), (0, -width % PARTS)))
            rows = batch.take(pa.array(places))
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("label"), pa.array([v.tobytes() for v in whole], pa.binary())], ["id", "label", "packed"])

    label = F.col(label_col) if label_col else F.lit(None).cast("int")
    rows = table.select(F.col(id_col).alias("id"), label.alias("label"), F.col(vector_col).alias("vector"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return stored(rows.mapInArrow(pack, f"id {types['id']}, label {types['label']}, packed binary"), "integer-vectors")


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), -1)


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> Codebooks | None:
    """Entries that start as the vectors with the least ids and move to the means of their vectors; None without vectors.

    ``vectors`` has rows (id, packed), packed being 32-bit integers.
    """
    spark = vectors.sparkSession
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "packed").select("packed").limit(ENTRIES).collect()
    if not first:
        return None
    start = np.stack([np.frombuffer(r["packed"], np.int32) for r in first]).astype(np.int64)
    entries = np.stack(np.split(start, PARTS, axis=1))
    width = entries.shape[2]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(Codebooks(entries))

        def add_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            books: Codebooks = shared.value
            n = books.entries.shape[1]
            counts, sums = np.zeros((PARTS, n), np.int64), np.zeros(books.entries.shape, np.int64)
            for batch in batches:
                values = _unpacked(batch.column("packed"))
                codes, _ = books.encode(values)
                for part, own in enumerate(np.split(values, PARTS, axis=1)):
                    counts[part] += np.bincount(codes[:, part], minlength=n)
                    for d in range(own.shape[1]):
                        sums[part, :, d] += np.bincount(codes[:, part], own[:, d], n).astype(np.int64)
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
                                              pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

        partial = vectors.select("packed").mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
        totals = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[d]) for d in range(width))).alias("sums"))
        entries = entries.copy()
        for row in totals.collect():
            entries[row["part"], row["entry"]] = [s // row["n"] for s in row["sums"]]
        shared.unpersist()
    return Codebooks(entries)


def encode_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str | None = None, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """Rows (``id``, ``label``, ``code``, ``error``) of all usable vectors, and the codebooks that read the codes.

    ``code`` has one byte for each part, ``error`` is the squared distance between the vector and what its code stands for.
    """
    vectors = _integers(table, id_col, vector_col, label_col)
    books = learn_codebooks(vectors, rounds)
    shared = table.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes, errors = shared.value.encode(_unpacked(batch.column("packed")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                                              pa.array(errors.sum(axis=1))], ["id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(encode, f"id {types['id']}, label {types['label']}, code binary, error long"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector of the ``embeddings`` table, with its error and that of all vectors of its label."""
    coded, books = encode_vectors(read_table(spark, tables_dir, "embeddings"), label_col="label")
    coded = stored(coded, "vector-codes")
    labels = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256"))
