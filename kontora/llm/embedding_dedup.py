"""Near duplicates among embeddings: vectors whose cosine is above a threshold.

1. Random projections take each vector to points in eight dimensions, which are decoded
   to points of the lattice E8. In each of several tables, a vector lies in the cell of its nearest lattice
   points and in the neighbouring cells next to it. Similar vectors share a cell in some table.
2. Vectors of one cell are compared by short sketches, one bit for each side of a random
   plane. A task that holds many nearly equal vectors of a cell sends on one that stands for them, with a wider
   limit to make up for it, so a cell in which a third of all vectors lie stays small.
3. What hangs together that way is compared exactly, in double precision. Large groups
   are cut into blocks, and every pair of blocks is a piece of work of its own. All links within a group count,
   also those that no cell has shown.

Equal vectors are compared once. The cells get finer and the tables more as the number of
vectors grows, so that a cell holds few strangers and a pair at the threshold is found with a
probability of about 0.97; closer pairs are found more surely.

Defined results: vectors that are null, zero, hold null or non-finite components or differ in length from most
others link with nothing. Rows with a null or repeated id are vectors of their own; a null id counts as the least one.
Columns other than id and vector are ignored by ``link_vectors``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.components import connected_components
from kontora.llm.lattice import nearest_points, next_points
from kontora.llm.row_keys import NO_ID, with_row_keys
from kontora.llm.stored import stored
from kontora.llm.vectors import common_width, finite_vectors
from kontora.llm.words import mix
from kontora.sources.tables import read_table

#: For up to so many vectors: lattice points that make a cell, scale of the projection, tables.
SETTINGS = ((10**5, 1, 5.0, 10), (10**7, 2, 4.0, 11), (1 << 62, 3, 4.0, 20))
SKETCH_BITS = 256
#: A vector stands for others of its cell whose sketches differ in no more bits than these.
STANDS_FOR = 21
#: Vectors that a task holds before it passes their cells on, and vectors in a block of a large group.
GATHERED = 20_000
BLOCK = 256
SLOT = "bucket int, cells binary, keys binary, sketches binary, reach binary"


@dataclass
class LatticeTables:
    """The projections of all tables and of the sketch, for vectors of one width."""

    width: int
    rows: int
    cosine: float
    seed: int = 11
    cells: np.ndarray = field(init=False)
    planes: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        _, blocks, scale, tables = next(s for s in SETTINGS if self.rows <= s[0])
        rng = np.random.default_rng(self.seed)
        # A cell is as wide as vectors at the threshold are apart; 0.447 is that distance for a cosine of 0.9.
        scale *= 0.447 / max(np.sqrt(2 - 2 * self.cosine), 1e-3) / 8
        self.cells = rng.standard_normal((tables, blocks, self.width, 8)) * scale
        self.planes = rng.standard_normal((self.width, SKETCH_BITS))

    @property
    def most_bits(self) -> int:
        """Sketches of linked vectors differ in no more bits, but for one pair in ten thousand."""
        share = np.arccos(self.cosine) / np.pi
        return int(np.ceil(SKETCH_BITS * share + 3.8 * np.sqrt(SKETCH_BITS * share * (1 - share))))

    def sketches(self, units: np.ndarray) -> np.ndarray:
        return np.packbits(units @ self.planes > 0, axis=1).view(np.uint64)

    def cells_of(self, units: np.ndarray) -> np.ndarray:
        """The cells of each vector in all tables: its own and the neighbours next to it."""
        found = []
        for table, projections in enumerate(self.cells):
            near = []
            for projection in projections:
                points = units @ projection
                own = nearest_points(points)
                near.append([_name(own), _name(next_points(points, own))])
            for choice in product((0, 1), repeat=len(near)):
                name = np.full(len(units), table + 1, np.uint64)
                for block, pick in zip(near, choice, strict=True):
                    name = mix(name * np.uint64(0x9E3779B97F4A7C15) + block[pick])
                found.append(name)
        return np.stack(found, axis=1)


def _name(points: np.ndarray) -> np.ndarray:
    """A number for each lattice point."""
    whole = (2 * points).astype(np.int64).astype(np.uint64)
    name = np.zeros(len(points), np.uint64)
    for column in whole.T:
        name = mix(name * np.uint64(0xD6E8FEB86659FD93) + column + np.uint64(1))
    return name


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits sketches differ."""
    return np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)


def stand_for_others(cells: np.ndarray, keys: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Rows that go on, how far each reaches, and links (key, key) of the others to the rows that stand for them. Rows are in order of their cells."""
    goes, reach, links = np.ones(len(cells), bool), np.zeros(len(cells), np.uint8), []
    rest = np.arange(len(cells))
    while len(rest):
        new = np.concatenate(([True], cells[rest][1:] != cells[rest][:-1]))
        first = rest[np.maximum.accumulate(np.where(new, np.arange(len(rest)), 0))]
        near = ~new & (_apart(sketches[rest], sketches[first]) <= STANDS_FOR)
        goes[rest[near]] = False
        reach[first[near]] = STANDS_FOR
        links.append(np.stack((keys[rest[near]], keys[first[near]]), axis=1))
        if 20 * near.sum() < (~new).sum() or not near.any():
            break
        rest = rest[~new & ~near]
    return np.flatnonzero(goes), reach[goes], links


def near_in_cells(cells: np.ndarray, keys: np.ndarray, sketches: np.ndarray, reach: np.ndarray, most_bits: int) -> np.ndarray:
    """Links (key, key) between rows of one cell whose sketches are near."""
    order = np.argsort(cells, kind="stable")
    cells, keys, sketches, reach = cells[order], keys[order], sketches[order], reach[order].astype(np.int64)
    after = np.searchsorted(cells, cells, "right") - np.arange(len(cells)) - 1
    links, step = [np.zeros((0, 2), np.int64)], 1
    while len(at := np.flatnonzero(after >= step)):
        near = at[_apart(sketches[at], sketches[at + step]) <= most_bits + reach[at] + reach[at + step]]
        links.append(np.stack((keys[near], keys[near + step]), axis=1))
        step += 1
    return np.unique(np.concatenate(links), axis=0)


def _link_rows(links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _candidates(units: DataFrame, tables: LatticeTables) -> DataFrame:
    """Links (a, b) between the keys of vectors that may be similar; ``units`` has rows (key, unit)."""
    bits = max(4, min(16, (tables.rows * tables.cells.shape[0] // 50_000).bit_length()))
    shared = units.sparkSession.sparkContext.broadcast(tables)

    def packets(keys: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        cells = shared.value.cells_of(vectors)
        sketches = shared.value.sketches(vectors)
        row = np.repeat(np.arange(len(keys)), cells.shape[1])
        cells = cells.ravel()
        order = np.argsort(cells, kind="stable")
        cells, row = cells[order], row[order]
        goes, reach, links = stand_for_others(cells, keys[row], sketches[row])
        cells, row = cells[goes], row[goes]
        bucket = (cells >> np.uint64(64 - bits)).astype(np.int64)
        cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)]
        own = list(zip(cuts[:-1], cuts[1:], strict=True))
        columns = [cells, keys[row], sketches[row], reach]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]], pa.int32()), *(pa.array([c[i:j].tobytes() for i, j in own], pa.binary()) for c in columns)], names)
        links = np.unique(np.concatenate(links), axis=0)
        # Links travel as packets without cells, spread over all buckets.
        yield pa.RecordBatch.from_arrays([pa.array([int(keys[0]) % (1 << bits)], pa.int32()), pa.nulls(1, pa.binary()), pa.array([links.tobytes()], pa.binary()), *[pa.nulls(1, pa.binary())] * 2], names)

    names = ["bucket", "cells", "keys", "sketches", "reach"]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, vectors, held = [], [], 0
        for batch in filter(len, batches):
            keys.append(batch.column("key").to_numpy())
            vectors.append(_unpacked(batch.column("unit")))
            held += len(batch)
            if held >= GATHERED:
                yield from packets(np.concatenate(keys), np.concatenate(vectors))
                keys, vectors, held = [], [], 0
        if held:
            yield from packets(np.concatenate(keys), np.concatenate(vectors))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for packet in batch.to_pylist():
                if packet["cells"] is None:
                    yield _link_rows(np.frombuffer(packet["keys"], np.int64).reshape(-1, 2))
                    continue
                if held and held[0]["bucket"] != packet["bucket"]:
                    yield _link_rows(_met(held, shared.value.most_bits))
                    held = []
                held.append(packet)
        if held:
            yield _link_rows(_met(held, shared.value.most_bits))

    dealt = units.mapInArrow(scatter, SLOT).repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(meet, "a long, b long")


def _met(packets: list[dict], most_bits: int) -> np.ndarray:
    cells, keys, sketches, reach = (np.frombuffer(b"".join(p[name] for p in packets), kind)
                                    for name, kind in (("cells", np.uint64), ("keys", np.int64), ("sketches", np.uint64), ("reach", np.uint8)))
    return near_in_cells(cells, keys, sketches.reshape(len(cells), -1), reach, most_bits)


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit_vectors(keyed: DataFrame, key: str, vector_col: str, width: int) -> DataFrame:
    """Rows (key, unit, digest) of the vectors that can be compared, in double precision and of length 1."""

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, places = finite_vectors(batch.column("vector"), width)
            # Dividing by the greatest component first keeps squares from overflowing or vanishing.
            greatest = np.abs(values).max(axis=1, initial=0)
            values, places = values[greatest > 0] / greatest[greatest > 0, None], places[greatest > 0]
            packed = [v.tobytes() for v in values / np.sqrt((values**2).sum(axis=1, keepdims=True))]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(places)), pa.array(packed, pa.binary()),
                                              pa.array([blake2b(p, digest_size=16).digest() for p in packed], pa.binary())], ["key", "unit", "digest"])

    return keyed.select(F.col(key).alias("key"), F.col(vector_col).alias("vector")).mapInArrow(unit, "key long, unit binary, digest binary")


def linked_in_pair(left: np.ndarray, right: np.ndarray, keys: tuple[np.ndarray, np.ndarray], linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least key that links between the rows of ``left`` and ``right`` lead to, for each row of both."""
    a, b = keys[0].copy(), keys[1].copy()
    most = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b, np.where(linked, a[:, None], most).min(axis=0, initial=most))
        new_a = np.minimum(a, np.where(linked, new_b, most).min(axis=1, initial=most))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def _verified(members: DataFrame, cosine: float) -> DataFrame:
    """Rows (key, n, least) per vector and pair of blocks: how many vectors it links with there, copies included, and the least key that it is linked to.

    ``members`` has rows (component, blocks, key, copies, unit).
    """
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    dealt = members.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "key", "copies", "unit")

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        units, keys, copies, own = _unpacked(table.column("unit")), table.column("key").to_numpy(), table.column("copies").to_numpy(), table.column("own").to_numpy()
        same = table.column("low")[0].as_py() == table.column("high")[0].as_py()
        first = np.ones(len(own), bool) if same else own == table.column("low")[0].as_py()
        second = first if same else ~first
        linked = units[first] @ units[second].T >= cosine
        if same:
            np.fill_diagonal(linked, False)
        least = linked_in_pair(units[first], units[second], (keys[first], keys[second]), linked)
        found = [(keys[first], linked @ copies[second], least[0])]
        if not same:
            found.append((keys[second], copies[first] @ linked, least[1]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)], ["key", "n", "least"])

    def by_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, name = [], None
        for batch in filter(len, batches):
            names = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("component", "low", "high")], axis=1)
            cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1), len(batch)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if held and tuple(names[i]) != name:
                    yield compare(held)
                    held = []
                name = tuple(names[i])
                held.append(batch.slice(i, j - i))
        if held:
            yield compare(held)

    keys = ("component", "low", "high")
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(by_pair, "key long, n long, least long")


def link_vectors(table: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` (the least id that links lead to) and ``kept``, true for one vector of each component."""
    keyed, key, are_ids = with_row_keys(table, id_col, vector_col)
    width = common_width(table, vector_col)
    units = stored(_unit_vectors(keyed, key, vector_col, width), "unit-vectors")
    # Equal vectors: the least key stands for all.
    first = stored(units.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    copies = stored(units.select("key", "digest").join(first.filter("copies > 1"), "digest").select("key", "first", "copies"), "equal-vectors")
    maybe = _candidates(units.select("key", "unit"), LatticeTables(width, units.count(), cosine))
    groups = connected_components(maybe)
    distinct = groups.join(first.select(F.col("first").alias("vertex"), "copies"), "vertex")
    sizes = distinct.groupBy("component").count().filter("count > 1").select("component", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    members = stored(distinct.join(sizes, "component").select("component", "blocks", F.col("vertex").alias("key"), "copies"), "similar-vectors")
    found = stored(_verified(members.join(units.select("key", "unit"), "key"), cosine), "verified-links")
    linked = found.groupBy("key").agg(F.sum("n").alias("n"))
    components = connected_components(found.filter("key <> least").select(F.col("key").alias("a"), F.col("least").alias("b")))
    known = stored(linked.join(components, F.col("key") == F.col("vertex")).select(F.col("key").alias("first"), "n", "component"), "linked-vectors")
    rows = keyed.select(F.col(key).alias("key"), F.col(id_col).cast("long").alias("id")).join(copies, "key", "left")
    rows = rows.withColumn("first", F.coalesce("first", "key")).join(known, "first", "left").select(
        "key", "id", (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"), F.coalesce("component", "first").alias("component"))
    kept = (F.col("key") == F.col("component")).alias("kept")
    if are_ids:
        return rows.select(F.col("id").alias("vec_id"), "n_links", F.nullif("component", F.lit(NO_ID)).alias("component_id"), kept)
    least = keyed.select(F.col(key).alias("component"), F.col(id_col).cast("long").alias("component_id"))
    return rows.join(least, "component").select(F.col("id").alias("vec_id"), "n_links", "component_id", kept)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all vectors of the ``embeddings`` table at a cosine of 0.9."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
