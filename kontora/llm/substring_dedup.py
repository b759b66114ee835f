"""Removal of repeated passages with suffix arrays and longest-previous-factor arrays.

Every byte covered by a string of 100 bytes that also starts earlier, in a document with a
smaller id or further up in the same one, is removed; the first copy stays.

Suffixes of the whole corpus can't be sorted in one place, so strings that may be
equal are brought together first. Each 100-byte string is named by the least hash among the short strings within
it: equal strings have equal names, and neighbours mostly share one.

1. Names are counted; those met once can't hold a repeat.
2. Stretches of text whose names are repeated meet by name. Equal stretches are
   settled where they are read, so that a passage held by very many documents arrives
   once from each task.
3. There a suffix array of all starts gives, through previous and next smaller positions, the starts
   with an earlier match.

Defined results: null text is empty; matches never cross documents; each row is a
document of its own, also if its id is null or repeats; a null id
orders before all others. Columns other than id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.row_keys import with_row_keys
from kontora.llm.stored import stored
from kontora.llm.suffixes import dense_ranks, has_earlier, suffix_array
from kontora.llm.words import mix, powers, slices, text_bytes
from kontora.sources.tables import read_table

LENGTH = 100
#: Length of the short strings whose hashes name the long ones.
GRAM = 24
#: The hash takes the upper bits of a name while it is looked for, the place the lower ones.
PLACE_BITS = 20
NAMES_HELD = 2_000_000
BYTES_HELD = 6 << 20
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.take(_BYTES, data) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def string_names(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all 100-byte strings within a text, the name of each and the place of the short string that gives it."""
    starts, names, places = [], [], []
    most = (1 << PLACE_BITS) - LENGTH
    inner = LENGTH - GRAM + 1
    for begin in range(0, max(0, len(data) - LENGTH + 1), most):
        piece = data[begin: begin + most + LENGTH - 1]
        sums = _prefix_sums(piece)
        least = mix((sums[GRAM:] - sums[:-GRAM]) * powers(_INVERSE, len(piece) - GRAM + 1))
        least &= np.uint64(~((1 << PLACE_BITS) - 1) & 0xFFFFFFFFFFFFFFFF)
        least |= np.arange(len(least), dtype=np.uint64)
        width = 1
        while width * 2 <= inner:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < inner:
            least = np.minimum(least[: len(least) - (inner - width)], least[inner - width:])
        starts.append(np.arange(begin, begin + len(least)))
        # least hashes are small numbers; mixed again, names spread evenly over buckets
        names.append((mix(least >> np.uint64(PLACE_BITS)) >> np.uint64(PLACE_BITS)).astype(np.int64))
        places.append((least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64) + begin)
    if not starts:
        return (np.zeros(0, np.int64),) * 3
    starts, names, places = map(np.concatenate, (starts, names, places))
    whole = np.zeros(len(data) + 1, np.int64)
    sizes = np.diff(offsets)
    fits = sizes >= LENGTH
    np.add.at(whole, offsets[:-1][fits], 1)
    np.add.at(whole, offsets[1:][fits] - LENGTH + 1, -1)
    inside = np.cumsum(whole)[starts] > 0
    return starts[inside], names[inside], places[inside]


def _first_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns changes."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _repeated_names(rows: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, name) of every name that occurs at several places."""

    def settle(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(names, kind="stable")
        names, ids = names[order], ids[order]
        first = np.zeros(len(names), bool)
        first[_first_of_runs(names)] = True
        several = ~first
        several[:-1] |= several[1:]
        return names, ids, np.stack((first, several))

    def distinct(names: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        pairs = np.unique(np.stack((ids, names), axis=1), axis=0)
        return _batch(bucket=pa.array(np.full(len(pairs), -1), pa.int32()), doc_id=pa.array(pairs[:, 0]), name=pa.array(pairs[:, 1]),
                      names=pa.nulls(len(pairs), pa.binary()), ids=pa.nulls(len(pairs), pa.binary()))

    def packets(names: list[np.ndarray], ids: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, owners, (first, several) = settle(np.concatenate(names), np.concatenate(ids))
        # What repeats here is known to; one of each name goes on to meet those of other tasks.
        yield distinct(found[several], owners[several])
        found, owners = found[first], owners[first]
        bucket = found * buckets >> (64 - PLACE_BITS)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(cuts))
        yield _batch(bucket=pa.array(full, pa.int32()), doc_id=pa.nulls(len(full), pa.int64()), name=pa.nulls(len(full), pa.int64()),
                     names=pa.array([found[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary()),
                     ids=pa.array([owners[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary()))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, ids, held = [], [], 0
        for batch in batches:
            for part in slices(batch, "text", 1 << 18):
                data, offsets = text_bytes(part.column("text"))
                starts, found, places = string_names(data, offsets)
                # the same short string names many long ones: it counts once
                first = _first_of_runs(places) if len(places) else places
                names.append(found[first])
                ids.append(part.column("doc_id").to_numpy()[np.searchsorted(offsets, starts[first], side="right") - 1])
                held += len(first)
                if held > NAMES_HELD:
                    yield from packets(names, ids)
                    names, ids, held = [], [], 0
        if held:
            yield from packets(names, ids)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def several(names: list[bytes], ids: list[bytes]) -> pa.RecordBatch:
            found, owners, (_, many) = settle(np.frombuffer(b"".join(names), np.int64), np.frombuffer(b"".join(ids), np.int64))
            return distinct(found[many], owners[many]).select(["doc_id", "name"])

        bucket, names, ids = None, [], []
        for batch in batches:
            direct = batch.filter(batch.column("name").is_valid())
            if direct.num_rows:
                yield direct.select(["doc_id", "name"])
            packed = batch.filter(batch.column("names").is_valid())
            for number, some, owners in zip(packed.column("bucket").to_pylist(), packed.column("names").to_pylist(), packed.column("ids").to_pylist(), strict=True):
                if number != bucket and names:
                    yield several(names, ids)
                    names, ids = [], []
                bucket = number
                names.append(some)
                ids.append(owners)
        if names:
            yield several(names, ids)

    sent = rows.mapInArrow(name, "bucket int, doc_id long, name long, names binary, ids binary")
    return sent.repartition("bucket", "doc_id").sortWithinPartitions("bucket").mapInArrow(merge, "doc_id long, name long")


def _spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the same document that touch or overlap as one."""
    if not len(ids):
        return ids, starts, ends
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    number = np.concatenate(([0], np.cumsum(ids[1:] != ids[:-1])))
    span = int(ends.max()) + 2
    reach = np.maximum.accumulate(ends + number * span) - number * span
    first = np.concatenate(([True], (ids[1:] != ids[:-1]) | (starts[1:] > reach[:-1])))
    begins = np.flatnonzero(first)
    return ids[begins], starts[begins], reach[np.concatenate((begins[1:], [len(ids)])) - 1]


class Stretches:
    """Stretches of text, each holding neighbouring 100-byte strings of one name."""

    def __init__(self, names: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, text: np.ndarray):
        self.names, self.ids, self.starts, self.sizes, self.text = names, ids, starts, sizes, text
        self.at = np.concatenate(([0], np.cumsum(sizes)))

    def take(self, chosen: np.ndarray) -> Stretches:
        sizes = self.sizes[chosen]
        places = np.arange(sizes.sum()) + np.repeat(self.at[:-1][chosen] - (np.cumsum(sizes) - sizes), sizes)
        return Stretches(self.names[chosen], self.ids[chosen], self.starts[chosen], sizes, self.text[places])

    def settle_equal(self) -> tuple[Stretches, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The first of each group of equal stretches, in order of the text, and the spans of the others, which repeat it."""
        sums = _prefix_sums(self.text)
        content = mix((sums[self.at[1:]] - sums[self.at[:-1]]) * powers(_INVERSE, len(self.text) + 1)[self.at[:-1]] + self.sizes.astype(np.uint64))
        order = np.lexsort((self.starts, self.ids, content))
        first = np.zeros(len(order), bool)
        first[_first_of_runs(content[order])] = True
        gone = order[~first]
        kept = order[first]
        kept = kept[np.lexsort((self.starts[kept], self.ids[kept]))]
        return self.take(kept), (self.ids[gone], self.starts[gone], self.starts[gone] + self.sizes[gone])

    def repeated(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans of strings that start earlier too; the stretches must be in order of the text."""
        strings = self.sizes - LENGTH + 1
        first = np.cumsum(strings) - strings
        starts = np.arange(strings.sum()) - np.repeat(first - self.at[:-1], strings)
        padded = np.concatenate((self.text, np.zeros(8, np.uint8)))
        eight = np.zeros(len(self.text), np.uint64)
        for k in range(8):
            eight = (eight << np.uint64(8)) | padded[k: k + len(self.text)]
        order, group = suffix_array(dense_ranks(eight), starts, [*range(0, LENGTH - 8, 8), LENGTH - 8])
        again = np.sort(order[has_earlier(order, group)])
        # neighbouring starts cover one span
        runs = np.flatnonzero(np.concatenate(([True], np.diff(again) != 1))) if len(again) else again
        begin, last = again[runs], again[np.concatenate((runs[1:], [len(again)])) - 1] if len(again) else again
        own = np.searchsorted(self.at, begin, side="right") - 1
        # a run that passes the end of its stretch can't be: the last 99 bytes of a stretch start no string
        return self.ids[own], self.starts[own] + begin - self.at[own], self.starts[own] + last - self.at[own] + LENGTH


def _repeats(named: DataFrame, buckets: int) -> DataFrame:
    """Spans (doc_id, begin, end) to remove from texts that come with the repeated ``names`` they hold."""

    def removed(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        ids, starts, ends = _spans(ids, starts, ends)
        return {"doc_id": pa.array(ids, pa.int64()), "begin": pa.array(starts, pa.int64()), "end": pa.array(ends, pa.int64())}

    def packets(held: list[Stretches]) -> Iterator[pa.RecordBatch]:
        kept, gone = _joined(held).settle_equal()
        spans = removed(*gone)
        n = len(spans["doc_id"])
        yield _batch(bucket=pa.array(np.full(n, -1), pa.int32()), **spans, **{c: pa.nulls(n, pa.binary()) for c in ("names", "ids", "starts", "sizes", "text")})
        bucket = kept.names * buckets >> (64 - PLACE_BITS)
        for b in np.unique(bucket):
            part = kept.take(np.flatnonzero(bucket == b))
            yield _batch(bucket=pa.array([b], pa.int32()), **{c: pa.nulls(1, pa.int64()) for c in ("doc_id", "begin", "end")},
                         **{c: pa.array([getattr(part, c).tobytes()], pa.binary()) for c in ("names", "ids", "starts", "sizes", "text")})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, "text", 1 << 18):
                data, offsets = text_bytes(part.column("text"))
                starts, names, _ = string_names(data, offsets)
                row = np.searchsorted(offsets, starts, side="right") - 1
                runs = _first_of_runs(names, row, starts - np.arange(len(starts))) if len(starts) else starts
                wanted = part.column("names")
                lists = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
                # a row's own names only: row and name as one number
                wanted = np.unique(mix(wanted.flatten().to_numpy().astype(np.uint64)) + lists.astype(np.uint64))
                own = mix(names[runs].astype(np.uint64)) + row[runs].astype(np.uint64)
                chosen = np.flatnonzero(np.isin(own, wanted))
                if not len(chosen):
                    continue
                length = np.diff(np.concatenate((runs, [len(starts)])))[chosen] + LENGTH - 1
                runs = runs[chosen]
                places = np.arange(length.sum()) + np.repeat(starts[runs] - (np.cumsum(length) - length), length)
                held.append(Stretches(names[runs], part.column("doc_id").to_numpy()[row[runs]], starts[runs] - offsets[row[runs]], length, data[places]))
                size += len(places)
                if size > BYTES_HELD:
                    yield from packets(held)
                    held, size = [], 0
        if held:
            yield from packets(held)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(held: list[Stretches]) -> Iterator[pa.RecordBatch]:
            kept, gone = _joined(held).settle_equal()
            yield _batch(**removed(*gone))
            yield _batch(**removed(*kept.repeated()))

        bucket, held = None, []
        for batch in batches:
            direct = batch.filter(batch.column("begin").is_valid())
            if direct.num_rows:
                yield direct.select(["doc_id", "begin", "end"])
            packed = batch.filter(batch.column("text").is_valid())
            for i, number in enumerate(packed.column("bucket").to_pylist()):
                if number != bucket and held:
                    yield from spans(held)
                    held = []
                bucket = number
                held.append(Stretches(*(np.frombuffer(packed.column(c)[i].as_buffer(), np.int64) for c in ("names", "ids", "starts", "sizes")),
                                      np.frombuffer(packed.column("text")[i].as_py(), np.uint8)))
        if held:
            yield from spans(held)

    columns = "bucket int, doc_id long, begin long, end long, names binary, ids binary, starts binary, sizes binary, text binary"
    return named.mapInArrow(cut, columns).repartition("bucket", "doc_id").sortWithinPartitions("bucket").mapInArrow(match, "doc_id long, begin long, end long")


def _joined(held: list[Stretches]) -> Stretches:
    return Stretches(*(np.concatenate([getattr(h, c) for h in held]) for c in ("names", "ids", "starts", "sizes", "text")))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``."""
    keyed, key, _ = with_row_keys(documents, id_col, text_col)
    rows = keyed.select(F.col(key).alias("doc_id"), F.col(id_col).cast("long").alias("own_id"), F.col(text_col).cast("string").alias("text"))
    buckets = 1 << max(5, min(16, (documents.count() // 1000).bit_length()))
    names = stored(_repeated_names(rows.drop("own_id"), buckets).groupBy("doc_id").agg(F.collect_set("name").alias("names")), "repeated-names")
    # Both joins below read the same shuffle of the texts.
    dealt = rows.repartition("doc_id")
    spans = _repeats(dealt.join(names, "doc_id"), buckets).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text").cast(pa.binary()), batch.column("spans").to_pylist(), strict=True):
                text = text.as_py() or b""
                kept, last, removed, runs = [], 0, 0, 0
                for begin, end in sorted((s["begin"], min(s["end"], len(text))) for s in found or ()):
                    if begin > last or not runs:
                        runs += begin < end
                        kept.append(text[last:begin])
                    removed += max(0, end - max(begin, last))
                    last = max(last, end)
                out.append((b"".join(kept) + text[last:], len(text), removed, runs))
            yield _batch(doc_id=batch.column("own_id"), kept=pa.array([o[0] for o in out], pa.binary()),
                         **{c: pa.array([o[i] for o in out], pa.int64()) for i, c in enumerate(("n_bytes", "n_removed", "n_spans"), 1)})

    return dealt.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every text of the ``documents`` table once repeated passages are removed."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
