"""Bloom filters over whole tables, filled where the rows lie and small enough to be broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kontora.llm.words import mix

PROBES = 4
BITS_PER_ROW = 16
#: A filter never exceeds 32 MiB. A fuller filter finds more values that aren't in it, and still all that are.
MOST_BITS = 1 << 28
SLICE_BITS = 1 << 16

Hashes = Callable[[pa.Array], np.ndarray]


def digest_hashes(digests: pa.Array) -> np.ndarray:
    """One row of ``PROBES`` numbers for each hexadecimal digest."""
    heads = bytes.fromhex("".join(d[: 8 * PROBES] for d in digests.to_pylist()))
    return np.frombuffer(heads, ">u4").reshape(-1, PROBES).astype(np.int64)


def number_hashes(numbers: pa.Array) -> np.ndarray:
    """One row of ``PROBES`` numbers for each 64-bit number."""
    own = numbers.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.stack([(mix(own + np.uint64(k + 1)) >> np.uint64(32)).astype(np.int64) for k in range(PROBES)], axis=1)


@dataclass(frozen=True)
class BloomFilter:
    """One bit for each position; values are in it if all their positions are set."""

    packed: bytes
    bits: int
    hashes: Hashes

    def holds(self, values: pa.Array) -> np.ndarray:
        table, at = np.frombuffer(self.packed, np.uint8), self.hashes(values) % self.bits
        return ((table[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool).all(axis=1)


def fill_filter(rows: DataFrame, hashes: Hashes, times: int = 1) -> BloomFilter:
    """A filter with the positions that at least ``times`` (one or two) rows have set; ``rows`` has one column without nulls."""
    bits, n = SLICE_BITS, rows.count()
    while bits < min(MOST_BITS, n * BITS_PER_ROW):
        bits *= 2

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # a row counts once at each of its positions
            at = np.sort(hashes(batch.column(0)) % bits, axis=1)
            new = np.concatenate((np.ones((len(at), 1), bool), at[:, 1:] != at[:, :-1]), axis=1)
            found, counts = np.unique(at[new], return_counts=True)
            cuts = np.searchsorted(found, np.arange(0, bits + 1, SLICE_BITS))
            full = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                pa.array(full, pa.int32()),
                pa.array([(found[cuts[i]:cuts[i + 1]] % SLICE_BITS).astype(np.uint16).tobytes() for i in full], pa.binary()),
                pa.array([np.packbits(counts[cuts[i]:cuts[i + 1]] > 1).tobytes() for i in full], pa.binary()),
            ], ["slice", "positions", "several"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, positions, several in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = seen.setdefault(number, np.zeros(SLICE_BITS, np.uint8))
                at = np.frombuffer(positions, np.uint16)
                counts[at] = np.minimum(counts[at] + 1 + np.unpackbits(np.frombuffer(several, np.uint8), count=len(at)), 2)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int32()),
                                          pa.array([np.packbits(c >= times).tobytes() for c in seen.values()], pa.binary())], ["slice", "bits"])

    parts = rows.mapInArrow(fill, "slice int, positions binary, several binary").repartition("slice")
    whole = np.zeros((bits // SLICE_BITS, SLICE_BITS // 8), np.uint8)
    for part in parts.mapInArrow(merge, "slice int, bits binary").toLocalIterator():
        whole[part["slice"]] = np.frombuffer(part["bits"], np.uint8)
    return BloomFilter(whole.tobytes(), bits, hashes)
