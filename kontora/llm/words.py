"""Words of Arrow text columns as 64-bit hashes, computed on whole columns with numpy.

A word is a maximal run of bytes that are not delimiters. All delimiters are
ASCII, so working on UTF-8 bytes gives the same words as working on
characters. Letters A-Z count as a-z. Two different words share a hash with a
probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
NON_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _letter_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


LETTERS = _letter_values()


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; kept between calls."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows one after another, and where each row begins (and the last ends). Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch holding about ``most`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(a, b - a)


@dataclass
class Words:
    """Hashes of all words of a column; row i holds words ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def words(column: pa.Array, delimiters: bytes = SPACES) -> Words:
    data, offsets = text_bytes(column)
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = np.ones(256, bool)
    inside[list(delimiters)] = False
    inside = np.take(inside, data)
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:n]
    ends = inside
    ends[:-1] &= ~inside[1:] | first[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.take(LETTERS, data)
    sums *= powers(_BASE, n)
    np.cumsum(sums, out=sums)
    hashes = sums[ends]
    hashes[1:] -= np.where(starts[1:] > 0, sums[starts[1:] - 1], np.uint64(0))
    if len(starts) and starts[0] > 0:
        hashes[0] -= sums[starts[0] - 1]
    hashes *= powers(_INVERSE, n)[starts]
    return Words(mix(hashes), np.searchsorted(starts, offsets).astype(np.int64))


def shingles(found: Words, size: int) -> Words:
    """Hashes of all runs of ``size`` words within a row; a row with fewer words, but not none, has one run of them all."""
    counts = found.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(rows[-1]) - np.repeat(rows[:-1], runs) + np.repeat(found.rows[:-1], runs)
    last = np.repeat(found.rows[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate((found.hashes, np.zeros(1, np.uint64)))
    for k in range(size):
        here = at + k
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += np.where(here < last, padded[np.minimum(here, len(padded) - 1)], np.uint64(k + 1))
    return Words(mix(out), rows)
