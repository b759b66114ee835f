"""Suffix arrays over numpy sequences, built by refining ties only."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """The rank of each value among the distinct values."""
    return np.searchsorted(np.unique(values), values).astype(np.int64)


def _sorted_with_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order with where each came from. Packing both into one number sorts several times faster than argsort."""
    index_bits = max(1, int(len(keys)).bit_length())
    if len(keys) and int(keys.max()).bit_length() + index_bits <= 64:
        packed = np.sort((keys.astype(np.uint64) << np.uint64(index_bits)) | np.arange(len(keys), dtype=np.uint64))
        return (packed >> np.uint64(index_bits)).astype(np.int64), (packed & np.uint64((1 << index_bits) - 1)).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    return keys[order].astype(np.int64), order


def suffix_array(symbols: np.ndarray, starts: np.ndarray, steps: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` in order of their symbols at the distances ``steps``, and the group number of each.

    Suffixes equal in all these symbols share a group and follow by start.
    ``symbols`` are ranks from 0 up; each suffix must reach as far as the steps do.
    Each step compares one more symbol, among suffixes still tied only.
    """
    order = np.sort(starts)
    group = np.zeros(len(order), np.int64)
    tied = np.arange(len(order))
    width = int(symbols.max()).bit_length() if len(symbols) else 1
    for k in steps:
        if not len(tied):
            break
        own = group[tied]
        ranks = np.concatenate(([0], np.cumsum(own[1:] != own[:-1])))
        keys, index = _sorted_with_index((ranks << width) | symbols[order[tied] + k])
        order[tied] = order[tied][index]
        # a group is named by the slot in which it begins
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        alone = new & np.concatenate((new[1:], [True]))
        tied = tied[~alone]
    return order, group


def find(symbols: np.ndarray, suffixes: np.ndarray, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search of all queries at once: the range of suffixes that begin with the first ``lengths`` symbols of each."""

    def bound(after_equal: bool) -> np.ndarray:
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(suffixes), np.int64)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            less, equal = np.zeros(len(open_), bool), np.ones(len(open_), bool)
            for k in range(queries.shape[1]):
                live = np.flatnonzero(equal & (k < lengths[open_]))
                if not len(live):
                    break
                here, there = symbols[suffixes[middle[live]] + k], queries[open_[live], k]
                less[live] = here < there
                equal[live] = here == there
            up = less | equal if after_equal else less
            low[open_] = np.where(up, middle + 1, low[open_])
            high[open_] = np.where(up, high[open_], middle)
        return low

    return bound(False), bound(True)


def has_earlier(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether each suffix has an earlier match: a smaller value before or after it within its group of suffix order.

    ``values`` tell in which order the suffixes stand in the text. These are the previous and next smaller positions
    of the longest-previous-factor array, cut off where fewer symbols agree.
    """
    if not len(values):
        return np.zeros(0, bool)
    number = np.concatenate(([0], np.cumsum(group[1:] != group[:-1])))
    span = int(values.max()) + 1
    before = np.minimum.accumulate(values - number * span) + number * span
    after = np.minimum.accumulate((values + number * span)[::-1])[::-1] - number * span
    return (before < values) | (after < values)
