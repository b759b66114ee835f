"""Periodic runs against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kontora.llm.periodic_runs import RunRule, collapse_runs, find_runs, run_digests


def brute_runs(words: list, rule: RunRule) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // rule.periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, period))
            if end > start and length >= rule.least(period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


@pytest.mark.parametrize("rule", [RunRule(), RunRule(words=2, periods=2), RunRule(words=9, periods=3)])
def test_runs_equal_brute_force(rule):
    rng = random.Random(6)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(50))]
        if words and rng.random() < 0.5:
            at, period = rng.randrange(len(words)), rng.randrange(1, 8)
            words = words[:at] + (words[at:at + period] * len(words))[: len(words) - at]
        assert find_runs(np.array([*words, 99]), rule) == brute_runs(words, rule)


def test_texts_keep_one_period_of_each_run(spark):
    rows = [(1, "so " + "ha " * 9 + "end"), (2, "a b c  a b c\ta b c a b\nc a x"), (3, None), (4, " \n "), (5, "Ha ha " * 3), (6, "é é é é é é"), (6, "é é é é é"), (None, "x " * 20_000)]
    table = spark.createDataFrame([(i, t, "y", 1) for i, t in rows], "doc_id long, text string, runs string, length int")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(table).collect()), key=str)
    assert got == sorted([(1, [(1, 9, 1)], "so ha end"), (2, [(0, 13, 3)], "a b c x"), (3, [], ""), (4, [], ""), (5, [], "Ha ha Ha ha Ha ha"),
                          (6, [(0, 6, 1)], "é"), (6, [], "é é é é é"), (0, [(0, 20_000, 1)], "x")], key=str)


def test_the_run_of_most_periods_is_reported(spark):
    text = "a b " * 4 + "c d e " * 5 + "f"
    table = spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")
    got = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(collapse_runs(table)).collect()}
    assert got == {1: (2, 8, 15, 3, 5000), 2: (0, None, None, None, None)}
    assert run_digests(collapse_runs(table.limit(0))).count() == 0
