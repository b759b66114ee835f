"""Vector codes and near-duplicate embeddings against brute force on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kontora.llm import embedding_dedup, vector_codes

WIDTH = 8
SCHEMA = "vec_id long, embedding array<double>, label int, key string, code int, first int"


def turned(vector: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """A vector at the given cosine to another one of length 1."""
    other = rng.standard_normal(len(vector))
    other -= (other @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def odd_vectors(width: int) -> list:
    return [None, [], [0.0] * width, [1.0] * (width - 1), [math.nan] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), [math.inf] * width]


def brute_links(rows: dict[int, np.ndarray], cosine: float) -> dict[int, tuple[int, int]]:
    links = {a: [b for b in rows if a != b and rows[a] @ rows[b] / (np.linalg.norm(rows[a]) * np.linalg.norm(rows[b])) >= cosine] for a in rows}
    least = {a: a for a in rows}
    for _ in rows:
        least = {a: min([least[a], *(least[b] for b in links[a])]) for a in rows}
    return {a: (len(links[a]), least[a]) for a in rows}


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)  # so that the large group spans several blocks
    rng = np.random.default_rng(3)
    centres = [v / np.linalg.norm(v) for v in rng.standard_normal((40, 64))]
    vectors = centres[:30] + [3 * turned(c, 0.93, rng) for c in centres[:10]] + [turned(c, 0.85, rng) for c in centres[10:20]]
    vectors += [turned(centres[35], 0.97, rng) for _ in range(60)] + [centres[36]] * 40
    rows = dict(enumerate(vectors))
    odd = {1000 + i: v for i, v in enumerate(odd_vectors(64))}
    table = spark.createDataFrame([(i, v.tolist(), 0, "x", 0, 0) for i, v in rows.items()] + [(i, v, 0, "x", 0, 0) for i, v in odd.items()], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.link_vectors(table).collect()}
    want = brute_links(rows, 0.9) | {i: (0, i) for i in odd}
    assert got == {i: (n, least, i == least) for i, (n, least) in want.items()}


@pytest.mark.parametrize("setting", range(len(embedding_dedup.SETTINGS)))
def test_pairs_at_the_threshold_are_found_at_every_size(setting):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 96))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    others = np.stack([turned(v, 0.901, rng) for v in vectors])
    tables = embedding_dedup.LatticeTables(96, embedding_dedup.SETTINGS[setting][0], 0.9)
    meet = (tables.cells_of(vectors)[:, :, None] == tables.cells_of(others)[:, None, :]).any(axis=(1, 2))
    near = np.bitwise_count(tables.sketches(vectors) ^ tables.sketches(others)).sum(axis=1) <= tables.most_bits
    assert (meet & near).mean() >= 0.93


def test_rows_with_null_or_repeated_ids_are_vectors_of_their_own(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    table = spark.createDataFrame([(None, a), (None, b), (7, a), (7, b), (9, [1.0, 0.1, 0.0])], "vec_id long, embedding array<double>")
    got = sorted((r.vec_id or -1, r.n_links, r.component_id, r.kept) for r in embedding_dedup.link_vectors(table).collect())
    assert got == [(-1, 1, None, True), (-1, 2, None, True), (7, 1, None, False), (7, 2, None, False), (9, 2, None, False)]


def brute_codes(rows: dict[int, list[float]], parts: int = 4, rounds: int = 4) -> dict[int, tuple[str, int]]:
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in sorted(rows.items())}
    width = WIDTH // parts
    codes, errors = dict.fromkeys(whole, ""), dict.fromkeys(whole, 0)
    for part in range(parts):
        own = {i: v[part * width: (part + 1) * width] for i, v in whole.items()}
        book = list(own.values())[:256]

        def nearest(v, book):
            return min((sum((a - b) ** 2 for a, b in zip(v, e, strict=True)), k) for k, e in enumerate(book))

        for _ in range(rounds):
            groups: dict[int, list] = {}
            for v in own.values():
                groups.setdefault(nearest(v, book)[1], []).append(v)
            book = [[sum(c) // len(groups[k]) for c in zip(*groups[k], strict=True)] if k in groups else e for k, e in enumerate(book)]
        for i, v in own.items():
            error, k = nearest(v, book)
            codes[i] += f"{k:02x}"
            errors[i] += error
    return {i: (codes[i], errors[i]) for i in whole}


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    # few distinct values, so that distances tie
    rows = {i: v.tolist() for i, v in enumerate(np.round(rng.standard_normal((400, WIDTH)) * 4) / 64)}
    odd = [v for v in odd_vectors(WIDTH) if v != [0.0] * WIDTH]
    table = spark.createDataFrame([(i, v, 0, "x", 0, 0) for i, v in rows.items()] + [(1000 + i, v, 0, "x", 0, 0) for i, v in enumerate(odd)], SCHEMA)
    coded, books = vector_codes.encode_vectors(table, label_col="label")
    assert {r.id: (r.code.hex(), r.error) for r in coded.collect()} == brute_codes(rows)
    assert books.entries.shape == (4, 256, WIDTH // 4)


def test_slices_hold_the_nearest_entry_and_leave_out_others():
    rng = np.random.default_rng(2)
    entries = rng.integers(-2000, 2000, (200, 3))
    sliced, points = vector_codes.SlicedEntries(entries), rng.integers(-2000, 2000, (500, 3))
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    code, error = sliced.nearest(points)
    assert (code == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()
    marked = np.bitwise_count(sliced.candidates(points.astype(float), np.sqrt(error))).sum(axis=1)
    assert marked.min() >= 1 and marked.mean() < 20


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.link_vectors(none).count() == 0
    coded, books = vector_codes.encode_vectors(none)
    assert coded.count() == 0 and books is None
