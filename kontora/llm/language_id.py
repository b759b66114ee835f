"""Language identification with a byte convolutional network.

The network embeds bytes, slides filters of several widths over a window of
fixed length, keeps each filter's largest answer and maps these to languages with
a softmax. It is trained with numpy on a bounded sample of labelled documents
and then applied to all windows of every text; a document's probabilities are
the mean over its windows. Only text enters a prediction.

Defined results: text that is null or has no letter gets ``und`` with score 0; without any
labelled text every document does; repeated rows each give a row. Other
columns are ignored by ``identify`` and returned unchanged by ``keep_identified``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.batches import in_small_batches
from kontora.llm.words import slices, text_bytes
from kontora.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: The classifier learns from about so many documents of each language, with up to ``WINDOWS_EACH`` windows of each.
SAMPLE_PER_LANGUAGE = 600
WINDOWS_EACH = 3
EPOCHS = 12
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class ByteNetwork:
    """Embedding, convolutions of several widths, max pooling and softmax over byte windows."""

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"embedding": normal(256, EMBEDDING) * 8, "out": normal(FILTERS * len(WIDTHS), len(languages)),
                        "bias": np.zeros(len(languages), np.float32)}
        for w in WIDTHS:
            self.weights[f"filter{w}"] = normal(w * EMBEDDING, FILTERS)
            self.weights[f"bias{w}"] = np.zeros(FILTERS, np.float32)

    def _columns(self, embedded: np.ndarray, width: int) -> np.ndarray:
        """All runs of ``width`` embedded bytes within each window, side by side."""
        n, length, size = embedded.shape
        a, b, c = embedded.strides
        return np.lib.stride_tricks.as_strided(embedded, (n, length - width + 1, width * size), (a, b, c))

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        embedded = self.weights["embedding"][windows]
        embedded[windows == 0] = 0
        best, where = [], []
        for w in WIDTHS:
            columns = self._columns(embedded, w)
            answers = (columns.reshape(-1, columns.shape[2]) @ self.weights[f"filter{w}"]).reshape(*columns.shape[:2], FILTERS)
            best.append(answers.max(axis=1) + self.weights[f"bias{w}"])
            where.append(answers)
        return np.maximum(np.concatenate(best, axis=1), 0), where, embedded

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = self.pooled(windows)[0] @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64, rate: float = 0.004, seed: int = 7) -> None:
        """Adam on the cross entropy."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for begin in range(0, len(order), batch):
                chosen = order[begin: begin + batch]
                step += 1
                for k, g in self._gradients(windows[chosen], labels[chosen]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= (rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        pooled, answers, embedded = self.pooled(windows)
        n = len(windows)
        scores = pooled @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[np.arange(n), labels] -= 1
        error /= n
        found = {"out": pooled.T @ error, "bias": error.sum(axis=0), "embedding": np.zeros_like(self.weights["embedding"])}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        for i, w in enumerate(WIDTHS):
            part = back[:, i * FILTERS: (i + 1) * FILTERS]
            # only the place of each filter's largest answer takes part
            at = answers[i].argmax(axis=1)
            rows = np.repeat(np.arange(n), FILTERS)
            runs = self._columns(embedded, w)[rows, at.ravel()].reshape(n, FILTERS, -1)
            found[f"filter{w}"] = np.einsum("nfk,nf->kf", runs, part)
            found[f"bias{w}"] = part.sum(axis=0)
            into = (part[:, :, None] * self.weights[f"filter{w}"].T[None]).reshape(-1, EMBEDDING)
            places = (at[:, :, None] + np.arange(w)).reshape(n, -1)
            letters = np.take_along_axis(windows, places, axis=1).ravel()
            np.add.at(found["embedding"], letters, into)
        return found


def byte_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of fixed length, the last of each filled up with zeros, and the number of windows of each text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    out = np.zeros(counts.sum() * WINDOW, np.uint8)
    shift = np.repeat((np.cumsum(counts) - counts) * WINDOW - offsets[:-1], sizes)
    out[np.arange(len(data)) + shift] = data
    return out.reshape(-1, WINDOW), counts


def held_out(id_col: str = "doc_id") -> Column:
    """Documents that never enter the training: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_language_network(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                           per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Learn from a bounded sample of ``labelled``: windows drawn from about ``per_language`` texts of each language."""
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null and text is not null")
    # Copies of a text count once and are drawn together; only one of them comes to the driver.
    counts = {r["lang"]: r["count"] for r in usable.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    rates = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    place = [F.substring("text", (1 + F.pmod(F.xxhash64("text", F.lit(i)), F.greatest(F.length("text") - WINDOW, F.lit(1)))).cast("int"), F.lit(WINDOW)) for i in range(WINDOWS_EACH)]
    rows = usable.filter(draw < F.element_at(rates, F.col("lang"))).select("lang", F.explode(F.array_distinct(F.array(*place))).alias("piece")).distinct().collect()
    rows = sorted((r["lang"], r["piece"]) for r in rows if has_letter(r["piece"]))
    if not rows:
        return None
    languages = sorted({r[0] for r in rows})
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for i, (_, piece) in enumerate(rows):
        piece = piece.encode()[:WINDOW]
        windows[i, : len(piece)] = np.frombuffer(piece, np.uint8)
    network = ByteNetwork(languages)
    network.train(windows, np.array([languages.index(r[0]) for r in rows]))
    return network


def _predict(network: ByteNetwork | None, column: pa.Array) -> tuple[list[str], np.ndarray]:
    known = np.array([has_letter(t) for t in column.to_pylist()], bool)
    if network is None or not known.any():
        return [UNKNOWN] * len(column), np.zeros(len(column))
    windows, counts = byte_windows(*text_bytes(column))
    sums = np.zeros((len(column), len(network.languages)))
    owner = np.repeat(np.arange(len(column)), counts)
    for begin in range(0, len(windows), 512):
        np.add.at(sums, owner[begin: begin + 512], network.probabilities(windows[begin: begin + 512]))
    mean = sums / np.maximum(counts, 1)[:, None]
    best = mean.argmax(axis=1)
    return [network.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, np.minimum(mean.max(axis=1), 1.0), 0.0)


def identify(documents: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                languages, scores = _predict(shared.value, part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(languages, pa.string()), pa.array(scores)],
                                                 ["doc_id", "held_out", "lang_pred", "score"])

    rows = in_small_batches(documents).select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, f"doc_id {documents.schema[id_col].dataType.simpleString()}, held_out boolean, lang_pred string, score double")


def keep_identified(documents: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """The documents in which a language was found; columns stay as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.filter(pa.array([x != UNKNOWN for x in _predict(shared.value, part.column(text_col))[0]], pa.bool_()))

    return in_small_batches(documents).mapInArrow(keep, documents.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of the ``documents`` table, learned from two thirds of its labels."""
    documents = read_table(spark, tables_dir, "documents")
    return identify(documents, train_language_network(documents.filter(~held_out())))
