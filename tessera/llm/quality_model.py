"""Document quality from random-indexing word vectors and a two-layer network.

Every word is hashed to one of 4,096 rows and every row owns a sparse random index vector. A word's
vector is the sum of the index vectors of its neighbours, counted over the whole corpus; the sums
have a fixed size, so tasks add up their own and only those travel. A document is the mean of its
word vectors, which a small network turns into a probability. A temperature, fitted on documents
that the network did not see, keeps the probabilities honest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import append_columns

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")
ROWS, SIZE, ENTRIES, BLOCKS = 4_096, 64, 4, 64
AGAIN = 0  # the row of a word that repeats the one before it
CACHED_WORDS = 500_000
_random = np.random.default_rng(7)
PLACES = _random.integers(0, SIZE, (ROWS, ENTRIES))
SIGNS = _random.choice([-1, 1], (ROWS, ENTRIES))


class WordRows(dict):
    """Row of each word; words in capitals share one, and so do numbers of one length."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        kind = ("<capitals>" if len(word) > 1 and word.isupper()
                else f"<{len(word)} digits>" if word.isdigit() else word.lower())
        self[word] = row = 1 + xxhash.xxh3_64_intdigest(kind) % (ROWS - 1)
        return row


def word_rows(text: str | None, rows: WordRows) -> np.ndarray:
    """The rows of a text's words and marks in order."""
    words = TOKEN.findall(text or "")
    ids = np.fromiter(map(rows.__getitem__, words), np.int64, len(words))
    ids[1:][ids[1:] == ids[:-1]] = AGAIN
    return ids


def add_contexts(total: np.ndarray, words: np.ndarray, neighbours: np.ndarray) -> None:
    """Add each neighbour's index vector to the row of its word in the flat array ``total``."""
    at = (words[:, None] * SIZE + PLACES[neighbours]).ravel()
    total += np.bincount(at, SIGNS[neighbours].ravel(), ROWS * SIZE).astype(np.int64)


def fit_word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit vectors, one for each of the ``ROWS`` rows, from all texts of ``documents``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total, held = WordRows(), np.zeros(ROWS * SIZE, np.int64), []
        for batch in batches:
            for text in batch.column(0):
                held.append(word_rows(text.as_py(), rows))
                if sum(map(len, held[-64:])) > 100_000 or len(held) >= 256:
                    _count(total, held)
                    held = []
        _count(total, held)
        if total.any():
            yield _blocks(range(BLOCKS), total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(*(column.to_pylist() for column in batch.columns)):
                sums[block] = sums.get(block, 0) + np.frombuffer(values, np.int64)
        if sums:
            yield _blocks(sums, np.concatenate(list(sums.values())))

    schema = "block int, sums binary"
    parts = (documents.select("text").mapInArrow(count, schema).repartition(BLOCKS, "block")
             .mapInArrow(add, schema).collect())
    total = np.zeros((BLOCKS, ROWS * SIZE // BLOCKS))
    for part in parts:
        total[part.block] = np.frombuffer(part.sums, np.int64)
    vectors = total.reshape(ROWS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def _count(total: np.ndarray, held: list[np.ndarray]) -> None:
    if held:
        # -1 between documents keeps their words apart
        ids = np.concatenate([part for ids in held for part in (ids, [-1])]).astype(np.int64)
        both = (ids[1:] >= 0) & (ids[:-1] >= 0)
        left, right = ids[:-1][both], ids[1:][both]
        add_contexts(total, left, right)
        add_contexts(total, right, left)


def _blocks(names, total: np.ndarray) -> pa.RecordBatch:
    parts = [part.tobytes() for part in np.split(total, len(names))]
    return pa.RecordBatch.from_arrays([pa.array(list(names), pa.int32()), pa.array(parts, pa.binary())],
                                      names=["block", "sums"])


def pooled(texts: list[str | None], vectors: np.ndarray, rows: WordRows) -> np.ndarray:
    """Mean word vector of each text, and the logarithm of its number of words."""
    out = np.zeros((len(texts), SIZE + 1), np.float32)
    for i, text in enumerate(texts):
        ids = word_rows(text, rows)
        if len(ids):
            times = np.bincount(ids, minlength=ROWS)
            used = np.nonzero(times)[0]
            out[i, :SIZE] = times[used] @ vectors[used] / len(ids)
        out[i, SIZE] = np.log1p(len(ids))
    return out


@dataclass
class QualityModel:
    """Word vectors, the scaling of their pooled values, network weights and temperature."""

    vectors: np.ndarray
    scaling: tuple[np.ndarray, np.ndarray]
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled_texts: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = (pooled_texts - self.scaling[0]) / self.scaling[1]
        return (np.tanh(x @ w1 + b1) @ w2 + b2)[:, 0]

    def score(self, pooled_texts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(pooled_texts) / self.temperature))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 400,
                  rate: float = 0.01, decay: float = 1e-3) -> list[np.ndarray]:
    """Weights of a tanh layer and a logistic output, by Adam over all rows in every step."""
    random = np.random.default_rng(11)
    layers = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, 1 / np.sqrt(hidden), (hidden, 1)), np.zeros(1)]
    first, second = ([np.zeros_like(w) for w in layers] for _ in range(2))
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = layers
        h = np.tanh(x @ w1 + b1)
        error = (1 / (1 + np.exp(-(h @ w2 + b2))) - y[:, None]) / len(y)
        back = error @ w2.T * (1 - h * h)
        slopes = [x.T @ back + decay * w1 / len(w1), back.sum(0), h.T @ error + decay * w2 / len(w2),
                  error.sum(0)]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def best_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature at which the labels are most likely, between 0.25 and 8."""
    choices = np.geomspace(0.25, 8, 61)
    loss = [np.logaddexp(0, np.where(y > 0, -1, 1) * logits / t).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Fit word vectors on all ``documents`` and the network on ``labels`` (doc_id, quality).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their ids; every fifth of
    them only sets the temperature. Without labels of both kinds every document gets one score.
    """
    vectors = fit_word_vectors(documents)
    sample = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def start():
        known = WordRows()
        return lambda texts: [list(pooled(texts, vectors, known).astype(np.float64))]

    found = (append_columns(rows, ["text"], {"pooled": "array<double>"}, start)
             .select("doc_id", "pooled", "quality").orderBy("doc_id").collect())
    x = np.array([r.pooled for r in found], float).reshape(len(found), SIZE + 1)
    y = np.array([r.quality for r in found], float)
    aside = np.arange(len(y)) % 5 == 4
    if len(np.unique(y[~aside])) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        empty = [np.zeros((SIZE + 1, 1)), np.zeros(1), np.zeros((1, 1)),
                 np.array([np.log(share / (1 - share))])]
        return QualityModel(vectors, (np.zeros(SIZE + 1), np.ones(SIZE + 1)), empty)
    scaling = (x[~aside].mean(0), x[~aside].std(0) + 1e-6)
    layers = train_network((x[~aside] - scaling[0]) / scaling[1], y[~aside])
    model = QualityModel(vectors, scaling, layers)
    if aside.any():
        model.temperature = best_temperature(model.logits(x[aside]), y[aside])
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``quality_score`` between 0 and 1, from each whole text alone.

    Null and empty texts are scored as texts without words. A column of that name is replaced.
    """
    def start():
        known = WordRows()
        return lambda texts: [model.score(pooled(texts, model.vectors, known)).astype(np.float64)]

    return append_columns(documents, ["text"], {"quality_score": "double"}, start)
