"""Quality scores from random-indexing word vectors and a small neural network.

A word has a fixed sparse random vector, drawn from its hash. Its meaning vector is
the sum of the random vectors of its neighbours in all documents. Words share a
table of fixed size by hash, so the model stays small however many words there
are. A document is the mean and the spread of the vectors of its words.

A network with one hidden layer learns from labelled documents. Its outputs are
then divided by a temperature, fitted on labelled rows that it did not learn
from, so that scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.text import slices, words_of
from decanter.session import shared_dir

WORD_SLOTS = 1 << 12
SIZE = 16
REACH = 2
#: Labelled documents that the network learns from at most, chosen by the hash of their id.
MAX_LABELLED = 50_000
HIDDEN = 24
EPOCHS = 60


def _slots_and_places(hashes: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The slot of each word, and the two places and signs of its random vector."""
    slots = (hashes >> np.uint64(52)).astype(np.int64)
    part = lambda shift: ((hashes >> np.uint64(shift)) & np.uint64(SIZE - 1)).astype(np.int64)
    sign = lambda shift: 1.0 - 2.0 * ((hashes >> np.uint64(shift)) & np.uint64(1)).astype(float)
    return slots, [(part(0), sign(8)), (part(16), sign(24))]


def word_vectors(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """The meaning vector of each word slot, from the neighbours of every word of every document."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_SLOTS * SIZE)
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), split_marks=True)
            slots, random_vector = _slots_and_places(words.hashes)
            texts = words.texts()
            for step in range(1, REACH + 1):
                near = texts[step:] == texts[:-step]
                for places, signs in random_vector:
                    for here, there in ((slots[step:], slice(None, -step)), (slots[:-step], slice(step, None))):
                        total += np.bincount((here * SIZE + places[there])[near], signs[there][near], len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "total"])

    sums = np.zeros(WORD_SLOTS * SIZE)
    texts = documents.select(F.col(text_col).alias("text"))
    for row in texts.mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[row["place"]] = row["total"]
    vectors = sums.reshape(WORD_SLOTS, SIZE)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each text; zeros for a text without words."""
    words = words_of(column, split_marks=True)
    slots, _ = _slots_and_places(words.hashes)
    own = np.vstack([vectors[slots], np.zeros((1, SIZE))])
    counts = np.diff(words.first)
    sums = [np.add.reduceat(x, words.first[:-1]) * (counts > 0)[:, None] for x in (own, own**2)] if len(counts) else [own[:0]] * 2
    mean, square = (x / np.maximum(counts, 1)[:, None] for x in sums)
    return np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0))])


@dataclass
class Network:
    """Scales its input, then one hidden layer and one output divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.centre) / self.scale @ self.weights[0] + self.weights[1])
        return hidden @ self.weights[2] + self.weights[3]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, seed: int = 0) -> Network:
    """Trains on four fifths of the rows and fits the temperature on the rest; with few rows or one label, scores are the share of label 1."""
    pick = np.random.default_rng(seed)
    order = pick.permutation(len(x))
    kept, learned = order[: len(x) // 5], order[len(x) // 5 :]
    size = x.shape[1]
    weights = [pick.normal(0, size**-0.5, (size, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    share = (y.sum() + 1) / (len(y) + 2)
    weights[3][0] = np.log(share / (1 - share))
    if len(kept) < 2 or len(np.unique(y[learned])) < 2:
        return Network(np.zeros(size), np.ones(size), weights)
    network = Network(x[learned].mean(0), x[learned].std(0) + 1e-6, weights)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    turn = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(pick.permutation(learned), max(1, len(learned) // 256)):
            turn += 1
            scaled = (x[rows] - network.centre) / network.scale
            hidden = np.tanh(scaled @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            slopes = [scaled.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
            for w, slope, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= 0.005 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
    signed = network.logits(x[kept]) * np.where(y[kept] > 0, -1, 1)
    network.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: float(np.logaddexp(0, signed / t).mean()))
    return network


def quality_scores(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """``id_col`` and ``score``, the probability of label 1, for every row of ``documents``.

    Labels other than 0 and 1 are ignored. A null or empty text gets the score of
    a document without words. Repeated rows get equal scores, null ids stay null.
    """
    shared_dir(documents.sparkSession)
    vectors = word_vectors(documents, text_col)
    fields = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = fields.schema["id"].dataType.simpleString()

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = pooled(batch.column("text"), vectors).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(x), pa.list_(pa.float32()))], ["id", "x"])

    points = fields.mapInArrow(pool, f"id {kind}, x array<float>").checkpoint()
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("y"))
    rows = points.join(known, "id").orderBy(F.xxhash64("id"), "id", "y").limit(MAX_LABELLED).select("x", "y").collect()
    network = fit(np.array([r["x"] for r in rows], float).reshape(-1, 2 * SIZE), np.array([r["y"] for r in rows], float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, 2 * SIZE).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(network.scores(x))], ["id", "score"])

    return points.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
