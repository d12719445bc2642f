"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Nobody has to confirm that a text is harmless: unlabelled documents stand for the
whole corpus, and the known share of toxic ones (the class prior) corrects for
those among them. The risk of calling harmless text toxic is estimated as the
unlabelled risk less the toxic documents' part of it. That estimate can fall below
zero when the model learns rows by heart; such steps are taken back, which keeps
it non-negative.

The model is linear over words, and beginnings of words, that are frequent in toxic
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.text import beginnings, slices, words_of

#: Documents that the model learns from at most, chosen by the hash of their id.
MAX_TOXIC = 5_000
MAX_UNLABELLED = 15_000
MAX_WORDS = 4_096
MIN_DOCUMENTS = 5
STEPS = 1_500
#: Lengths of word beginnings, in bytes; they recognise inflected words that were never seen.
BEGINNINGS = (4, 5)


def _word_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the words and word beginnings of all texts, and the number of the text of each."""
    words = words_of(column, lower=True, split_marks=True)
    hashes = np.concatenate([words.hashes, *(beginnings(words, size) for size in BEGINNINGS)])
    texts = np.tile(words.texts().astype(np.uint64), 1 + len(BEGINNINGS))
    both = np.unique(texts << np.uint64(32) | hashes >> np.uint64(32))
    return both.astype(np.uint32), (both >> np.uint64(32)).astype(np.int64)


def _packed(column: pa.Array) -> pa.Array:
    """The word set of each text as bytes, much smaller than a long text."""
    hashes, texts = _word_sets(column)
    edges = np.searchsorted(texts, np.arange(len(column) + 1))
    return pa.array([hashes[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())


def _opened(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(packed), np.uint32), np.repeat(np.arange(len(packed)), [len(p) // 4 for p in packed])


class ToxicityModel:
    """A weight for each known word and a threshold."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.weights = np.zeros(len(words))
        self.offset = 0.0

    def places(self, hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The known ones among the words, as places in ``weights``, and their texts."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return at[known], texts[known]

    def logits(self, places: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(texts, self.weights[places], n) + self.offset

    def scores(self, column: pa.Array) -> np.ndarray:
        logits = self.logits(*self.places(*_word_sets(column)), len(column))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(toxic: list[bytes], unlabelled: list[bytes], prior: float) -> ToxicityModel:
    """Minimises the non-negative risk over packed word sets; with nothing to learn from, every score is the prior."""
    sets = [_opened(packed) for packed in (toxic, unlabelled)]
    hashes, counts = np.unique(sets[0][0], return_counts=True)
    often = counts >= MIN_DOCUMENTS
    hashes, counts = hashes[often], counts[often]
    others, other_counts = np.unique(sets[1][0], return_counts=True)
    at = np.minimum(np.searchsorted(others, hashes), max(0, len(others) - 1))
    elsewhere = np.where(others[at] == hashes, other_counts[at], 0) if len(others) else np.zeros(len(hashes))
    gain = counts / max(1, len(toxic)) * np.log((counts / max(1, len(toxic))) / ((elsewhere + 1) / (len(unlabelled) + 1)))
    model = ToxicityModel(np.sort(hashes[np.argsort(-gain, kind="stable")[:MAX_WORDS]]))
    model.offset = float(np.log(prior / (1 - prior)))
    if not len(model.words) or not len(unlabelled):
        return model

    n = [len(toxic), len(unlabelled)]
    rows = [model.places(*s) for s in sets]
    values = np.append(model.weights, model.offset)
    first, second = np.zeros_like(values), np.zeros_like(values)

    def slope(kind: int, by_logit: np.ndarray) -> np.ndarray:
        places, texts = rows[kind]
        return np.append(np.bincount(places, by_logit[texts], len(model.words)), by_logit.sum()) / n[kind]

    for step in range(1, STEPS + 1):
        model.weights, model.offset = values[:-1], values[-1]
        logits = [model.logits(*rows[k], n[k]) for k in (0, 1)]
        chance = [1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in logits]
        harmless_risk = np.logaddexp(0, logits[1]).mean() - prior * np.logaddexp(0, logits[0]).mean()
        harmless = slope(1, chance[1]) - prior * slope(0, chance[0])
        change = prior * slope(0, chance[0] - 1) + harmless if harmless_risk >= 0 else -harmless
        change[:-1] += 1e-5 * values[:-1]
        first += 0.1 * (change - first)
        second += 0.001 * (change**2 - second)
        values = values - 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    model.weights, model.offset = values[:-1], float(values[-1])
    return model


def toxicity_scores(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """``id_col`` and ``score``, from 0 to 1, for every row of ``documents``.

    Of ``labels`` only the confirmed toxic rows and the share of them are used.
    A null or empty text has no words and gets the same low score. Repeated rows
    get equal scores, null ids stay null.
    """
    fields = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = fields.schema["id"].dataType.simpleString()
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("y"))
    n, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    prior = min(0.5, (n_toxic + 1) / (n + 2))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([_packed(batch.column("text"))], ["words"])

    def sample(ids: DataFrame, most: int) -> list[bytes]:
        # At most ``most`` short ids, so the chosen ones are safe to broadcast.
        chosen = ids.select("id").orderBy(F.xxhash64("id"), "id").limit(most).distinct()
        texts = fields.join(F.broadcast(chosen), "id").select("text")
        return texts.mapInArrow(pack, "words binary").toArrow().column("words").to_pylist()

    model = fit(sample(known.filter("y = 1"), MAX_TOXIC), sample(fields, MAX_UNLABELLED), prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.scores(batch.column("text")))], ["id", "score"])

    return fields.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
