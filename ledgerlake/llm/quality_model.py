"""Document quality from learned subword embeddings.

Each word stands for itself and for its character n-grams, each hashed to one of
a fixed number of small vectors. A text is the mean of all these vectors, and a
softmax layer over that mean gives the probability of good quality. Vectors and
layer are learned together by stochastic gradient descent. As averaging is linear,
a word's whole contribution to a score is one number, remembered per word.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import labelled_texts

MAX_LABELLED = 2_000  #: most labelled documents that a model is fitted on
BUCKETS = 2**14
WIDTH = 8
NGRAMS = (2, 3, 4)
AGAIN = "<again>"  #: stands for a word that repeats the one before it


def features(word: str) -> list[int]:
    """Vector numbers of a word and of its character n-grams."""
    marked = f"<{word}>"
    grams = [marked, *(marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1))]
    return [zlib.crc32(g.encode()) % BUCKETS for g in grams]


def repeats(words: list[str]) -> int:
    return sum(map(operator.eq, words, words[1:]))


@dataclass
class QualityModel:
    """What each vector adds to the log-odds of good quality, and the constant part."""

    weights: np.ndarray
    bias: float


class WordWeights(dict):
    """Per word, the sum of its vectors' weights, and as imaginary part their number."""

    def __init__(self, model: QualityModel, limit: int = 300_000):
        super().__init__()
        self.model = model
        self.weights = model.weights.tolist()
        self.limit = limit

    def __missing__(self, word: str) -> complex:
        found = features(word)
        value = complex(sum(map(self.weights.__getitem__, found)), len(found))
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def probability(self, text: str) -> float:
        words = text.split()
        total = sum(map(self.__getitem__, words), self[AGAIN] * repeats(words))
        odds = self.model.bias + (total.real / total.imag if total.imag else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _counted(texts: DataFrame) -> DataFrame:
    """Per text, the distinct vector numbers and how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, np.ndarray] = {}
            keys, counts = [], []
            for text in batch.column("text").to_pylist():
                words = text.split()
                parts = [known.setdefault(w, np.array(features(w), np.int32)) if w not in known else known[w]
                         for w in words + [AGAIN] * repeats(words)]
                key, count = np.unique(np.concatenate([np.empty(0, np.int32), *parts]), return_counts=True)
                keys.append(key.astype("<u2").tobytes())
                counts.append(count.astype("<f4").tobytes())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "label": batch.column("label"),
                                   "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})
    return texts.mapInArrow(run, "doc_id long, label int, keys binary, counts binary")


def fit_quality(docs: DataFrame, labels: DataFrame, target: str = "quality", epochs: int = 5) -> QualityModel:
    """Fit a model on whole texts with a 0/1 label, at most ``MAX_LABELLED`` of them.

    A text takes at most ``BUCKETS`` numbers, so what reaches the driver is bounded.
    Without examples of both labels, every text gets their mean as its score.
    """
    rows = _counted(labelled_texts(docs, labels, target, MAX_LABELLED)).orderBy("doc_id").collect()
    labels_seen = np.array([r["label"] for r in rows], int)
    share = (labels_seen.sum() + 1) / (len(rows) + 2)
    if labels_seen.min(initial=1) == labels_seen.max(initial=0) or not rows:
        return QualityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    texts = [(np.frombuffer(r["keys"], "<u2"), np.frombuffer(r["counts"], "<f4")) for r in rows]
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for n in random.permutation(len(texts)):
            keys, counts = texts[n]
            rate = 0.5 * (1 - step / steps)
            step += 1
            part = counts / max(counts.sum(), 1)
            mean = part @ vectors[keys]
            odds = mean @ layer + bias
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[labels_seen[n]] -= 1
            back = layer @ wrong
            layer -= rate * np.outer(mean, wrong)
            bias -= 0.1 * rate * wrong
            vectors[keys] -= (rate * len(keys) ** 0.5 * part)[:, None] * back
    toward = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ toward).astype(float), float(bias[1] - bias[0]))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a whole text is of good quality.

    A null, empty or blank text gets the score of a text without any evidence.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordWeights(model)
        for texts in batches:
            yield pa.array([known.probability(t or "") for t in texts.to_pylist()], pa.float64())

    return score(text)
