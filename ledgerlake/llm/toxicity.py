"""Toxic passages by maximum-scoring segments of token log-odds.

Every word has a score: how much likelier it is in toxic texts, as log-odds under
a Dirichlet prior that pulls rare words towards the average. Beginnings of words are
scored too, as languages with many endings and compounds spread one stem over many
rare words. Words without clear evidence cost a little. One linear scan finds all maximal segments of a text, and
extreme-value statistics tell how many segments of such a score chance alone
would give in a text of that length. A logistic curve, fitted on labelled texts
that the word scores haven't seen, turns the evidence of a text into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.frames import hash_share, labelled_texts

MAX_LABELLED = 12_000  #: most labelled documents that the scores are learned from
PRIOR = 200.0  #: weight of the Dirichlet prior, in documents
CLEAR = 4.5  #: standard deviations by which a word must be commoner in toxic texts than chance explains
BEGINNINGS = range(4, 9)  #: lengths of the word beginnings that have scores of their own
COPIES = 0.8  #: share of all their words that two near copies have in common
COST = 0.15  #: what a word without clear evidence takes from a segment
PASSAGES = "array<struct<first_word: bigint, words: bigint, score: double, expected: double>>"


def plain_word(word: str) -> str:
    """A word in lower case without the punctuation around it."""
    word = word.lower()
    if word.isalnum():
        return word
    kept = [i for i, c in enumerate(word) if c.isalnum()]
    return word[kept[0]:kept[-1] + 1] if kept else ""


def beginnings(word: str) -> list[str]:
    """The beginnings of a plain word, marked by an asterisk, which no plain word ends in."""
    return [word[:n] + "*" for n in BEGINNINGS if n <= len(word)]


def maximal_segments(scores: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as first position, position after the last, and score.

    ``scores`` has the positions with a positive score in order; every position
    between them costs ``cost``. A segment joins the nearest earlier one that begins
    lower and ends lower. Links to it are kept, so the scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sums before and after, link
    total, end = 0.0, 0
    for at, score in scores:
        first, low = at, total - cost * (at - end)
        total, end = low + score, at + 1
        near = len(found) - 1
        while True:
            while near >= 0 and found[near][2] >= low:
                near = found[near][4]
            if near < 0 or found[near][3] >= total:
                break
            first, _, low, _, link = found[near]
            del found[near:]
            near = link
        found.append((first, end, low, total, near))
    return [(first, last, after - before) for first, last, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, extreme-value constants and the curve that calibrates them."""

    words: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0
    factor: float = 1.0
    slope: float = 0.0
    intercept: float = -3.0

    def passages(self, words: list[str], known: dict[str, float]) -> list[tuple[int, int, float, float]]:
        scores = np.fromiter((known[w] for w in words), float, len(words))
        hits = np.flatnonzero(scores)
        segments = maximal_segments([(int(i), float(scores[i])) for i in hits], COST)
        return [(first, end - first, score, self.factor * len(words) * math.exp(-self.scale * score))
                for first, end, score in segments]

    @staticmethod
    def evidence(passages: list[tuple[int, int, float, float]]) -> float:
        """Minus the logarithm of what chance would give, summed over the significant passages."""
        return sum(-math.log(max(p[3], 1e-12)) for p in passages if p[3] < 1)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(evidence) + self.intercept))))


class WordScores(dict):
    """Scores of words as they stand in a text, remembered up to a limit."""

    def __init__(self, words: dict[str, float], limit: int = 300_000):
        super().__init__()
        self.words = words
        self.limit = limit

    def __missing__(self, word: str) -> float:
        plain = plain_word(word)
        score = max(self.words.get(w, 0.0) for w in (plain, *beginnings(plain)))
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = score
        return score


def _word_counts(texts: DataFrame) -> DataFrame:
    """Per word and beginning, the toxic and other texts that hold it, near copies counted once.

    Texts with the same label are near copies if they share ``COPIES`` of their words; the one
    with the smallest id counts. They are looked for among texts whose three smallest word
    hashes agree. The empty word counts all texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted({plain_word(w) for w in t.split()} - {""}) for t in batch.column("text").to_pylist()]
            least = [",".join(map(str, sorted(map(xxhash.xxh3_64_intdigest, w))[:3])) for w in words]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "label": batch.column("label"),
                                   "copy": pa.array(least, pa.string()), "words": pa.array(words, pa.list_(pa.string()))})

    def one_of_each(table: pa.Table) -> pa.Table:
        table, kept, seen = table.sort_by("doc_id"), [], []
        for i, words in enumerate(map(set, table.column("words").to_pylist())):
            if not any(len(words & other) >= COPIES * len(words | other) for other in seen):
                kept.append(i)
                seen.append(words)
        found = [["", *words, *{b for w in words for b in beginnings(w)}] for words in seen]
        return pa.table({"label": table.column("label").take(pa.array(kept, pa.int64())),
                         "words": pa.array(found, pa.list_(pa.string()))})

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, label int, copy string, words array<string>"
    apart = (texts.mapInArrow(run, schema).groupBy("copy", "label")
             .applyInArrow(one_of_each, "label int, words array<string>"))
    # Spark counts, as a table of all words and beginnings would take much memory in each Python process.
    return (apart.select("label", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other")))


def _surprise(toxic: np.ndarray, other: np.ndarray, share: float) -> np.ndarray:
    """Standard deviations by which words are commoner in toxic texts than their ``share`` of all texts explains.

    This is the signed root of the likelihood ratio, which also holds for small counts.
    """
    both = toxic + other
    ratio = toxic * np.log(toxic / (both * share)) + other * np.log(np.maximum(other, 1) / (both * (1 - share)))
    return np.sign(toxic - both * share) * np.sqrt(np.maximum(2 * ratio, 0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, target: str = "toxic") -> ToxicityModel:
    """Learn a model from texts with a 0/1 label, at most ``MAX_LABELLED`` of them.

    Two thirds give the word scores; the rest give the constants and the curve.
    Without toxic or other examples, every text gets the same low probability.
    """
    texts = labelled_texts(docs, labels, target, MAX_LABELLED)
    counts = _word_counts(texts.where(hash_share("doc_id", 3) > 0)).where("toxic > 0").toPandas()
    sums = counts[counts.word == ""]
    model = ToxicityModel()
    if sums.empty or not int(sums.other.iloc[0]):
        return model
    n_toxic, n_other = float(sums.toxic.iloc[0]), float(sums.other.iloc[0])
    counts = counts[counts.word != ""]
    toxic, other = counts.toxic.to_numpy(float), counts.other.to_numpy(float)
    prior = PRIOR * (toxic + other) / (n_toxic + n_other)
    odds = (np.log((toxic + prior) / (n_toxic + PRIOR - toxic - prior))
            - np.log((other + prior) / (n_other + PRIOR - other - prior)))
    clear = (odds > 0) & (_surprise(toxic, other, n_toxic / (n_toxic + n_other)) > CLEAR)
    model.words = {w: float(o) for w, o in zip(counts.word[clear], odds[clear])}

    rest = _passages(texts.where(hash_share("doc_id", 3) == 0), model, ["label"]).select(
        "label", "n_words", "passages").toPandas()
    clean = rest[rest.label == 0]
    best = np.array([max((p["score"] for p in ps), default=0.0) for ps in clean.passages])
    model.scale, model.factor = _extreme_values(best, clean.n_words.to_numpy(float))
    evidence = np.array([model.evidence([(0, 0, p["score"], model.factor * n * math.exp(-model.scale * p["score"]))
                                         for p in ps]) for ps, n in zip(rest.passages, rest.n_words)])
    model.slope, model.intercept = _logistic(np.log1p(evidence), rest.label.to_numpy(float))
    return model


def _extreme_values(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Scale and factor by which ``factor * words * exp(-scale * score)`` segments come by chance.

    Most clean texts have no scoring segment at all. The excess of the others over
    their smallest score falls off exponentially, and the factor fits their number.
    """
    hits = best[best > 0]
    if not len(hits):
        return 1.0, 1.0 / max(1.0, words.sum())
    low = hits.min()
    scale = 1 / max(0.5, float((hits - low).mean()))
    return scale, len(hits) * math.exp(scale * low) / max(1.0, words.sum())


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly regularised logistic regression, by Newton's method."""
    design, weights = np.stack([x, np.ones_like(x)], 1), np.array([0.0, -2.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return max(0.0, float(weights[0])), float(weights[1])


def _passages(docs: DataFrame, model: ToxicityModel, extra: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model.words)
        for batch in batches:
            found, lengths = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").split()  # of one text at a time, as those of a batch take hundreds of MB
                found.append(model.passages(words, known))
                lengths.append(len(words))
            kind = pa.list_(pa.struct({"first_word": pa.int64(), "words": pa.int64(),
                                       "score": pa.float64(), "expected": pa.float64()}))
            rows = [[dict(zip(("first_word", "words", "score", "expected"), p)) for p in ps] for ps in found]
            yield pa.record_batch({**{c: batch.column(c) for c in ["doc_id", *extra]},
                                   "n_words": pa.array(lengths, pa.int64()),
                                   "probability": pa.array([model.probability(model.evidence(p)) for p in found]),
                                   "passages": pa.array(rows, kind)})
    kept = docs.select("doc_id", *extra, "text")
    found = T.StructType.fromDDL(f"n_words bigint, probability double, passages {PASSAGES}")
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields[:-1], *found]))


def toxic_passages(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ()) -> DataFrame:
    """Per row, ``doc_id``, the columns in ``keep``, ``n_words, probability`` and the text's ``passages``.

    A passage has its first word (from 0), its length in words, its score, and how
    many as high chance alone would give in this text. Null, empty and blank texts
    have none and get the lowest probability. Repeated rows are scored alike.
    """
    return _passages(docs, model, [*keep])
