"""Token counts under a unigram model, with the words of many texts in one trie.

The best segmentation of a word's prefix doesn't depend on what follows. So
distinct words go into a trie, each node keeps the best score and token count
of the prefix that it stands for, and words that begin alike share that work.
A count stored where a word ends answers for every later occurrence.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.byte_pairs import SPLIT, default_ranks, read_ranks
from ledgerlake.llm.chunk_cache import ChunkCache


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities from ranks by Zipf's law: the n-th piece has a share of 1/n."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class WordTrie:
    """Words with the token count of their likeliest segmentation into pieces.

    A node is kept under the prefix that it stands for, with the best score of that
    prefix and its tokens, negated. So a word begins at its longest known prefix,
    without a walk from the root. Of equally likely segmentations the one with fewer tokens counts.
    Bytes without a piece cost ``UNKNOWN`` and count as one token each. The trie
    starts anew at ``limit`` nodes, so its memory is bounded.
    """

    UNKNOWN = -30.0

    def __init__(self, scores: dict[bytes, float], limit: int = 600_000):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        # Every ending of a piece, with the piece's score if it is one itself.
        self.endings = dict.fromkeys(piece[i:] for piece in scores for i in range(len(piece))) | scores
        self.limit = limit
        self.nodes: dict[bytes, tuple[float, int]] = {b"": (0.0, 0)}

    def _forward(self, prefix: bytes, last: tuple[float, int],
                 state: Callable[[int], tuple[float, int]]) -> tuple[float, int]:
        """Best (score, -tokens) of a prefix.

        ``last`` is that of all its bytes but one, and ``state`` gives those of its first bytes by their number.
        """
        endings, start = self.endings, len(prefix) - 1
        score, tokens = last[0] + self.UNKNOWN, last[1] - 1
        while start >= 0:
            part = prefix[start:]
            if part not in endings:
                break  # no longer piece ends here either
            piece = endings[part]
            if piece is not None:
                before, count = last or state(start)
                before += piece
                if before > score or before == score and count > tokens + 1:
                    score, tokens = before, count - 1
            last = None
            start -= 1
        return score, tokens

    def count(self, word: str) -> int:
        text, nodes = word.encode(), self.nodes
        found = nodes.get(text)
        if found is None:
            size = len(text)
            if size > 256:
                return self._count_alone(text)
            if len(nodes) + size > self.limit:
                nodes.clear()
                nodes[b""] = (0.0, 0)
            at = size - 1
            while text[:at] not in nodes:
                at -= 1
            found = nodes[text[:at]]
            while at < size:
                at += 1
                found = nodes[text[:at]] = self._forward(text[:at], found, lambda start: nodes[text[:start]])
        return -found[1]

    def _count_alone(self, text: bytes) -> int:
        """The same count for a very long word, which no other word will share."""
        states = [(0.0, 0)]
        for at in range(1, len(text) + 1):
            low = max(0, at - self.longest)
            states.append(self._forward(text[low:at], states[-1], states[low:].__getitem__))
        return -states[-1][1]


@lru_cache(maxsize=2)
def chunk_counts(path: str) -> ChunkCache:
    """Token counts of space-separated chunks, by the trie of a rank file."""
    trie, split = WordTrie(rank_scores(read_ranks(path))), regex.compile(SPLIT)
    one_word = re.compile(" ?[A-Za-z]+").fullmatch  # tells sooner than splitting

    def count(text: str) -> list[int]:
        return [trie.count(text) if one_word(text) else sum(map(trie.count, split.findall(text)))]

    return ChunkCache(count)


def token_count(text: Column | str, ranks: str | None = None) -> Column:
    """Tokens of each whole text under the unigram model of a rank file; null counts 0."""
    path = os.fspath(ranks or default_ranks())

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = chunk_counts(path)
        return pa.array([int(counts.ids(t or "").sum(dtype="i8")) for t in texts.to_pylist()], pa.int64())

    return count(text)
