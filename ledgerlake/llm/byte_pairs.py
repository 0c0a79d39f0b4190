"""Byte-level BPE encoding and decoding from a file of ranks.

Encoding doesn't replay merges over a whole word. An Aho-Corasick automaton
over the vocabulary, with bytes read as Latin-1 characters, finds the longest
token at each position. The encoder takes these greedily and backtracks when
two neighbours could not stand side by side in a true BPE result. Whether they
could is worked out once per pair of tokens and remembered, so a word costs
time in proportion to its length and gives exactly the ids that merging gives.
"""

from __future__ import annotations

import base64
import math
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.chunk_cache import ChunkCache

#: How texts are cut into words before byte pairs are merged; the rank files expect it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Limits of what an encoder remembers: up to 25 MB of neighbouring pairs, 85 MB of words and 80 MB of chunks.
REMEMBERED_PAIRS, REMEMBERED_WORDS, REMEMBERED_CHUNKS = 250_000, 400_000, 400_000


class BytePairs:
    """Encoder over a dictionary of byte strings to ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks single bytes: {missing[:5]}")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.reach = max(self.sizes.values())
        self.split = regex.compile(split)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self.pairs = max(ranks.values()) + 1
        self.neighbours: dict[int, bool] = {}  # left * pairs + right
        self.word = lru_cache(maxsize=REMEMBERED_WORDS)(self._word)
        self.chunks = ChunkCache(self.encode_plain, REMEMBERED_CHUNKS)

    def halves(self, token: int) -> tuple[bytes, ...]:
        """The two parts whose merge gives a token; a single byte, or a token no merge gives, is whole."""
        text = self.tokens[token]
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == len(self.ranks):
                return (text,)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def edge(self, token: int, last: bool) -> list[tuple[bytes, float]]:
        """What stands at one edge of a token as it is merged, each with the rank that ends it."""
        known = self.edges.get((token, last))
        if known is None:
            parts = self.halves(token)
            known = [(self.tokens[token], math.inf)]
            if len(parts) == 2:
                inner = self.edge(self.ranks[parts[-last]], last)
                known = [*inner[:-1], (inner[-1][0], token), *known]
            self.edges[token, last] = known
        return known

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens; remembered.

        It doesn't if, at some time, the parts at their border would merge with one
        another before either merges into its own token. Equal ranks merge from the left.
        """
        before, after = self.edge(left, True), self.edge(right, False)
        i = j = 0
        apart = True
        while apart:
            (one, one_ends), (other, other_ends) = before[i], after[j]
            across = self.ranks.get(one + other, math.inf)
            if one_ends == other_ends == math.inf:
                apart = across == math.inf
                break
            apart = across >= one_ends if one_ends <= other_ends else across > other_ends
            if one_ends <= other_ends:
                i += 1
            else:
                j += 1
        if len(self.neighbours) >= REMEMBERED_PAIRS:
            self.neighbours.clear()
        self.neighbours[left * self.pairs + right] = apart
        return apart

    def next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            text = self.tokens[token]
            prefixes = (self.ranks.get(text[:n]) for n in range(len(text) - 1, 0, -1))
            self.shorter[token] = next((p for p in prefixes if p is not None), None)
        return self.shorter[token]

    def _word(self, word: str) -> tuple[int, ...]:
        text = word.encode()
        whole = self.ranks.get(text)
        if whole is not None:
            return (whole,)
        latin, reach, matches = text.decode("latin-1"), self.reach, self.automaton.iter_long
        sizes, known, shorter, pairs = self.sizes, self.neighbours, self.shorter, self.pairs
        usable = bytearray(b"\1") * (len(text) + 1)
        found: list[int] = []
        at, token = 0, next(matches(latin[:reach]))[1]
        while at < len(text):
            while token is not None:
                end = at + sizes[token]
                if usable[end]:
                    fits = not found or known.get(found[-1] * pairs + token)
                    if fits or fits is None and self.compatible(found[-1], token):
                        break
                token = shorter[token] if token in shorter else self.next_shorter(token)
            if token is None:
                usable[at] = 0  # no valid encoding has a boundary here
                token = found.pop()
                at -= sizes[token]
            else:
                found.append(token)
                at = end
                token = next(matches(latin[at:at + reach]))[1] if at < len(text) else None
        return tuple(found)

    def encode_plain(self, text: str) -> list[int]:
        return [i for word in self.split.findall(text)
                for i in (self.word(word) if len(word) <= 64 else self._word(word))]

    def encode(self, text: str) -> np.ndarray:
        return self.chunks.ids(text)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of a rank file, built once per Python process."""
    return BytePairs(read_ranks(path))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of every token of a rank file, which is all that decoding needs."""
    return {rank: token for token, rank in read_ranks(path).items()}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(text: Column | str, ranks: str | None = None) -> Column:
    """Token ids of a text column as an array; a null text counts as empty.

    Whole texts are encoded, without special tokens: their names are ordinary
    text. ``ranks`` is a file that every executor can open.
    """
    path = ranks or default_ranks()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        coder, flat, ends = byte_pairs(path), bytearray(), [0]
        for text in texts:  # one by one into one buffer, as a batch of long texts takes much memory in any other form
            flat += coder.encode(text.as_py() or "").tobytes()
            ends.append(len(flat) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))

    return ids(text)


def decode(ids: Column | str, ranks: str | None = None) -> Column:
    """The bytes that an array of token ids stands for; null gives no bytes.

    An id outside the vocabulary is an error, as no bytes belong to it.
    """
    path = ranks or default_ranks()

    @F.arrow_udf("binary")
    def text(rows: pa.Array) -> pa.Array:
        token, flat, ends = token_bytes(path).__getitem__, rows.values.to_numpy(), rows.offsets.to_numpy()
        found, starts = bytearray(), [0]
        for i, j in zip(ends, ends[1:]):
            found += b"".join(map(token, flat[i:j].tolist()))
            starts.append(len(found))
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.array(starts, np.int32)), pa.py_buffer(found)])

    # Given the encoder's output as it is, Spark would encode once more within this function's own pass.
    return text(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column | str, ranks: str | None = None) -> Column:
    """A struct of a text's token ``ids`` and their bytes, ``decoded``, as :func:`encode` and :func:`decode` give them.

    One Python process per task does both, where the two functions take one each.
    """
    path = ranks or default_ranks()

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        coder, flat, found, ends, stops = byte_pairs(path), bytearray(), bytearray(), [0], [0]
        for text in texts:
            ids = coder.encode(text.as_py() or "")
            flat += ids.tobytes()
            found += coder.decode(ids)
            ends.append(len(flat) // 4)
            stops.append(len(found))
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))
        decoded = pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(np.array(stops, np.int32)), pa.py_buffer(found)])
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return both(text)
