"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles. Each of its registers holds the smallest
of one family of exponential hash values over that set, kept only as a step on an
exponential scale. Registers of similar sets tend to be equal, so documents whose
registers agree in a whole band become candidates. The registers of a candidate
pair then give a joint likelihood of the sets' similarity, and pairs that can
still be similar enough are compared on their full sets.

Large groups of copies don't multiply. Equal sets are one node. In each bucket of
a band, every node is first compared with one hub only. After that, only nodes of
different components can add a link that matters. So nodes outside a bucket's largest
component are compared with all others, in blocks of bounded size, which return only
the links that join components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.frames import may_be_among, saved

REGISTERS = 128
BASE = 1.001  #: ratio of neighbouring steps of a register's scale
RATE = 20.0  #: rate of the exponential hash values
TOP = 65_535  #: largest register value
MISSED = 1e-4  #: most of the pairs just at the limit that bands may miss
BLOCK = 1_500  #: documents of a bucket that are compared in one block

_draws = np.random.default_rng(20)
_FACTORS = _draws.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draws.integers(0, 2**32, REGISTERS, dtype=np.uint32)


class Shingles:
    """Hashed word shingles of texts, given as UTF-8 bytes.

    Only A-Z are lower-cased, and words end at ASCII white space alone; both are
    just what Python's ``bytes`` methods do. Word hashes are remembered, up to a limit.
    """

    def __init__(self, size: int, limit: int = 400_000):
        self.size = size
        self.limit = limit
        self.words: dict[bytes, int] = {}

    def _hash(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self.words) >= self.limit:
                self.words.clear()
            self.words[word] = value
        return value

    def of(self, text: bytes) -> np.ndarray:
        """Sorted distinct 64-bit hashes; a shorter text is one shingle, an empty one has none."""
        words = text.lower().split()
        known = self.words
        hashes = np.fromiter((known.get(w) or self._hash(w) for w in words), np.uint64, len(words))
        size = min(self.size, len(words))
        if not size:
            return hashes
        count = len(words) - size + 1
        mixed = np.full(count, size, np.uint64)
        for k in range(size):
            mixed = (mixed ^ hashes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes; the element-wise maximum merges two sketches."""
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    for at in range(0, len(short), 512):
        block = short[at:at + 512, None] * _FACTORS + _SHIFTS
        block ^= block >> np.uint32(15)
        block *= np.uint32(0x2C1B3C6D)
        np.minimum(low, block.min(0), out=low)
    least = -np.log1p(-(low + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(least) / math.log(BASE)), 0, TOP).astype("<u2")


def may_reach(similarity: float, one: np.ndarray, others: np.ndarray, size, sizes: np.ndarray) -> np.ndarray:
    """Which of ``others`` could be as similar to ``one`` (one sketch, or one for each) as ``similarity``.

    The joint likelihood of two sketches, given both sets' sizes, has one peak
    over the similarity. A pair stays if that peak lies above a limit 4.5
    standard errors below ``similarity``, or if the sizes alone allow no less.
    """
    limit = max(0.0, similarity - 4.5 * math.sqrt(similarity * (1 - similarity) / REGISTERS))
    higher, lower = (one > others).sum(-1), (one < others).sum(-1)
    share = size / (size + sizes)

    def likelihood(at: float) -> np.ndarray:
        def above(x: np.ndarray) -> np.ndarray:
            return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)
        p, q = above(share - (1 - share) * at), above((1 - share) - share * at)
        return (higher * np.log(p) + lower * np.log(q)
                + (REGISTERS - higher - lower) * np.log(np.maximum(1 - p - q, 1e-9)))

    similar_size = np.minimum(size, sizes) >= similarity * np.maximum(size, sizes) - 1e-9
    return similar_size & (likelihood(limit + 1e-4) >= likelihood(limit))


def band_rows(similarity: float) -> int:
    """Most registers per band with which bands miss at most ``MISSED`` of pairs at the limit."""
    return next((r for r in range(8, 1, -1) if (1 - similarity**r) ** (REGISTERS // r) <= MISSED), 1)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(size)
        for batch in batches:
            counts, prints, sketches = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles.of(text)
                counts.append(len(found))
                prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sketches.append(registers(found).tobytes() if len(found) else None)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(counts, pa.int64()),
                                   "set_print": pa.array(prints, pa.binary()), "registers": pa.array(sketches, pa.binary())})
    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_print binary, registers binary")


def _full_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the documents named in ``nodes``, worked out from their texts.

    This is the only step that has to bring ids and texts together, so it is done once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(size)
        for batch in batches:
            found = [shingles.of(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"node": batch.column("doc_id"), "shingles": pa.array(found, pa.binary())})
    wanted = nodes.select(F.col("node").alias("doc_id")).distinct()
    likely = may_be_among(docs, wanted).where("likely").drop("likely")
    texts = likely.join(wanted.hint("merge"), "doc_id")  # never broadcast, as the ids grow with the documents
    return saved(texts.mapInArrow(run, "node long, shingles binary"), "sets")


def _both_sides(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose registers and sizes leave it open that they are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(f"registers_{s}").to_pylist()), "<u2")
                          .reshape(-1, REGISTERS) for s in "ab")
            sizes = [batch.column(f"n_shingles_{s}").to_numpy() for s in "ab"]
            keep = pa.array(may_reach(percent / 100, one, other, *sizes), pa.bool_())
            yield pa.record_batch({c: batch.column(c).filter(keep) for c in ("a", "b")})
    return _both_sides(pairs, nodes, ["n_shingles", "registers"]).mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose full sets share at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(*(batch.column(f"shingles_{s}").to_pylist() for s in "ab")):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= percent * (len(one) + len(other) - shared))
            yield pa.record_batch({c: batch.column(c).filter(pa.array(keep, pa.bool_())) for c in ("a", "b")})
    return saved(_both_sides(pairs, sets, ["shingles"]).mapInArrow(run, "a long, b long"), "links")


def _rivals(table: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row of a block, the rows of other components that could be similar enough.

    Each comes with its number of equal registers. A pair that shares several
    buckets is met in the first of these alone.
    """
    nodes, parts, names, sizes = (table.column(c).to_numpy() for c in ("node", "part", "component", "n_shingles"))
    sketches = np.frombuffer(b"".join(table.column("registers").to_pylist()), "<u2").reshape(len(nodes), REGISTERS)
    one_block = table.column("low")[0].as_py() == table.column("high")[0].as_py()
    band, width = table.column("band")[0].as_py(), band_rows(percent / 100)
    for i in range(len(nodes)):
        rest = np.flatnonzero((names != names[i]) & (nodes > nodes[i] if one_block else parts > parts[i]))
        rest = rest[may_reach(percent / 100, sketches[i], sketches[rest], sizes[i], sizes[rest])]
        if len(rest):
            equal = sketches[rest] == sketches[i]
            first = ~equal[:, :band * width].reshape(len(rest), band, width).all(2).any(1)
            yield i, rest[first], equal[first].sum(1)


def _likeliest(members: DataFrame, percent: int) -> DataFrame:
    """For each document of a bucket, the two likeliest ones of other components."""
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        found = {tuple(sorted((int(nodes[i]), int(nodes[j])))) for i, rest, equal in _rivals(table, percent)
                 for j in rest[np.argsort(-equal, kind="stable")[:2]]}
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return members.groupBy("bucket", "low", "high").applyInArrow(run, "a long, b long").distinct()


def _remaining(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every link between different components that a block still holds, as ``a, b``.

    Documents with an open pair get their full sets, and each block compares these in
    place. Only links that join components leave it, so there are fewer than documents.
    """
    def involved(table: pa.Table) -> pa.Table:
        some = sorted({n for i, rest, _ in _rivals(table, percent) if len(rest) for n in (i, *rest.tolist())})
        return table.take(pa.array(some, pa.int64()))

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        numbers = np.split(numbers, np.cumsum([len(s) for s in sets])[:-1])
        sizes, nodes = np.array([len(s) for s in sets]), table.column("node").to_numpy()
        names = table.column("component").to_numpy().copy()
        held, links = np.zeros(len(known), bool), []
        for i, rest, _ in _rivals(table, percent):
            rest = rest[names[rest] != names[i]]
            if not len(rest):
                continue
            held[numbers[i]] = True
            starts = np.cumsum([0, *sizes[rest][:-1]])
            shared = np.add.reduceat(held[np.concatenate([numbers[j] for j in rest])].astype(np.int64), starts)
            held[numbers[i]] = False
            for j in rest[100 * shared >= percent * (sizes[i] + sizes[rest] - shared)]:
                if names[i] != names[j]:
                    links.append((int(nodes[i]), int(nodes[j])))
                    names[names == names[j]] = names[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    block = ["bucket", "low", "high"]
    schema = members.schema
    still = saved(members.groupBy(*block).applyInArrow(involved, schema), "open")
    return saved(still.join(sets, "node").groupBy(*block)
                 .applyInArrow(compare, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``words``-word shingles share ``percent`` of their union.

    Reads ``doc_id`` and ``text`` and returns, per row, ``doc_id, n_shingles,
    component_id, kept``. ``component_id`` is the smallest id that links lead to,
    and that document alone is kept. Null, empty and blank texts have no shingles
    and link with nothing; with fewer words than a shingle, the whole text is one.
    Rows that share an id count as one document, which links if any of them does.
    Rows without an id are kept, with a null ``component_id``. An empty table gives
    an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sketches = saved(_sketches(docs, words), "sketches")
    first = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_print").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    one_each = sketches.select(F.col("doc_id").alias("node"), "set_print", "n_shingles", "registers")
    nodes = saved(first.join(one_each, ["node", "set_print"]).dropDuplicates(["node", "set_print"]), "nodes")

    rows = band_rows(percent / 100)
    bands = F.array(*(F.xxhash64(F.lit(k), F.substring("registers", 1 + 2 * k * rows, 2 * rows))
                      for k in range(REGISTERS // rows)))
    banded = nodes.select("node", "copies", F.posexplode(bands).alias("band", "bucket"))
    hubs = banded.groupBy("bucket").agg(
        F.max(F.struct("copies", (-F.col("node")).alias("node"))).alias("hub"), F.count("*").alias("size"))
    hubs = hubs.where("size > 1").select("bucket", (-F.col("hub.node")).alias("hub"), "size")
    buckets = saved(banded.join(hubs, "bucket").select("band", "bucket", "node", "hub", "size"), "buckets")
    pairs = buckets.where("node <> hub").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    sets = _full_sets(docs, buckets, words)
    links = _confirmed(_likely(pairs, nodes, percent), sets, percent)
    names = components(links)

    for thorough in (False, True):
        named = buckets.join(names, "node", "left").withColumn("component", F.coalesce("component", "node"))
        parts = named.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
            F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all")).where("main.n < all")
        # Blocks of the largest component are numbered after those of the rest and never meet each other.
        rest, main = (F.ceil(n / BLOCK).cast("int") for n in (F.col("all") - F.col("main.n"), F.col("main.n")))
        in_main = F.col("component") == F.col("main.component")
        part = F.pmod(F.xxhash64("node"), F.when(in_main, main).otherwise(rest)) + F.when(in_main, rest).otherwise(0)
        members = (named.join(parts, "bucket").withColumn("part", part.cast("int"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), rest - 1 + F.when(in_main, 0).otherwise(main))))
                   .select("band", "bucket", "node", "component", "part",
                           F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
        members = members.join(nodes.select("node", "n_shingles", "registers"), "node")
        more = (_remaining(members, sets, percent) if thorough
                else _confirmed(_likeliest(members, percent), sets, percent))
        if not more.isEmpty():
            links = links.unionAll(more)
            names = components(links)

    named = nodes.join(names, "node", "left").select("set_print", F.coalesce("component", "node").alias("component"))
    return (sketches.join(named, "set_print", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
