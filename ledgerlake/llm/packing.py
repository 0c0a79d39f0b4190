"""Packing of tokenised documents into fixed-length sequences with a steady mixture of sources.

Each source is a queue of documents in random order. All queues are cut into the
same number of slices, so a packing task gets its part of every source. Within a
task, deficit round-robin serves the queues: each round grants a source its share
of one sequence, it spends what it has saved up, and what remains is carried to
the next window. What the slice before took beyond its end is carried too, as a
debt that the source starts with.
"""

from __future__ import annotations

import math
import os
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.byte_pairs import SPLIT, byte_pairs, read_ranks
from ledgerlake.llm.frames import saved

SLICE_BYTES = 4_000_000  #: text of all sources together that one packing task gets
SMALLEST_PIECE = 512  #: a source saves up for this many tokens before it is served
MOST_BEGINS = 500_000  #: rows about where slices begin that are brought to the texts; beyond, texts are shuffled
END = 1  #: id that ends each document
PIECES = ("doc_id long, source string, start long, length long, doc_tokens long, "
          "sequence_id long, offset long, token_bytes binary")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of whole texts by a file of byte-level BPE ranks; names of special tokens are plain text."""
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})

    def ids(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text)
        except ValueError:  # its pattern gives up on very long runs of white space
            return byte_pairs(path).encode(text)

    return ids


def round_robin(queues: dict[str, deque], shares: dict[str, float], debts: dict[str, float],
                length: int) -> Iterator[tuple[str, int, int, int]]:
    """Serve queues of token counts: yields ``source, item, start, tokens`` in packing order.

    An item is a pair of its number and its count. Pieces end where a sequence
    ends, where an item ends, or where the source has spent its deficit.
    """
    deficits = {s: -debts.get(s, 0.0) for s in queues}
    started = dict.fromkeys(queues, 0)
    room = length
    active = [s for s in queues if queues[s]]
    while active:
        granted = sum(shares[s] for s in active)
        for source in active:
            deficits[source] += length * shares[source] / granted
            queue = queues[source]
            while queue:
                item, count = queue[0]
                left = count - started[source]
                if deficits[source] < min(SMALLEST_PIECE, left) and len(active) > 1:
                    break
                served = min(left, max(int(deficits[source]), 1) if len(active) > 1 else left, room)
                yield source, item, started[source], served
                deficits[source] -= served
                started[source] += served
                room = room - served or length
                if started[source] == count:
                    queue.popleft()
                    started[source] = 0
        active = [s for s in active if queues[s]]


def _sliced(docs: DataFrame, shares: dict[str, float] | None) -> DataFrame:
    """Each row with its slice and its place in its queue: ``ahead`` and then ``row``.

    Positions are running sums of text bytes. They are built in two steps, over
    about the square root of the rows each, so that no task orders a whole source.
    Only where a slice begins in a bin goes back to the texts, which therefore stay where
    they are. ``ahead`` is how far behind the slice's begin its first row of that bin lies.
    """
    row = F.xxhash64("doc_id", "text")
    docs = docs.withColumn("row", row)
    sizes = docs.groupBy("source", "row").agg(F.sum(F.octet_length("text") + 1).cast("double").alias("bytes"))
    total = sizes.agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes")).first()
    if not total["rows"]:
        return docs.withColumns({"slice": F.lit(0).cast("long"), "ahead": F.lit(0.0)})
    bins = math.isqrt(total["rows"]) + 1
    slices = math.ceil(total["bytes"] / SLICE_BYTES)
    in_bin = F.pmod("row", F.lit(bins)).alias("bin")
    sizes = sizes.select("*", in_bin)
    by_bin = sizes.groupBy("source", "bin").agg(F.sum("bytes").alias("in_bin"))
    whole = by_bin.groupBy("source").agg(F.sum("in_bin").alias("in_source"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    begins = by_bin.withColumn("begin", F.coalesce(F.sum("in_bin").over(before), F.lit(0.0))).drop("in_bin")
    if shares is None:
        step = F.col("in_source") / slices
    else:
        share = F.coalesce(*(F.when(F.col("source") == s, F.lit(float(x))) for s, x in shares.items()),
                           F.lit(min(shares.values())))
        step = share / F.lit(sum(shares.values())) * total["bytes"] / slices
    inside = Window.partitionBy("source", "bin").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sizes.withColumn("within", F.coalesce(F.sum("bytes").over(inside), F.lit(0.0)))
              .join(begins, ["source", "bin"]).join(whole.select("source", step.alias("step")), "source")
              .withColumn("position", F.col("begin") + F.col("within"))
              .withColumn("slice", F.floor(F.col("position") / F.col("step")))
              .withColumn("ahead", F.col("position") - F.col("slice") * F.col("step")))
    begins = (placed.groupBy("source", "bin", "slice").agg(F.min("row").alias("first"), F.min("ahead").alias("ahead"))
              .groupBy("source", "bin").agg(F.sort_array(F.collect_list(F.struct("first", "slice", "ahead"))).alias("begins")))
    # A row for each bin of a source. Only with a great many sources are they too many to broadcast.
    begins = saved(begins, "slices")
    if begins.count() <= MOST_BEGINS:
        begins = F.broadcast(begins)
    found = docs.select("*", in_bin).join(begins, ["source", "bin"])
    last = F.element_at(F.filter("begins", lambda b: b["first"] <= F.col("row")), -1)
    return found.withColumn("begin", last).select(*docs.columns, "begin.slice", "begin.ahead")


def pack(docs: DataFrame, ranks: str | None = None, length: int = 2048,
         shares: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents, placed in sequences of ``length`` tokens.

    Reads ``doc_id, text, source``; ``ranks`` is a tokenizer's rank file. Each document is its tokens and an end token;
    a null text is empty and has the end token alone, and a null source is a source
    of its own. Each token lies in one piece; ``token_bytes`` holds a piece's ids
    as little-endian 32-bit integers. Only the last sequence of a slice can be
    short, and is the one to pad. ``shares`` gives each source's part of the
    tokens (those not named get the smallest); without it, every sequence follows
    the mixture of the whole input. A source that runs out leaves its part to the
    rest. Repeated rows are packed as often as they occur.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("source", F.lit("")).alias("source"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(path)
        for batch in batches:
            coded, wide = [], []
            for text in batch.column("text").to_pylist():
                ids = np.append(encode(text), np.uint32(END))
                wide.append(bool(ids.max() >= 2**16))
                coded.append(ids.astype("<u4" if wide[-1] else "<u2").tobytes())
            yield pa.record_batch({**{c: batch.column(c) for c in ("slice", "source", "doc_id", "ahead", "row")},
                                   "bytes": pa.array(map(len, batch.column("text").to_pylist()), pa.int64()),
                                   "wide": pa.array(wide, pa.bool_()), "ids": pa.array(coded, pa.binary())})

    def place(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["source"], r["ahead"], r["row"], r["doc_id"] is None, r["doc_id"] or 0))
        ids = [np.frombuffer(r["ids"], "<u4" if r["wide"] else "<u2").astype("<u4") for r in rows]
        queues: dict[str, deque] = {}
        debts: dict[str, float] = {}
        found = dict.fromkeys((r["source"] for r in rows), 0)
        for n, r in enumerate(rows):
            if r["source"] not in queues:
                queues[r["source"]] = deque()
                debts[r["source"]] = r["ahead"] * len(ids[n]) / (r["bytes"] + 1)
            queues[r["source"]].append((n, len(ids[n])))
            found[r["source"]] += len(ids[n])
        parts = {s: float((shares or found).get(s, min((shares or found).values()))) for s in queues}
        out: dict[str, list] = {f.split()[0]: [] for f in PIECES.split(", ")}
        at = 0
        for source, n, start, count in round_robin(queues, parts, debts, length):
            values = (rows[n]["doc_id"], source, start, count, len(ids[n]),
                      (key[0].as_py() << 32) + at // length, at % length, ids[n][start:start + count].tobytes())
            for column, value in zip(out.values(), values):
                column.append(value)
            at += count
        kinds = (pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary())
        return pa.table({c: pa.array(v, kind) for (c, v), kind in zip(out.items(), kinds)})

    coded = _sliced(docs, shares).mapInArrow(
        tokens, "slice long, source string, doc_id long, ahead double, row long, bytes long, wide boolean, ids binary")
    return coded.groupBy("slice").applyInArrow(place, PIECES)
