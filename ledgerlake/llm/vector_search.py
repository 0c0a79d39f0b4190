"""Nearest neighbours by multiprobe p-stable hashing.

A hash projects a vector on random directions and cuts each projection into slots
of one width; the slots together name a bucket. A near neighbour's projection
differs from the query's by a normal error whose size is their distance. So the
chance that a neighbour lies in a perturbed bucket is known, and a query visits
buckets from the likeliest on until these chances add up to what the wanted recall
needs. Candidates of all tables are ranked by exact distance and merged.

The first visits are planned for the usual distance of a neighbour. What they find
bounds the distance of each query's true neighbours. Queries whose bound is larger,
or that found too few, search again: in buckets planned for their own bound, or in
all rows where no bucket is likely enough. Only distances decide which, so a query's
neighbours don't depend on how many other queries there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.frames import saved

SAMPLE = 2_000  #: vectors that the slot width is fitted on
BLOCK = 4_000  #: most vectors of a bucket that one task compares at once
WIDTH = 3.4  #: slot width, in typical distances of a neighbour
REACH = 1.75  #: typical distances up to which the likely buckets are few enough to visit
PLANNED = 1_000  #: queries whose visits are planned at once, as each visit carries the vector


@dataclass(frozen=True)
class Hashing:
    """Random directions and shifts of every table, the slot width and a neighbour's usual distance."""

    directions: np.ndarray  # table, dimension, hash
    shifts: np.ndarray  # table, hash
    near: float

    def projected(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return vectors @ self.directions[table] / (WIDTH * self.near) + self.shifts[table]

    def buckets(self, slots: np.ndarray, table: int) -> list[int]:
        """64-bit names of the buckets of slot numbers, one row each."""
        rows = np.ascontiguousarray(slots, dtype="<i8")
        return [xxhash.xxh3_64_intdigest(row.tobytes(), table) - 2**63 for row in rows]

    def probes(self, vector: np.ndarray, table: int, success: float, distance: float) -> np.ndarray:
        """Slots to visit for neighbours at ``distance``, likeliest first, until their chances add up to ``success``."""
        width = WIDTH * self.near / distance
        reach = max(1, math.ceil(3 / width))  # slots to each side that a neighbour may lie in
        moves = np.arange(-reach, reach + 1)
        place = self.projected(vector[None], table)[0]
        own = np.floor(place)
        edges = (own[:, None] + np.arange(-reach, reach + 2) - place[:, None]) * width  # in distances of a neighbour
        below = np.array([[0.5 * (1 + math.erf(e / math.sqrt(2))) for e in row] for row in edges])
        chances, steps = np.ones(1), np.zeros((1, 0), np.int64)
        for one in np.diff(below):  # chances of the slots below, the own and the slots above
            chances = (chances[:, None] * one).ravel()
            steps = np.hstack([np.repeat(steps, len(moves), 0), np.tile(moves[:, None], (len(steps), 1))])
            likely = chances > 1e-4
            chances, steps = chances[likely], steps[likely]
        order = np.argsort(-chances, kind="stable")
        visited = np.searchsorted(np.cumsum(chances[order]), success) + 1
        return own.astype(np.int64) + steps[order[:visited]]


def valid(vector: str, dimensions: int | None = None) -> Column:
    """Whether a vector can take part: not null or zero, all components finite, and of the right length."""
    c = F.col(vector)
    finite = F.forall(c, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    good = c.isNotNull() & finite & F.exists(c, lambda x: x != 0)
    return good if dimensions is None else good & (F.size(c) == dimensions)


def fit_hashing(vectors: DataFrame, neighbours: int = 10, tables: int = 4, hashes: int = 8) -> Hashing | None:
    """Fit the slot width on ``SAMPLE`` vectors, chosen by a hash of their id; None without any.

    The commonest length in the sample is the dimension. A sample's neighbours lie
    farther apart than those in all rows, so recall comes out higher, not lower.
    Vectors with more copies than neighbours are wanted don't count for the width.
    """
    rows = (vectors.where(valid("vector")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
            .select("vector").collect())
    lengths = [len(r["vector"]) for r in rows]
    if not lengths:
        return None
    dimensions = max(sorted(set(lengths)), key=lengths.count)
    sample = np.array([r["vector"] for r in rows if len(r["vector"]) == dimensions], float)
    squares = (sample**2).sum(1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * sample @ sample.T, 0))
    farthest = np.sort(apart, 1)[:, min(neighbours, len(sample) - 1)]
    size = float(np.sqrt(squares.max()))
    apart_enough = farthest[farthest > 1e-6 * size]
    random = np.random.default_rng(11)
    return Hashing(random.normal(size=(tables, dimensions, hashes)), random.uniform(size=(tables, hashes)),
                   float(np.median(apart_enough)) if len(apart_enough) else size)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _nearest(items: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Exact ``k`` nearest items of each query within one block of a bucket."""
    out: tuple[list, list, list] = ([], [], [])
    if len(items) and len(queries):
        ids, wanted = items.column("id").to_numpy(), queries.column("id").to_numpy()
        x, q = (_matrix(t.column("vector").combine_chunks()) for t in (items, queries))
        squares, own = (x**2).sum(1), (q**2).sum(1)
        for n in range(len(q)):
            rough = squares + own[n] - 2 * (x @ q[n])
            rough[ids == wanted[n]] = np.inf
            if len(x) > k:  # rounding can only matter just around the k-th distance
                limit = np.partition(rough, k - 1)[k - 1]
                close = np.flatnonzero(rough <= limit + 1e-9 * (own[n] + squares.max()))
            else:
                close = np.arange(len(x))
            close = close[np.isfinite(rough[close])]
            exact = np.sqrt(((x[close] - q[n]) ** 2).sum(1))
            best = np.lexsort((ids[close], exact))[:k]
            out[0].extend([wanted[n]] * len(best))
            out[1].extend(ids[close][best])
            out[2].extend(exact[best])
    return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                     "score": pa.array(out[2], pa.float64())})


def nearest_neighbours(items: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.92) -> DataFrame:
    """The ``k`` nearest found of ``items`` for each of ``queries``: ``query_id, rank, vec_id, score``.

    Both tables have ``id`` and ``vector``. ``score`` is the Euclidean distance in
    double precision, and ties go to the smaller id. An item never matches a query
    of its own id. Vectors that are null, zero, of another length than most, or that
    hold null or non-finite components take no part, nor do rows without an id.
    ``recall`` is the expected share of true neighbours that are found, at any
    density. A query gets fewer than ``k`` only if there are fewer items. All vectors
    are hashed. Buckets of any size are split into blocks, each compared in full.
    """
    hashing = fit_hashing(items, k)
    if hashing is None:
        return items.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tables, dimensions, _ = hashing.directions.shape
    success = 1 - (1 - recall) ** (1 / tables)

    def usable(df: DataFrame) -> DataFrame:
        df = df.where(valid("vector", dimensions) & F.col("id").isNotNull())
        return df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))

    items, queries = usable(items), usable(queries)

    def rows(batches: Iterator[pa.RecordBatch], probing: bool, whole: bool) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, PLANNED) for b in batches for at in range(0, len(b), PLANNED)):
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            for table in range(tables):
                if probing:
                    distances = batch.column("distance").to_pylist()
                    visits = [hashing.probes(v, table, success, d) for v, d in zip(vectors, distances)]
                    row = np.repeat(np.arange(len(ids)), [len(v) for v in visits])
                    slots = np.concatenate(visits)
                else:
                    row, slots = np.arange(len(ids)), np.floor(hashing.projected(vectors, table))
                columns = {"bucket": pa.array(hashing.buckets(slots, table), pa.int64()), "id": pa.array(ids[row])}
                if whole:
                    starts = pa.array(np.arange(len(row) + 1) * dimensions, pa.int32())
                    columns["vector"] = pa.ListArray.from_arrays(starts, pa.array(vectors[row].ravel()))
                yield pa.record_batch(columns)

    def hashed(df: DataFrame, probing: bool, whole: bool = True) -> DataFrame:
        return df.mapInArrow(lambda batches: rows(batches, probing, whole),
                             "bucket long, id long" + ", vector array<double>" * whole)

    def compared(stored: DataFrame, visits: DataFrame) -> DataFrame:
        return stored.groupBy("bucket", "block").cogroup(visits.groupBy("bucket", "block")).applyInArrow(
            lambda left, right: _nearest(left, right, k), "query_id long, vec_id long, score double")

    def in_buckets(wanted: DataFrame) -> DataFrame:
        """Candidates from the likely buckets of queries with the ``distance`` to plan for."""
        # Only buckets that need several blocks are listed.
        large = (hashed(items, False, whole=False).groupBy("bucket").count().where(F.col("count") > BLOCK)
                 .select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
        blocks = F.coalesce("blocks", F.lit(1))
        stored = hashed(items, False).join(large, "bucket", "left").withColumn(
            "block", F.pmod(F.xxhash64("id"), blocks).cast("int")).drop("blocks")
        visits = hashed(wanted, True).join(large, "bucket", "left").withColumn(
            "block", F.explode(F.sequence(F.lit(0), blocks - 1))).drop("blocks")
        return compared(stored, visits)

    def in_all(wanted: DataFrame, parts: int) -> DataFrame:
        """Candidates from all items, for queries dealt into ``parts`` that each see every block."""
        blocks = max(1, math.ceil(items.count() / BLOCK))
        stored = items.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("bucket"), "id", "vector",
                              F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
        visits = wanted.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("bucket"), "id", "vector",
                               F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        return compared(stored, visits)

    def ranked(found: DataFrame) -> DataFrame:
        by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
        near = found.withColumn("rank", F.dense_rank().over(by_distance)).where(F.col("rank") <= k)
        return near.distinct().select("query_id", "rank", "vec_id", "score")

    first = saved(ranked(in_buckets(queries.withColumn("distance", F.lit(hashing.near)))), "neighbours")
    bounds = first.where(F.col("rank") == k).groupBy("query_id").agg(F.max("score").alias("distance"))
    missed = queries.join(bounds, queries["id"] == bounds["query_id"], "left").select("id", "vector", "distance").where(
        F.col("distance").isNull() | (F.col("distance") > hashing.near))
    parts = math.ceil(missed.count() / BLOCK)
    if not parts:
        return first
    likely = F.coalesce(F.col("distance") <= REACH * hashing.near, F.lit(False))
    again = in_buckets(missed.where(likely)).union(in_all(missed.where(~likely), parts))
    return ranked(first.select("query_id", "vec_id", "score").union(again))
