"""Whitening of embeddings with their covariance's leading eigenvectors.

The covariance matrix is never built from the rows. Each partition keeps the
eigenvalues and eigenvectors of what it has read and updates them by rank-one
terms: it solves the secular equation for the new eigenvalues, and directions that
a term doesn't change are deflated. The spectra of partitions are merged by the
same updates. At last, all rows are projected on the merged eigenvectors once more
and the small matrix of these projections is solved (Rayleigh-Ritz), which removes
the rounding errors that the updates gathered.

Vectors are scaled and rounded down to integers first, so sums are exact and don't
depend on the order of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import saved

LARGEST = 2**31  #: scaled entries are smaller than this, so that sums over billions of rows stay exact
NEGLIGIBLE = 1e-12  #: share of the whole variance below which a component counts as having none
_PARTS = "n long, sums array<long>, numbers array<double>, more array<double>"


def updated(values: np.ndarray, vectors: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of a symmetric matrix after adding ``term * term'``."""
    weights = vectors.T @ term
    size = weights @ weights
    tiny = 4 * np.finfo(float).eps * max(abs(values[-1]), size)
    vectors = vectors.copy()
    # Of equal eigenvalues only one direction changes: turn their vectors so that it is the last one.
    for group in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > tiny) + 1):
        if len(group) > 1 and (length := np.linalg.norm(weights[group])) > 0:
            mirror = weights[group] / length
            mirror[-1] += math.copysign(1, mirror[-1])
            mirror *= math.sqrt(2) / np.linalg.norm(mirror)
            vectors[:, group] -= np.outer(vectors[:, group] @ mirror, mirror)
            last = -math.copysign(length, weights[group[-1]])
            weights[group] = 0
            weights[group[-1]] = last
    active = np.flatnonzero(np.abs(weights) * math.sqrt(size) > tiny)
    if not len(active):
        return values, vectors
    old, squares = values[active], weights[active] ** 2

    # Each new eigenvalue lies between an old one and the next. It is kept as its distance
    # from the nearer of the two, as their difference would lose its leading digits.
    above = np.append(old[1:], old[-1] + squares.sum())
    middle = (above - old) / 2
    to_low = old - old[:, None]
    beyond = 1 + (squares / (to_low - middle[:, None])).sum(1) < 0
    beyond[-1] = False
    middle[-1] *= 2
    start = np.where(beyond, above, old)
    near, far = np.zeros(len(old)), np.where(beyond, -middle, middle)
    from_start = old - start[:, None]
    for _ in range(64):
        at = (near + far) / 2
        below_root = 1 + (squares / (from_start - at[:, None])).sum(1) < 0
        closer = below_root != beyond
        near, far = np.where(closer, at, near), np.where(closer, far, at)
    gaps = from_start - ((near + far) / 2)[:, None]  # old eigenvalues minus the new one, row by row

    # Weights for which these eigenvalues are exact make the new vectors orthogonal (Löwner's formula).
    ratios = -gaps / np.where(np.eye(len(old), dtype=bool), 1, to_low.T)
    turned = np.copysign(np.sqrt(np.abs(ratios.prod(0))), weights[active]) / gaps
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    vectors[:, active] = vectors[:, active] @ turned.T
    values = values.copy()
    values[active] = start + (near + far) / 2
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, exact sums, and the eigenvalues and eigenvectors of the scatter around the mean."""

    def __init__(self, dimensions: int):
        self.n = 0
        self.sums = np.zeros(dimensions, np.int64)
        self.values, self.vectors = np.zeros(dimensions), np.eye(dimensions)

    def merge(self, n: int, sums: np.ndarray, terms: np.ndarray) -> None:
        """Take in ``n`` rows with these sums, whose scatter is the sum of the terms' outer products."""
        if self.n:
            shift = (sums / n - self.sums / self.n) * math.sqrt(n * self.n / (n + self.n))
            terms = np.vstack([terms, shift])
        for term in terms:
            self.values, self.vectors = updated(self.values, self.vectors, term)
        self.n += n
        self.sums = self.sums + sums

    def add(self, rows: np.ndarray) -> None:
        """Take in rows. Turned into a triangle, they have the same scatter in as few terms as dimensions."""
        sums = rows.sum(0)
        self.merge(len(rows), sums, np.linalg.qr(rows - sums / len(rows), mode="r"))

    def record(self) -> pa.RecordBatch:
        return _record(self.n, self.sums, self.values, self.vectors)


def _record(n: int, sums: np.ndarray, numbers: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({
        "n": pa.array([n], pa.int64()), "sums": pa.array([sums.tolist()], pa.list_(pa.int64())),
        "numbers": pa.array([numbers.ravel()], pa.list_(pa.float64())),
        "more": pa.array([more.ravel()], pa.list_(pa.float64()))})


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _gathered(parts: DataFrame, combine: Callable[[pa.Table], pa.RecordBatch]) -> dict[str, np.ndarray]:
    """All partitions' records combined into one, over three levels, so that no task holds many."""
    parts = parts.withColumn("slot", F.spark_partition_id())
    for slots in (64, 8, 1):
        def run(table: pa.Table) -> pa.Table:
            record = combine(table)
            return pa.Table.from_batches([record]).append_column("slot", table.column("slot").slice(0, 1))
        parts = parts.withColumn("slot", F.col("slot") % slots).groupBy("slot").applyInArrow(run, f"{_PARTS}, slot int")
    row = parts.first()
    return {"n": row["n"], "sums": np.array(row["sums"]), "numbers": np.array(row["numbers"]), "more": np.array(row["more"])}


def spectrum(fit: DataFrame, dimensions: int) -> dict[str, np.ndarray]:
    """``n``, ``sums``, eigenvalues (``numbers``) and eigenvectors (``more``) over the rows' integer vectors ``x``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum(dimensions)
        for batch in batches:
            if len(batch):
                found.add(_matrix(batch.column("x"), dimensions).astype(np.int64))
        if found.n:
            yield found.record()

    def combine(table: pa.Table) -> pa.RecordBatch:
        found = Spectrum(dimensions)
        for n, sums, values, vectors in zip(*(table.column(c) for c in ("n", "sums", "numbers", "more"))):
            values = np.maximum(values.values.to_numpy(), 0)
            vectors = vectors.values.to_numpy().reshape(dimensions, dimensions)
            if found.n:
                found.merge(n.as_py(), sums.values.to_numpy(), (vectors * np.sqrt(values)).T)
            else:
                found.n, found.sums, found.values, found.vectors = n.as_py(), sums.values.to_numpy(), values, vectors
        return found.record()

    return _gathered(fit.mapInArrow(read, _PARTS), combine)


def projected_covariance(fit: DataFrame, mean: np.ndarray, onto: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the centred rows projected on the columns of ``onto``, measured over all rows."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((onto.shape[1],) * 2)
        for batch in batches:
            projected = (_matrix(batch.column("x"), len(mean)) - mean) @ onto
            total += projected.T @ projected
        yield _record(0, np.empty(0, int), total, np.empty(0))

    def combine(table: pa.Table) -> pa.RecordBatch:
        total = sum(part.values.to_numpy() for part in table.column("numbers"))
        return _record(0, np.empty(0, int), total, np.empty(0))

    total = _gathered(fit.mapInArrow(read, _PARTS), combine)["numbers"]
    return total.reshape(onto.shape[1], -1) / n


def whitened(items: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Every vector's coordinates on the leading eigenvectors, each with a variance of one.

    Reads ``id`` and ``vector`` of ``items``; other columns don't matter. Entries are
    multiplied by ``scale`` and rounded down. Mean and covariance are those of the
    distinct results, so copies don't weigh more. Returns, per row and component (from
    1, by falling variance), ``id, component, n`` (distinct vectors), ``deviation``
    (the exact squared distance from the mean, times n squared), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``, the
    largest entry by which the whitened covariance, measured over the rows, differs
    from the identity.

    Left out are rows whose vector is null, is empty, holds a null or non-finite entry
    or one of 2^31 / ``scale`` or more, or has another length than most (of equally
    frequent lengths the longer counts). Components without variance have a null
    ``whitened``. Repeated rows and null ids each get their own results. Without
    usable rows, the result is empty.
    """
    schema = (f"id {items.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    usable = F.forall("vector", lambda c: F.coalesce(F.abs(c) < LARGEST / scale, F.lit(False)))
    scaled = items.where(usable & (F.size("vector") > 0)).select(
        "id", F.transform("vector", lambda c: F.floor(c.cast("double") * scale).cast("int")).alias("x"))
    fit = saved(scaled.select("x").distinct(), "vectors")
    common = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return items.sparkSession.createDataFrame([], schema)
    dimensions = common["size"]
    fit = fit.where(F.size("x") == dimensions)

    found = spectrum(fit, dimensions)
    n, sums = found["n"], found["sums"]
    mean, basis = sums / n, found["more"].reshape(dimensions, dimensions)
    values, turns = np.linalg.eigh(projected_covariance(fit, mean, basis, n))
    values, basis = values[::-1], (basis @ turns)[:, ::-1]
    whole = values.sum()
    count = min(components, dimensions)
    varied = int((values[:count] > NEGLIGIBLE * whole).sum())
    onto = basis[:, :varied] / np.sqrt(values[:varied])
    error = float(np.abs(projected_covariance(fit, mean, onto, n) - np.eye(varied)).max()) if varied else 0.0
    explained = np.maximum(values[:count], 0) / whole if whole > 0 else np.zeros(count)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("x"), dimensions).astype(np.int64)
            apart = rows * n - sums
            if len(rows) and dimensions * float(np.abs(apart).max()) ** 2 >= 2**62:
                apart = apart.astype(object)  # Python's integers have no largest value
            deviations = np.repeat((apart * apart).sum(1), count).tolist()
            scores = np.full((len(rows), count), np.nan)
            scores[:, :varied] = (rows - mean) @ onto
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(np.repeat(np.arange(len(rows)), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                "n": pa.array(np.full(len(rows) * count, n, np.int64)),
                "deviation": pa.array(deviations, pa.decimal128(38, 0)),
                "whitened": pa.array(scores.ravel(), from_pandas=True),
                "explained": pa.array(np.tile(explained, len(rows))),
                "identity_error": pa.array(np.full(len(rows) * count, error))})

    return scaled.where(F.size("x") == dimensions).mapInArrow(project, schema)
