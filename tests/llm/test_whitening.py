"""Whitening against numpy's eigenvectors of the full covariance matrix, on vectors made up for the test."""

import numpy as np
import pytest

from ledgerlake.llm.whitening import updated, whitened

SCHEMA = "id long, vector array<float>, x string, n int"


def rows_of(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "own", 3) for i, v in enumerate(vectors)]


def test_rank_one_updates_keep_the_spectrum():
    draw = np.random.default_rng(0)
    cases = [(np.zeros((6, 6)), draw.normal(size=(20, 6))), (np.zeros((5, 5)), draw.integers(-2, 3, (60, 5)).astype(float)),
             (np.diag([1.0, 1, 2, 2, 3, 3]), np.eye(6)), (np.zeros((40, 40)), draw.normal(size=(200, 40)) * 100),
             (np.eye(3), np.zeros((2, 3))), (np.zeros((1, 1)), np.ones((3, 1)))]
    for matrix, terms in cases:
        values, vectors = np.linalg.eigh(matrix)
        for term in terms:
            values, vectors = updated(values, vectors, term)
            matrix = matrix + np.outer(term, term)
        assert np.abs((vectors * values) @ vectors.T - matrix).max() < 1e-12 * max(1, np.abs(matrix).max())
        assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-12


def test_whitened_equals_full_covariance(spark):
    draw = np.random.default_rng(3)
    vectors = list((draw.normal(size=(400, 12)) @ draw.normal(size=(12, 12)) / 4).astype(np.float32))
    vectors += [vectors[0]] * 300  # copies weigh as one
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0] * 11, [1.0, 2.0], [3e9] + [0] * 11]
    found = whitened(spark.createDataFrame(rows_of(vectors + odd), SCHEMA).repartition(7)).toPandas()
    x = np.floor(256 * np.array(vectors, dtype=float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted(found["id"].unique()) == list(range(700)) and len(found) == 2_800 and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-10
    for k in range(4):
        part = found[found["component"] == k + 1].sort_values("id")
        expected = (x - sums / n) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        score = part["whitened"].to_numpy()
        assert np.allclose(score * np.sign(score @ expected), expected, atol=1e-9)
        assert np.allclose(part["explained"], values[-1 - k] / values.sum())
        assert [int(d) for d in part["deviation"]] == [int(((n * v - sums) ** 2).sum()) for v in x]


@pytest.mark.parametrize("vectors, rows, varied", [([], 0, 0), ([[1, 2]], 2, 0), ([[1, 2]] * 5, 10, 0), ([[0, 0], [2, 2], [5, 5]], 6, 3)])
def test_few_dimensions_and_no_variance(spark, vectors, rows, varied):
    found = whitened(spark.createDataFrame(rows_of(vectors), SCHEMA)).collect()
    assert len(found) == rows and sum(r["whitened"] is not None for r in found) == varied


def test_deviations_beyond_64_bits_are_exact(spark):
    found = whitened(spark.createDataFrame(rows_of([[8e6, 0], [-8e6, 1], [0, 5]]), SCHEMA)).collect()
    x = [[2_048_000_000, 0], [-2_048_000_000, 256], [0, 1280]]
    sums = [sum(c) for c in zip(*x)]
    assert {int(r["deviation"]) for r in found} == {sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for v in x}
