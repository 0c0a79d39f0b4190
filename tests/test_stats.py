"""Exact quantiles and categorical summaries against brute force."""

import random

import numpy as np
import pytest

from ledgerlake.operators.profile import describe_categorical, describe_text_tables
from ledgerlake.operators.stats import counted_ranges, exact_quantiles, moments


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("c", None)],
                               "g string, v double")
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert got == {"a": (1.75, 2.5, 4.75), "b": (5.0, 5.0, 5.0)}


def test_quantiles_match_numpy_with_repeats(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.choice([rng.randint(-50, 50), 3]))) for g in ("x", "y") for _ in range(700)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(qs))]
           for r in exact_quantiles(df, ["g"], "v", qs, partitions=5).collect()}
    for g in ("x", "y"):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g] == pytest.approx(list(np.quantile(vals, qs)))


def test_top_value_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("b",), (None,)], "s string")
    row = describe_categorical({"t": (df, ["s"])}).collect()[0]
    assert (row["count"], row["unique"], row["top"], row["freq"]) == (4, 2, "a", 2)


def test_text_tables_get_types_and_statistics(spark):
    rows = [("1", "b", "NA", " "), ("2", "b", "", " "), (" 3e0 ", "a", None, "1"), ("10", "a", "null", "34_"),
            ("n/a", "c", None, None)]
    table = spark.createDataFrame(rows, "num string, txt string, none string, mixed string")
    empty = spark.createDataFrame([], "only string")
    got = {r["column"]: r.asDict() for r in describe_text_tables({"t": table, "e": empty}).collect()}
    text = {c: (r["position"], r["type"], r["count"], r["missing"], r["unique"], r["top"], r["freq"]) for c, r in got.items()}
    assert text == {
        "num": (1, "number", 4, 1, None, None, None), "txt": (2, "text", 5, 0, 3, "a", 2),
        "none": (3, "number", 0, 5, None, None, None), "mixed": (4, "text", 4, 1, 3, " ", 2),
        "only": (1, "number", 0, 0, None, None, None)}
    names = ["mean", "min", "q25", "q50", "q75", "max"]
    assert [got["num"][c] for c in names] == [4.0, 1.0, 1.75, 2.5, 4.75, 10.0]
    assert abs(got["num"]["std"] - (50 / 3) ** 0.5) < 1e-12
    assert all(got[c][n] is None for c in ("txt", "none", "mixed", "only") for n in [*names, "std"])


def test_quantiles_of_one_crowded_range_and_far_outliers(spark):
    rng = random.Random(3)
    rows = [("a", 1e9 + rng.random()) for _ in range(900)] + [("a", v) for v in (-3e32, 1e300, -0.0, 0.0)]
    rows += [("b", rng.choice([-1, 1]) * 10 ** rng.uniform(-6, 9)) for _ in range(999)] + [("c", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: [r["q0"], r["q1"], r["q2"]] for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], partitions=4).collect()}
    assert got == {g: pytest.approx(list(np.quantile([v for k, v in rows if k == g], [0.25, 0.5, 0.75])), rel=1e-15) for g in "abc"}
    near = df.where("g = 'a' and v between 1e8 and 1e10")
    found = moments(counted_ranges(near, ["g"], "v"), ["g"]).first()
    values = np.array([v for _, v in rows[:900]])
    assert (found["count"], found["min"], found["max"]) == (900, values.min(), values.max())
    assert found["mean"] == pytest.approx(values.mean(), rel=1e-14) and found["std"] == pytest.approx(values.std(ddof=1), rel=1e-6)
