"""Inputs of default-risk models: roll rates, trailing averages, features at a date, drift."""

import datetime as dt
import math

import pytest

from ledgerlake.operators.drift import stability_index
from ledgerlake.operators.history import features_at
from ledgerlake.operators.scorecard import risk_bins
from ledgerlake.plans import modelling


def test_labels_keep_their_number_and_see_nothing_later(spark, sf001):
    from ledgerlake.plans.layers import label_store_backfill

    found = modelling.labels_with_features_at_start(spark, sf001).cache()
    assert found.count() == label_store_backfill(spark, sf001).count()
    dates = ("clickstream_date", "financials_date", "attributes_date")
    assert found.where(" or ".join(f"{d} > loan_start_date" for d in dates)).isEmpty()
    assert not found.where("clickstream_date is not null and financials_date is not null").isEmpty()


def test_features_at_a_date(spark):
    def day(month, of=1):
        return dt.date(2024, month, of)

    def received(hour):
        return dt.datetime(2024, 9, 1, hour)

    features = spark.createDataFrame([
        ("a", day(1), received(1), 10, "x"),
        ("a", day(3), received(1), 30, "old"), ("a", day(3), received(2), 31, "y"),
        ("a", day(3), received(2), 31, None), ("a", day(3), received(2), 31, None),
        ("b", day(5), received(1), 50, "z"),
    ], "Customer_ID string, snapshot_date date, received_at timestamp, value int, word string")
    labels = spark.createDataFrame(
        [(1, "a", day(2)), (2, "a", day(3)), (3, "a", day(9, 15)), (3, "a", day(9, 15)), (4, "b", day(4)),
         (5, "c", day(4)), (6, "a", None)], "id int, Customer_ID string, start date")
    found = features_at(labels, {"survey": features}, "start").select("id", "survey_date", "value", "word")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [
        (1, day(1), 10, "x"), (2, day(3), 31, None), (3, day(3), 31, None), (3, day(3), 31, None),
        (4, None, None, None), (5, None, None, None), (6, None, None, None)]


def brute_force_index(base, now):
    known = sorted(v for v in base if v is not None)
    cuts = sorted({known[math.ceil(len(known) * k / 10) - 1] for k in range(1, 10)}) if known else []

    def shares(values):
        bins = [-1 if v is None else sum(c < v for c in cuts) for v in values]
        return [max(bins.count(b) / len(bins), 0.0001) for b in range(-1, len(cuts) + 1)]

    return sum((p - q) * math.log(p / q) for p, q in zip(shares(now), shares(base)))


def test_stability_index(spark):
    base = {"n": [1, 1, 1, 2, 3, 5, 8, 13, 21, 34, None], "same": [7] * 11, "none": [None] * 11}
    now = {"n": [1, 2, 40, 40, None, None], "same": [7, 7, 7, 8, 6, None], "none": [None, None, 1, 2, 3, 4]}
    rows = [(dt.date(2023, 1 + i, 1), *v) for i, v in enumerate(zip(*base.values()))]
    rows += [(dt.date(2024, 2, 1), *v) for v in zip(*now.values())]
    df = spark.createDataFrame(rows, "snapshot_date date, n int, same int, none int")
    late = df.where("snapshot_date >= '2024-01-01'")
    found = stability_index({"t": (df, list(base)), "new": (late, ["n"])}, dt.date(2024, 1, 1)).collect()
    by_name = {(r["table"], r["feature"]): (r["snapshot_date"], r["rows"], r["psi"]) for r in found}
    assert by_name.pop(("new", "n")) == (dt.date(2024, 2, 1), 6, None)
    assert len(found) == 4
    for name in base:
        month, count, index = by_name["t", name]
        assert (month, count) == (dt.date(2024, 2, 1), 6)
        assert index == pytest.approx(brute_force_index(base[name], now[name]))


def brute_force_bins(rows, features):
    """Rows of ``risk_bins`` by feature and bin, from dictionaries with a 0/1 ``label``."""
    goods, bads = (sum(r["label"] == label for r in rows) for label in (0, 1))
    out = {}
    for name in features:
        known = sorted(r[name] for r in rows if r[name] is not None)
        texts = bool(known) and isinstance(known[0], str)
        ends = sorted(set(known)) if texts else sorted({known[math.ceil(len(known) * k / 10) - 1] for k in range(1, 10)} if known else ())
        bins = {}
        for r in rows:
            at = 0 if r[name] is None else 1 + sum(end < r[name] for end in ends)
            bins.setdefault(at, [0, 0])[r["label"]] += 1
        shares = {at: [max(n / total, 0.0001) for n, total in zip(both, (goods, bads))] for at, both in bins.items()} if goods and bads else {}
        woe = {at: math.log(g / b) for at, (g, b) in shares.items()}
        iv = sum((g - b) * woe[at] for at, (g, b) in shares.items()) if shares else None
        for at, both in bins.items():
            end = ends[at - 1] if 0 < at <= len(ends) else None
            out[name, at] = (None if texts else end, end if texts else None, *both, woe.get(at), iv)
    return out


def assert_bins(found, expected):
    assert found.columns == ["feature", "bin", "upper", "value", "goods", "bads", "woe", "iv"]
    rows = found.collect()
    assert len(rows) == len(expected) and {(r["feature"], r["bin"]) for r in rows} == set(expected)
    for r in rows:
        exact, close = expected[r["feature"], r["bin"]][:4], expected[r["feature"], r["bin"]][4:]
        assert tuple(r)[2:6] == exact
        assert tuple(r)[6:] == (close if None in close else pytest.approx(close, abs=1e-9))


def test_risk_bins(spark):
    schema = "label int, n int, same float, none int, word string, no_word string"
    words = ["b", "B", "", "ß", "\U0001f642", "\uffee", None]
    rows = [(int(i % 4 == 0), i % 23 if i % 9 else None, 7.0, None, words[i % 7], None) for i in range(90)]
    for some in (rows, [r for r in rows if r[0]], []):
        df = spark.createDataFrame(some, schema)
        assert_bins(risk_bins(df, df.columns[1:]), brute_force_bins([dict(zip(df.columns, r)) for r in some], df.columns[1:]))


def test_risk_bins_of_loans(spark, sf001):
    rows = modelling.labels_with_features_at_start(spark, sf001).where("loan_start_date < '2024-01-01'")
    features = [c for c in rows.columns[8:] if c != "Type_of_Loan"]
    assert (features[0], features[-1]) == ("fe_1", "Occupation")
    assert_bins(modelling.feature_risk_bins(spark, sf001), brute_force_bins([r.asDict() for r in rows.collect()], features))
