"""Loan-book, label and change reports against SQL and plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.config import DEFAULT_WINDOW, KEYS, Window, add_months
from ledgerlake.operators.changes import changed_keys
from ledgerlake.operators.credit import loans_without_label
from ledgerlake.operators.gold import gold_feature_store
from ledgerlake.operators.history import profile_periods
from ledgerlake.plans import monitoring


def test_every_reason_for_a_missing_label(spark):
    start, at_label, other = dt.date(2024, 1, 15), dt.date(2024, 7, 1), dt.date(2024, 6, 1)
    panel = [("has label", start, 6, at_label), ("month lost", start, 6, None), ("month lost", start, 5, at_label),
             ("mob lost", start, None, at_label), ("mob lost", dt.date(2024, 1, 30), 1, other), ("no row", start, 5, other),
             ("not due", dt.date(2024, 8, 1), 0, None), ("no start", None, 1, other)]
    found = loans_without_label(spark.createDataFrame(panel, "loan_id string, start date, mob int, month date"),
                                Window("2024-01-01", "2024-12-01"), 6)
    assert {tuple(r) for r in found.collect()} == {(n, start, at_label, n) for n in ("month lost", "mob lost", "no row")}


def day_by_day(tables, customer):
    """The values that hold in each month, from all rows of one customer."""
    months = {}
    for month in DEFAULT_WINDOW.months:
        profile, any_row = [], False
        for rows, width in tables:
            held = [r for r in rows[customer] if r[0] <= month]
            any_row |= bool(held)
            if held:
                latest = max(r[:2] for r in held)
                profile += min((r[2] for r in held if r[:2] == latest), key=lambda v: [(x is not None, x) for x in v])
            else:
                profile += [None] * width
        if any_row:
            months[month] = tuple(profile)
    return months


def test_profile_history_says_what_held_in_every_month(spark, sf001):
    frames = [monitoring._silver(spark, sf001, t) for t in ("financials", "attributes")]
    periods = defaultdict(list)
    for row in profile_periods(frames).collect():
        periods[row["Customer_ID"]].append(tuple(row)[1:])
    tables = []
    for df in frames:
        names, rows = [c for c in df.columns if c not in (*KEYS, "received_at")], defaultdict(list)
        for r in df.collect():
            rows[r["Customer_ID"]].append((r["snapshot_date"], r["received_at"], tuple(r[n] for n in names)))
        tables.append((rows, len(names)))
    assert set(periods) == set(tables[0][0]) | set(tables[1][0])
    for customer, found in periods.items():
        found.sort()
        told = {}
        for (start, end, *values), after in zip(found, [*found[1:], None]):
            assert end == (add_months(after[0], -1) if after else None)
            assert after is None or tuple(values) != tuple(after[2:])
            while start <= (end or DEFAULT_WINDOW.end):
                told[start] = tuple(values)
                start = add_months(start, 1)
        assert told == day_by_day(tables, customer)


def test_changes_since_close_equal_those_of_whole_stores(spark, sf001):
    def gold(closed):
        tables = [monitoring._silver(spark, sf001, t) for t in ("clickstream", "financials", "attributes")]
        in_time = F.col("received_at") < F.add_months("snapshot_date", 1).cast("timestamp")
        out = defaultdict(Counter)
        for row in gold_feature_store(*[(t.where(in_time) if closed else t).drop("received_at") for t in tables]).collect():
            out[row[0], row[1]][tuple(row)] += 1
        return out

    before, now = gold(True), gold(False)
    expected = {(*k, "changed" if k in before else "new", before[k].total() if k in before else 0, rows.total())
                for k, rows in now.items() if before.get(k) != rows}
    found = monitoring.features_changed_since_close(spark, sf001)
    assert found.columns == [*KEYS, "change", "rows_at_close", "rows_now"]
    assert {tuple(r) for r in found.collect()} == expected and {r[2] for r in expected} == {"new", "changed"}


def test_keys_that_are_gone_or_null(spark):
    before = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", None)], "k string, v int")
    now = spark.createDataFrame([("a", 1), ("c", None), ("d", 4)], "k string, v int")
    assert {tuple(r) for r in changed_keys(before, now, ["k"]).collect()} == {
        ("a", "changed", 2, 1), ("b", "gone", 1, 0), ("d", "new", 0, 1)}


def test_early_warnings_rank_and_fit_outcomes(spark, sf01):
    found = monitoring.arrears_early_warning(spark, sf01).toPandas()
    assert found.score.between(0, 1).all() and (found.dpd < 30).all() and not found.duplicated(["loan_id", "snapshot_date"]).any()
    known = found[found.outcome.notna()]
    ranks, bad = known.score.rank(), known.outcome == 1
    area = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert area >= 0.8 and abs(known.score.mean() - known.outcome.mean()) < 0.02
