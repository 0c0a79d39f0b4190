"""Approximate reports stay within their bounds; plans keep their shape."""

import numpy as np
import pytest

from ledgerlake.config import DEFAULT_WINDOW
from ledgerlake.operators.bronze import select_snapshots
from ledgerlake.operators.silver import silver_financials
from ledgerlake.plans import profiling, reports
from ledgerlake.sources.raw import read_raw
from tests.oracle import duck


def _rank_ok(values: np.ndarray, q: float, got: float, tol: float) -> bool:
    """``got`` is a value whose rank lies within ``tol * n`` of the exact q-rank."""
    values = np.sort(values)
    n = len(values)
    target = q * (n - 1)
    lo = np.searchsorted(values, got, side="left")
    hi = np.searchsorted(values, got, side="right") - 1
    return got in values and (lo - tol * n <= target <= hi + tol * n)


def test_describe_numeric_approx_within_one_percent(spark, sf01):
    got = {(r["table"], r["column"]): r for r in profiling.describe_numeric_approx(spark, sf01).collect()}
    exact = {(r["table"], r["column"]): r for r in profiling.describe_numeric(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    long = profiling.pf.numeric_long({t: (read_raw(spark, sf01, t), cols)
                                      for t, cols in profiling.NUMERIC_COLUMNS.items()})
    values = {}
    for r in long.where("value is not null").collect():
        values.setdefault((r["table"], r["column"]), []).append(r["value"])
    for key, row in got.items():
        e = exact[key]
        assert row["count"] == e["count"] and row["min"] == e["min"] and row["max"] == e["max"]
        if row["count"]:
            vals = np.array(values[key])
            for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                assert _rank_ok(vals, q, row[name], 0.01), (key, name)


def test_distinct_customers_within_five_percent(spark, sf01):
    got = {(r["source"], r["snapshot_date"]): r["customers"]
           for r in reports.distinct_customers_by_month_approx(spark, sf01).collect()}
    parts = []
    for t in ["features_attributes", "features_financials", "feature_clickstream", "lms_loan_daily"]:
        parts.append(f"""SELECT '{t}' AS source, CAST(ts AS DATE) AS d,
            count(DISTINCT CASE WHEN starts_with(Customer_ID, 'CUS_') THEN Customer_ID ELSE 'CUS_' || Customer_ID END) AS n
            FROM (SELECT *, TRY_CAST(snapshot_date AS TIMESTAMP) AS ts FROM {t})
            WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP) AND day(ts) = 1
              AND CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' GROUP BY 1, 2""")
    _, rows = duck(sf01, " UNION ALL ".join(parts))
    exact = {(s, d): n for s, d, n in rows}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k


def test_arrival_lag_quantiles(spark, sf01):
    got = {r["source"]: r for r in reports.arrival_lag_quantiles(spark, sf01).collect()}
    for t in ["features_attributes", "lms_loan_daily"]:
        b = select_snapshots(read_raw(spark, sf01, t), DEFAULT_WINDOW)
        lags = np.array([r[0] for r in b.selectExpr(
            "(unix_micros(received_at) - unix_date(snapshot_date) * 86400000000D) / 86400000000D").collect()])
        row = got[t]
        assert row["rows"] == len(lags)
        assert row["max_lag_days"] == pytest.approx(lags.max())
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(lags, q, row[name], 0.01), (t, name)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_is_one_narrow_stage(spark, sf01):
    raw = read_raw(spark, sf01, "features_financials", parallel=False)
    plan = _plan(silver_financials(select_snapshots(raw, DEFAULT_WINDOW)))
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["describe_numeric", "duplicate_entity_keys", "gold_coverage_by_month",
                                  "bad_rate_curve", "monthly_feature_profile"])
def test_reports_run_without_python(spark, sf01, name):
    module = profiling if hasattr(profiling, name) else reports
    plan = _plan(getattr(module, name)(spark, sf01))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_month_read_lists_one_folder(spark, sf001):
    from ledgerlake.plans import layers

    df = layers.read_snapshot_month(spark, sf001, "2024-03-01")
    files = df.inputFiles()
    assert files and all("snapshot_date=2024-03-01" in f for f in files)
    with pytest.raises(FileNotFoundError):
        layers.read_snapshot_month(spark, sf001, "2025-01-01")


def test_gold_join_shuffles_each_input_once(spark, sf001):
    from ledgerlake.config import DEFAULT_WINDOW as W
    from ledgerlake.operators.gold import gold_feature_store
    from ledgerlake.plans import layers
    from ledgerlake.plans import store_jobs as sj

    raw = layers.raw_sources(spark, sf001, layers.FEATURE_RAW)
    store = layers.new_store(spark, "plan")
    per = {t: W.months for t in sj.FEATURE_TABLES}
    sj.run_layers(spark, raw, store, W, per, per, {})
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.optimizer.dynamicPartitionPruning.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        months = W.months[:6]
        gold = gold_feature_store(*(sj.read_silver(spark, store, t, months)
                                    for t in ("clickstream", "financials", "attributes")))
        plan = _plan(gold)
        assert plan.count("Exchange hashpartitioning") == 3
        assert plan.count("SortMergeJoin") == 2
        scans = [line for line in plan.splitlines() if "FileScan" in line]
        assert len(scans) == 3
        # Each silver read is pruned to the requested month folders.
        assert all("PartitionFilters: [" in line and "snapshot_date" in line.split("PartitionFilters")[1]
                   for line in scans)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
