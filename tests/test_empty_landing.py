"""Jobs over a landing whose raw tables hold no rows finish with empty or zero results."""

import os
import tempfile

import pytest

from ledgerlake.config import DEFAULT_WINDOW, RAW_TABLES
from ledgerlake.plans import layers, profiling, reports
from ledgerlake.sources.raw import read_raw


@pytest.fixture(scope="module")
def empty_landing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="empty-landing-")
    for t in RAW_TABLES:
        read_raw(spark, sf001, t, parallel=False).where("false").write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


def test_backfills_leave_every_month_empty(spark, empty_landing):
    assert layers.feature_store_backfill(spark, empty_landing).count() == 0
    assert layers.label_store_backfill(spark, empty_landing).count() == 0
    audit = layers.row_audit(spark, empty_landing).collect()
    assert audit and all(r["rows"] == 0 for r in audit)
    months = {r["snapshot_date"] for r in audit if r["layer"] == "gold"}
    assert months == set(DEFAULT_WINDOW.months)


@pytest.mark.parametrize("module,name", [
    (profiling, "describe_numeric"), (profiling, "describe_numeric_approx"), (profiling, "describe_categorical"),
    (profiling, "raw_source_profile"), (profiling, "null_counts"), (profiling, "table_shape"),
    (reports, "duplicate_entity_keys"), (reports, "gold_coverage_by_month"), (reports, "bad_rate_curve"),
    (reports, "arrival_lag_quantiles"), (reports, "distinct_customers_by_month_approx"),
    (reports, "label_definition_sweep"), (reports, "financial_rule_rejections"),
])
def test_reports_run_on_empty_tables(spark, empty_landing, module, name):
    rows = getattr(module, name)(spark, empty_landing).collect()
    for r in rows:
        for key in ("count", "rows", "gold_rows", "labelled", "nulls"):
            if key in r.asDict() and r[key] is not None:
                assert r[key] == 0
