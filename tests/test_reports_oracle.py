"""Profiles and reports agree with their DuckDB statements."""

import pytest

from ledgerlake.plans import layers, profiling, expected_sql, reports
from tests.oracle import assert_same

PROFILES = [
    "table_shape", "null_counts", "raw_source_profile", "describe_numeric", "describe_categorical",
    "snapshot_date_range", "missing_tokens_by_column", "unparseable_numbers_by_column", "attribute_validity_flags",
    "validity_value_counts", "total_nulls", "age_validity_by_month",
]
REPORTS = [
    "financial_rule_rejections", "financials_quarantine", "attributes_quarantine", "category_counts_by_month",
    "join_key_prefix_mismatch", "duplicate_entity_keys", "personal_data_leak_check", "gold_coverage_by_month",
    "monthly_feature_profile", "months_to_rerun", "bad_rate_curve", "installment_ten_rows", "vintage_bad_rate",
    "label_definition_sweep", "label_rate_by_month",
]


def test_preview_rows_in_order(spark, sf01):
    assert_same(profiling.preview_rows(spark, sf01), sf01, expected_sql("preview_rows"), ordered=True)


def test_bad_rate_curve_in_order(spark, sf01):
    assert_same(reports.bad_rate_curve(spark, sf01), sf01, expected_sql("bad_rate_curve"), ordered=True)


def test_backfill_quarantines_match_quarantine_reports(spark, sf001):
    from collections import Counter

    from ledgerlake.plans import store_jobs as sj

    raw = layers.raw_sources(spark, sf001, layers.FEATURE_RAW)
    store = sj.Store(layers.new_run_folder(spark, "q"), quarantine=True)
    sj.backfill_features(spark, raw, store)

    def rows(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    assert rows(sj.read_quarantine(spark, store, "financials")) == rows(reports.financials_quarantine(spark, sf001))
    assert rows(sj.read_quarantine(spark, store, "attributes")) == rows(reports.attributes_quarantine(spark, sf001))
    audit = {(r["table"], r["layer"]) for r in sj.store_audit(spark, store).collect()}
    assert ("features_financials", "quarantine") in audit


def test_coverage_from_keys_equals_counting_the_gold_store(spark, sf001):
    from collections import Counter

    from ledgerlake.config import DEFAULT_WINDOW
    from ledgerlake.operators import quality as q

    gold = reports._gold(spark, sf001)
    by_gold = Counter(tuple(r) for r in q.coverage_by_month(gold, DEFAULT_WINDOW).collect())
    by_keys = Counter(tuple(r) for r in reports.gold_coverage_by_month(spark, sf001).collect())
    assert by_gold == by_keys
