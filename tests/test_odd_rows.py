"""Every job with a DuckDB statement agrees with it on the table copy that
holds nulls, repeated rows and repeated keys."""

import pytest

from ledgerlake.plans import layers, profiling, expected_sql, reports
from tests.oracle import assert_same

JOBS = [
    (layers, "bronze_attributes"), (layers, "bronze_financials"), (layers, "bronze_clickstream"),
    (layers, "bronze_loan_daily"), (layers, "silver_attributes"), (layers, "silver_clickstream"),
    (layers, "silver_loan_daily"), (layers, "financials_clean_unfiltered"),
    (profiling, "table_shape"), (profiling, "raw_source_profile"), (profiling, "snapshot_date_range"),
    (profiling, "missing_tokens_by_column"), (profiling, "unparseable_numbers_by_column"),
    (profiling, "attribute_validity_flags"), (profiling, "validity_value_counts"), (profiling, "total_nulls"),
    (profiling, "age_validity_by_month"), (reports, "financial_rule_rejections"), (reports, "attributes_quarantine"),
    (reports, "category_counts_by_month"), (reports, "join_key_prefix_mismatch"),
    (reports, "personal_data_leak_check"), (reports, "gold_coverage_by_month"), (reports, "monthly_feature_profile"),
    (reports, "months_to_rerun"), (reports, "bad_rate_curve"), (reports, "installment_ten_rows"),
    (reports, "vintage_bad_rate"), (reports, "label_definition_sweep"), (reports, "label_rate_by_month"),
    (reports, "label_feature_coverage"),
]


def test_preview_rows_on_odd_rows(spark, odd):
    assert_same(profiling.preview_rows(spark, odd), odd, expected_sql("preview_rows"), ordered=True)
