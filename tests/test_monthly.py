"""Month-by-month entry points give the same tables as the set-based backfills."""

import os
from collections import Counter

from ledgerlake.config import Window
from ledgerlake.plans import layers, monthly
from ledgerlake.plans import store_jobs as sj
from ledgerlake.sources.store import new_run_folder

WINDOW = Window("2023-11-01", "2024-01-01")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_month_loop_matches_backfill(spark, sf001):
    root = new_run_folder(spark, "monthly")
    bronze, silver, gold = (os.path.join(root, x) for x in ("bronze", "silver", "gold"))
    sources = {"attributes": "features_attributes", "financials": "features_financials",
               "clickstream": "feature_clickstream"}
    golds, labels = [], []
    for m in WINDOW.months:
        d = m.isoformat()
        for name, table in sources.items():
            monthly.process_feature_to_bronze(d, bronze, name, os.path.join(sf001, f"{table}.parquet"), spark)
        monthly.process_silver_attributes(d, bronze, silver, spark)
        monthly.process_silver_financials(d, bronze, silver, spark)
        monthly.process_silver_clickstream(d, bronze, silver, spark)
        golds.append(monthly.process_feature_store_gold_table(d, silver, os.path.join(gold, "features"), spark))
        monthly.process_bronze_table(d, os.path.join(bronze, "lms"), spark,
                                     os.path.join(sf001, "lms_loan_daily.parquet"))
        monthly.process_silver_table(d, os.path.join(bronze, "lms"), os.path.join(silver, "loan_daily"), spark)
        labels.append(monthly.process_labels_gold_table(d, os.path.join(silver, "loan_daily"),
                                                        os.path.join(gold, "labels"), spark, dpd=30, mob=6))
    store = sj.Store(new_run_folder(spark, "set-based"))
    raw = layers.raw_sources(spark, sf001)
    sj.backfill_features(spark, raw, store, WINDOW)
    sj.backfill_labels(spark, raw, store, WINDOW)
    got_gold = sum((_rows(g) for g in golds), Counter())
    got_labels = sum((_rows(x) for x in labels), Counter())
    assert got_gold and got_gold == _rows(sj.read_gold(spark, store, "feature_store"))
    assert got_labels == _rows(sj.read_gold(spark, store, "label_store"))
    assert golds[0].columns == sj.read_gold(spark, store).columns
