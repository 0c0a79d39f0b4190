"""Sources that are delivered again, with rows silently changed, or with new columns in streams and month-by-month runs."""

import datetime as dt
import os
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from ledgerlake.config import Window
from ledgerlake.operators.changes import month_digests
from ledgerlake.plans import layers, monthly
from ledgerlake.plans import store_jobs as sj
from ledgerlake.plans.erasure import erase_customers
from ledgerlake.sources.store import new_run_folder
from ledgerlake.streaming import layer_streams as ls

SPRING = Window("2024-02-01", "2024-04-01")
FEBRUARY, MARCH, APRIL = SPRING.months


def rows(df):
    return Counter(map(tuple, df.collect()))


def files(store):
    return {str(p): p.stat().st_mtime_ns for p in Path(store.root).rglob("*.parquet") if "_manifest" not in str(p)}


def test_digests_tell_every_change_but_order(spark):
    # Made-up rows; each case differs from the first in one way.
    base = [("a", None, 1), ("b", "x", 2), ("b", "x", 2)]
    same = [base[1], base[0], base[2]]
    others = [base[:2], base + base[:1], [(None, "a", 1), *base[1:]], [("a", None, 2), ("b", "x", 1), ("b", "x", 2)],
              [("a", "", 1), *base[1:]]]

    def digest(values, new=False):
        df = spark.createDataFrame(values, "k string, v string, n int").withColumn("snapshot_date", F.lit(MARCH))
        return month_digests(df.withColumn("later", F.lit(None).cast("string")) if new else df).first()["digest"]

    assert digest(same) == digest(base) == digest(base, new=True)
    assert len({digest(values) for values in [base, *others]}) == len(others) + 1


def test_only_months_that_differ_are_run_again(spark, sf001):
    raw = layers.raw_sources(spark, sf001, layers.FEATURE_RAW)
    store = layers.new_store(spark, "redelivered")
    in_march = F.col("snapshot_date").startswith("2024-03-01")
    earlier = dict(raw, features_financials=raw["features_financials"].where(~in_march))
    sj.backfill_features(spark, earlier, store, SPRING)
    before = files(store)
    report = sj.refresh_changed(spark, raw, store, SPRING)
    assert report.changed == {"features_attributes": [], "features_financials": [MARCH], "feature_clickstream": []}
    after = files(store)
    changed = {p for p in before.keys() | after.keys() if before.get(p) != after.get(p)}
    assert changed and all("2024-03-01" in p for p in changed)
    fresh = layers.new_store(spark, "fresh")
    sj.backfill_features(spark, raw, fresh, SPRING)
    assert rows(sj.read_gold(spark, store)) == rows(sj.read_gold(spark, fresh))
    assert not any(sj.refresh_changed(spark, raw, store, SPRING).changed.values())
    assert files(store) == after
    audit = {tuple(r)[:3]: r["rows"] for r in sj.store_audit(spark, store).collect()}
    assert audit == {tuple(r)[:3]: r["rows"] for r in sj.store_audit(spark, fresh).collect()}
    # A month that was written since is compared anew.
    sj.rerun_month(spark, earlier, store, "2024-03-01")
    assert sj.refresh_changed(spark, raw, store, SPRING).changed["features_financials"] == [MARCH]


def test_streams_keep_new_columns_that_a_batch_job_stored(spark, sf001):
    raw = layers.raw_sources(spark, sf001, layers.FEATURE_RAW)
    raw = {t: df.withColumn(f"new_{t}", F.lit("as delivered")) for t, df in raw.items()}
    late = F.col("received_at") > F.lit(dt.datetime(2024, 4, 10))
    run = new_run_folder(spark, "streamed")
    store = sj.Store(os.path.join(run, "store"))
    sj.backfill_features(spark, {t: df.where(~late) for t, df in raw.items()}, store, SPRING)
    landings = {}
    for table in sj.FEATURE_TABLES:
        rest = raw[sj.RAW_OF[table]].where(late)
        rest.write.parquet(os.path.join(run, table))
        landings[table] = (os.path.join(run, table), rest.schema)
    ls.update_feature_store(spark, landings, store, os.path.join(run, "_checkpoint"), SPRING)
    whole = layers.new_store(spark, "whole")
    sj.backfill_features(spark, raw, whole, SPRING)
    found = sj.read_gold(spark, store, new=True)
    assert found.columns[-2:] == ["new_feature_clickstream", "new_features_financials"]
    assert rows(found) == rows(sj.read_gold(spark, whole, new=True))


def test_month_by_month_runs_keep_new_columns(spark, sf001):
    root = new_run_folder(spark, "monthly_new")
    bronze, silver, gold = (os.path.join(root, x) for x in ("bronze", "silver", "gold"))
    for name, table in sj.FEATURE_SOURCES.items():
        wider = spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).withColumn(f"new_{name}", F.lit("1"))
        wider.write.parquet(os.path.join(root, f"{table}.parquet"))
        monthly.process_feature_to_bronze("2024-03-01", bronze, name, os.path.join(root, f"{table}.parquet"), spark)
        getattr(monthly, f"process_silver_{name}")("2024-03-01", bronze, silver, spark)
    found = monthly.process_feature_store_gold_table("2024-03-01", silver, gold, spark)
    assert found.columns[-2:] == ["new_clickstream", "new_financials"] and "new_attributes" not in found.columns
    assert {r[0] for r in found.select("new_clickstream").distinct().collect()} == {"1"}


def test_erasure_finishes_on_a_store_without_loans_or_quarantine(spark, sf001):
    raw = layers.raw_sources(spark, sf001, layers.FEATURE_RAW)
    store = layers.new_store(spark, "features_only")
    sj.backfill_features(spark, raw, store, SPRING)
    everyone = raw["feature_clickstream"].select("Customer_ID").unionAll(raw["features_financials"].select("Customer_ID")).unionAll(
        raw["features_attributes"].select("Customer_ID"))
    report = erase_customers(spark, store, everyone).collect()
    assert len(report) == 7 and all(r["rows_before"] == r["rows_erased"] > r["rows_after"] == 0 for r in report)
