"""Store invariants: set-based runs equal month-by-month runs, re-runs change
nothing, ANSI mode does not matter, and CSV landings give the same store."""

import os
import tempfile
from collections import Counter

from ledgerlake.config import Window
from ledgerlake.plans import layers
from ledgerlake.plans import store_jobs as sj
from ledgerlake.sources.raw import read_raw_tables
from ledgerlake.sources.store import new_run_folder

WINDOW = Window("2023-10-01", "2024-01-01")
FEATURES = ["features_attributes", "features_financials", "feature_clickstream"]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_range_backfill_equals_monthly_runs_and_reruns_change_nothing(spark, sf001):
    raw = layers.raw_sources(spark, sf001, FEATURES)
    ranged = sj.Store(new_run_folder(spark, "range"))
    sj.backfill_features(spark, raw, ranged, WINDOW)
    monthly = sj.Store(new_run_folder(spark, "monthly"))
    for m in WINDOW.months:
        sj.rerun_month(spark, raw, monthly, m)
    expected = _rows(sj.read_gold(spark, ranged))
    assert expected and _rows(sj.read_gold(spark, monthly)) == expected
    sj.backfill_features(spark, raw, ranged, WINDOW)
    assert _rows(sj.read_gold(spark, ranged)) == expected
    months = {r["snapshot_date"] for r in sj.read_gold(spark, ranged).select("snapshot_date").distinct().collect()}
    assert months <= set(WINDOW.months)


def test_ansi_mode_does_not_change_results(spark, sf001):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        out = {}
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            out[mode] = (_rows(layers.silver_financials(spark, sf001)), _rows(layers.gold_label_store(spark, sf001)))
        assert out["true"] == out["false"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_csv_landing_and_csv_bronze_give_the_same_store(spark, sf001):
    landing = tempfile.mkdtemp(prefix="csv-landing-")
    for t, df in read_raw_tables(spark, sf001, FEATURES, parallel=False).items():
        df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
            .option("ignoreTrailingWhiteSpace", False) \
            .option("timestampFormat", sj.CSV_TIMESTAMP).csv(os.path.join(landing, f"{t}.csv"))
    from_csv = read_raw_tables(spark, landing, FEATURES, fmt="csv")
    csv_store = sj.Store(new_run_folder(spark, "csv"), bronze_format="csv")
    sj.backfill_features(spark, from_csv, csv_store, WINDOW)
    pq_store = sj.Store(new_run_folder(spark, "parquet"))
    sj.backfill_features(spark, layers.raw_sources(spark, sf001, FEATURES), pq_store, WINDOW)
    assert _rows(sj.read_gold(spark, csv_store)) == _rows(sj.read_gold(spark, pq_store))
    bronze_csv = sj.read_bronze_table(spark, csv_store, "attributes", from_csv["features_attributes"].schema)
    bronze_pq = sj.read_bronze_table(spark, pq_store, "attributes",
                                     layers.raw_sources(spark, sf001, ["features_attributes"])[
                                         "features_attributes"].schema)
    assert _rows(bronze_csv) == _rows(bronze_pq)


def test_failed_table_leaves_the_others_recorded(spark, sf001):
    raw = layers.raw_sources(spark, sf001, FEATURES)
    # A made-up broken landing: the attributes source lacks its snapshot column.
    broken = dict(raw, features_attributes=raw["features_attributes"].drop("snapshot_date"))
    store = sj.Store(new_run_folder(spark, "broken"))
    per = {t: WINDOW.months for t in sj.FEATURE_TABLES}
    try:
        sj.run_layers(spark, broken, store, WINDOW, per, per, {"feature_store": WINDOW.months}, "run-1")
    except Exception:
        pass
    else:
        raise AssertionError("the broken source should fail its bronze job")
    done = sj.completed_months(spark, store, "run-1")
    assert done.get(("financials", "bronze")) == set(WINDOW.months)
    assert done.get(("clickstream", "bronze")) == set(WINDOW.months)
    assert ("attributes", "bronze") not in done and ("feature_store", "gold") not in done
    report = sj.resume(spark, raw, store, WINDOW, "run-1")
    assert set(report.counts) == {("attributes", "bronze"), ("attributes", "silver"), ("financials", "silver"),
                                  ("clickstream", "silver"), ("feature_store", "gold")}
    full = sj.Store(new_run_folder(spark, "full"))
    sj.backfill_features(spark, raw, full, WINDOW)
    assert _rows(sj.read_gold(spark, store)) == _rows(sj.read_gold(spark, full))


def test_register_views_exposes_written_tables(spark, sf001):
    raw = layers.raw_sources(spark, sf001, FEATURES)
    store = sj.Store(new_run_folder(spark, "views"))
    sj.backfill_features(spark, raw, store, WINDOW)
    names = sj.register_views(spark, store)
    assert set(names) == {"silver_attributes", "silver_financials", "silver_clickstream", "gold_feature_store"}
    n = spark.sql("SELECT count(*) AS n FROM gold_feature_store").first()["n"]
    assert n == sj.read_gold(spark, store).count()


def test_late_refresh_reruns_exactly_the_late_months(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from ledgerlake.config import DEFAULT_WINDOW
    from ledgerlake.operators.quality import late_months

    cutoff = dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
    raw = layers.raw_sources(spark, sf001, FEATURES)
    early = {t: df.where(F.col("received_at") <= F.lit(cutoff).cast("timestamp")) for t, df in raw.items()}
    store = sj.Store(new_run_folder(spark, "late"))
    sj.backfill_features(spark, early, store, DEFAULT_WINDOW)
    report = sj.refresh_late(spark, raw, store, DEFAULT_WINDOW, cutoff)
    late = {}
    for r in late_months(raw, DEFAULT_WINDOW, cutoff).collect():
        late.setdefault(r["source"], set()).add(r["snapshot_date"])
    for short, table in [("attributes", "features_attributes"), ("financials", "features_financials"),
                         ("clickstream", "feature_clickstream")]:
        assert set(report.counts.get((short, "bronze"), {})) == late.get(table, set())
    assert set(report.counts[("feature_store", "gold")]) == set().union(*late.values())
    full = sj.Store(new_run_folder(spark, "full"))
    sj.backfill_features(spark, raw, full, DEFAULT_WINDOW)
    assert _rows(sj.read_gold(spark, store)) == _rows(sj.read_gold(spark, full))
