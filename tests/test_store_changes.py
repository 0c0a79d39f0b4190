"""New source columns, CSV landings, erasure of customers, and risk scores."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.config import Window
from ledgerlake.operators.scoring import risk_scores
from ledgerlake.plans import erasure, layers
from ledgerlake.plans import store_jobs as sj
from ledgerlake.plans.erasure import erase_customers
from ledgerlake.sources.store import new_run_folder, write_snapshots

SPRING = Window("2024-03-01", "2024-04-01")


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_new_columns_reach_gold_from_the_month_they_start(spark, sf001):
    raw = layers.raw_sources(spark, sf001, layers.FEATURE_RAW)
    store = layers.new_store(spark, "wider")
    sj.backfill_features(spark, raw, store, SPRING)
    before = rows(sj.read_gold(spark, store))
    added = {"feature_clickstream": "fe_21", "features_financials": "New_Financial", "features_attributes": "Nickname"}
    wider = {t: df.withColumn(added[t], F.lit(" as delivered ")) for t, df in raw.items()}
    sj.rerun_month(spark, wider, store, "2024-04-01")
    gold = sj.read_gold(spark, store, new=True)
    assert gold.columns[-2:] == ["fe_21", "New_Financial"] and "Nickname" not in gold.columns
    assert {tuple(r) for r in gold.select("snapshot_date", "fe_21").distinct().collect()} == {
        (SPRING.months[0], None), (SPRING.months[1], " as delivered ")}
    assert gold.where("New_Financial is not null and Annual_Income is null and Credit_History_Age is null").isEmpty()
    assert rows(sj.read_gold(spark, store)) == before


def test_csv_landing_keeps_line_breaks_and_quotes(spark, sf001):
    odd_text = 'A "quoted", \\ name\nwith a line break '
    raw = layers.raw_sources(spark, sf001, layers.FEATURE_RAW)
    raw["features_financials"] = raw["features_financials"].withColumn("Type_of_Loan", F.lit(odd_text))
    landing = new_run_folder(spark, "landing")
    for table, df in raw.items():
        df.withColumn("received_at", F.date_format("received_at", sj.CSV_TIMESTAMP)).write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(f"{landing}/{table}.csv")
    store = layers.new_store(spark, "from_parquet")
    sj.backfill_features(spark, raw, store, SPRING)
    found = layers.feature_store_from_csv(spark, landing, SPRING)
    assert not found.where(F.col("Type_of_Loan") == odd_text).isEmpty()
    assert rows(found) == rows(sj.read_gold(spark, store))


def test_erased_customers_are_gone_and_all_others_unchanged(spark, sf001):
    raw = layers.raw_sources(spark, sf001)
    store = sj.Store(new_run_folder(spark, "erasure"), quarantine=True)
    sj.backfill_features(spark, raw, store, SPRING)
    sj.backfill_labels(spark, raw, store, SPRING)
    gold = sj.read_gold(spark, store)
    someone = gold.where("Customer_ID like 'CUS_0x_%' and Customer_ID <> 'CUS_0x0'").agg(F.min("Customer_ID")).first()[0]
    before = rows(gold)
    request = spark.createDataFrame([(f" {someone.replace('CUS_', 'cus_')} ",), (None,)], "Customer_ID string")
    report = {(r["layer"], r["table"]): tuple(r)[2:] for r in erase_customers(spark, store, request).collect()}
    assert len(report) == 12 and all(b == e + a for b, e, a in report.values())
    after = rows(sj.read_gold(spark, store))
    assert after == Counter({r: n for r, n in before.items() if r[0] != someone})
    assert report["gold", "feature_store"][1] == before.total() - after.total() > 0
    again = erase_customers(spark, store, request)
    assert again.agg(F.sum("rows_erased")).first()[0] == 0


def test_risk_scores(spark):
    known = spark.createDataFrame([(i % 4 == 0, i % 4, "a" if i % 4 else "b") for i in range(400)],
                                  "bad boolean, n int, word string").select(F.col("bad").cast("int").alias("label"), "n", "word")
    asked = spark.createDataFrame([(0, 0, "b"), (1, 0, "b"), (0, 3, "a"), (None, None, None), (1, -5, "unseen")],
                                  "label int, n int, word string")
    scores = [r["score"] for r in risk_scores(known, asked, ["n", "word"]).collect()]
    assert scores[0] == scores[1] > 0.5 > scores[2]
    assert all(0 <= s <= 1 for s in scores)
    by_word = [r["score"] for r in risk_scores(known, asked.where("word in ('a', 'b')"), ["word"]).collect()]
    assert by_word[0] == by_word[1] > 0.5 > by_word[2]
    nothing = risk_scores(known.where("false"), asked, ["n", "word"]).select("score").distinct().collect()
    assert [tuple(r) for r in nothing] == [(0.5,)]


def test_bronze_writes_and_erasure_shuffle_no_large_table(spark, tmp_path, monkeypatch):
    plans = []

    def write(df, root, months, *args, **options):
        plans.append((df._jdf.queryExecution().toString(), options.get("rebalance", args[1] if len(args) > 1 else True)))
        return write_snapshots(df, root, months, *args, **options)

    monkeypatch.setattr(erasure, "write_snapshots", write)
    monkeypatch.setattr(sj, "write_snapshots", write)
    store, window = sj.Store(str(tmp_path / "store")), Window.single("2024-01-01")
    rows = spark.range(0, 100, 1, 64).selectExpr("concat('CUS_', id) as Customer_ID", "'2024-01-01' as snapshot_date")
    sj.write_bronze(spark, rows, store, "clickstream", window, window.months, sj.RunReport("run"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        asked = rows.where("Customer_ID like '%7'")
        assert [tuple(r) for r in erase_customers(spark, store, asked).collect()] == [("bronze", "clickstream", 100, 10, 90)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [rebalance for _, rebalance in plans] == [False, False]
    assert "SortMergeJoin" not in plans[1][0] and "BroadcastHashJoin" in plans[1][0]
