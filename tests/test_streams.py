"""Streams over a landing folder: restarts lose and double nothing, late rows
land in their own month, and the final tables equal the batch jobs."""

import os
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.config import DEFAULT_WINDOW, FEATURE_COLUMNS
from ledgerlake.operators import quality as q
from ledgerlake.operators import silver as sv
from ledgerlake.operators.bronze import select_snapshots
from ledgerlake.operators.gold import LABEL_SCHEMA, gold_feature_store, label_store
from ledgerlake.plans.store_jobs import FEATURE_TABLES, RAW_OF, SILVER, Store, read_gold, rerun_month
from ledgerlake.sources.raw import read_raw
from ledgerlake.sources.store import new_run_folder
from ledgerlake.streaming import layer_streams as ls


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _land_in_order(raw, landing, pieces):
    """Yield after landing each slice of rows, in received_at order."""
    ranked = raw.withColumn("__slice", F.ntile(pieces).over(Window.orderBy("received_at")))
    for i in range(1, pieces + 1):
        ranked.where(F.col("__slice") == i).drop("__slice").repartition(2).write.parquet(
            os.path.join(landing, f"part-{i:03d}"))
        yield i


def test_clickstream_stream_survives_restarts(spark, sf001):
    raw = read_raw(spark, sf001, "feature_clickstream", parallel=False)
    run = new_run_folder(spark, "stream-test")
    landing, out, cp = (os.path.join(run, x) for x in ("landing", "out", "_cp"))
    glob = os.path.join(landing, "*")
    for _ in _land_in_order(raw, landing, 3):
        ls.clickstream_silver_stream(spark, glob, raw.schema, out, cp, files_per_batch=1).awaitTermination()
    # A restart with nothing new changes nothing.
    ls.clickstream_silver_stream(spark, glob, raw.schema, out, cp).awaitTermination()
    got = ls.read_stream_table(spark, out, sv.CLICKSTREAM_SCHEMA)
    assert got.columns == [f.name for f in sv.CLICKSTREAM_SCHEMA.fields]
    assert _rows(got) == _rows(sv.silver_clickstream(select_snapshots(raw, DEFAULT_WINDOW)))


def test_micro_batches_are_kept_in_the_order_of_their_months(spark, monkeypatch):
    run = new_run_folder(spark, "stream-test")
    landing = os.path.join(run, "landing")
    rows = [(*map(str, range(20)), f"{i}", f"2024-{i * 5 % 12 + 1:02d}-01") for i in range(200)]
    raw = spark.createDataFrame(rows, [*FEATURE_COLUMNS, "Customer_ID", "snapshot_date"])
    raw.coalesce(1).write.parquet(landing)
    found = []
    monkeypatch.setattr(ls, "_add_rows", lambda rows, table, part: found.extend(
        rows.select(F.spark_partition_id(), "snapshot_date").collect()))
    ls.clickstream_silver_stream(spark, landing, raw.schema, os.path.join(run, "out"), os.path.join(run, "_cp")).awaitTermination()
    assert len(found) == 200 and found == sorted(found)


def test_label_and_quarantine_streams_equal_batch(spark, sf001):
    loans = read_raw(spark, sf001, "lms_loan_daily", parallel=False)
    fin = read_raw(spark, sf001, "features_financials", parallel=False)
    run = new_run_folder(spark, "stream-test")
    lp, fp = os.path.join(run, "loans"), os.path.join(run, "fin")
    for _ in _land_in_order(loans, lp, 2):
        ls.loan_label_stream(spark, os.path.join(lp, "*"), loans.schema, os.path.join(run, "labels"),
                             os.path.join(run, "_cp_labels")).awaitTermination()
    for _ in _land_in_order(fin, fp, 2):
        ls.financials_silver_stream(spark, os.path.join(fp, "*"), fin.schema, os.path.join(run, "fin_silver"),
                                    os.path.join(run, "_cp_q"), quarantine=os.path.join(run, "q")).awaitTermination()
    labels = ls.read_stream_table(spark, os.path.join(run, "labels"), LABEL_SCHEMA)
    assert _rows(labels) == _rows(label_store(sv.silver_loan_daily(select_snapshots(loans, DEFAULT_WINDOW))))
    silver = ls.read_stream_table(spark, os.path.join(run, "fin_silver"), sv.FINANCIALS_SCHEMA)
    assert _rows(silver) == _rows(sv.silver_financials(select_snapshots(fin, DEFAULT_WINDOW)))
    expected_q = q.financials_quarantine(select_snapshots(fin, DEFAULT_WINDOW))
    got_q = spark.read.parquet(os.path.join(run, "q")).select(*expected_q.columns)
    assert _rows(got_q) == _rows(expected_q)


def test_bronze_audit_stream_counts_every_row_once(spark, sf001):
    raw = read_raw(spark, sf001, "features_attributes", parallel=False)
    run = new_run_folder(spark, "stream-test")
    landing = os.path.join(run, "landing")
    out, cp = os.path.join(run, "audit"), os.path.join(run, "_cp")
    for _ in _land_in_order(raw, landing, 3):
        ls.bronze_audit_stream(spark, {"features_attributes": (os.path.join(landing, "*"), raw.schema)}, out,
                               cp).awaitTermination()
    got = spark.read.parquet(out)
    b = select_snapshots(raw, DEFAULT_WINDOW)
    expected = b.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"),
                                              F.max("received_at").alias("last_received_at"))
    assert _rows(got.select("snapshot_date", "rows", "last_received_at")) == _rows(expected)


def test_attributes_stream_keeps_personal_data_out_of_output_and_checkpoint(spark, sf001):
    import re

    raw = read_raw(spark, sf001, "features_attributes", parallel=False)
    run = new_run_folder(spark, "stream-test")
    landing, out, cp = (os.path.join(run, x) for x in ("landing", "out", "_cp"))
    for _ in _land_in_order(raw, landing, 2):
        ls.attributes_silver_stream(spark, os.path.join(landing, "*"), raw.schema, out, cp).awaitTermination()
    got = ls.read_stream_table(spark, out, sv.ATTRIBUTES_SCHEMA)
    assert _rows(got) == _rows(sv.silver_attributes(select_snapshots(raw, DEFAULT_WINDOW)))
    names = {r["Name"] for r in raw.select("Name").where("Name is not null").limit(50).collect()}
    ssn = re.compile(rb"[0-9]{3}-[0-9]{2}-[0-9]{4}")
    for folder in (out, cp):
        for root, _, files in os.walk(folder):
            for f in files:
                with open(os.path.join(root, f), "rb") as fh:
                    blob = fh.read()
                assert not ssn.search(blob), os.path.join(root, f)
                assert not any(n.encode() in blob for n in names if len(n) > 6), os.path.join(root, f)


def test_batch_job_replaces_a_month_of_streamed_labels(spark, sf001):
    loans = read_raw(spark, sf001, "lms_loan_daily", parallel=False)
    run = new_run_folder(spark, "stream-test")
    landing, store = os.path.join(run, "landing"), Store(os.path.join(run, "store"))
    out, cp = store.path("gold", "label_store"), os.path.join(run, "_cp")
    expected = _rows(label_store(sv.silver_loan_daily(select_snapshots(loans, DEFAULT_WINDOW))))
    month = max((r[-1] for r in expected), key=[r[-1] for r in expected].count)
    for i in _land_in_order(loans, landing, 2):
        ls.loan_label_stream(spark, os.path.join(landing, "*"), loans.schema, out, cp).awaitTermination()
    rerun_month(spark, {"lms_loan_daily": loans}, store, month, gold="label_store")
    assert _rows(read_gold(spark, store, "label_store")) == expected


def test_repeated_batch_replaces_what_it_wrote(spark, tmp_path):
    rows = spark.sql("select 1 as a, date'2024-01-01' as snapshot_date union all select 2, date'2024-02-01'")
    for part in ("stream-x-0", "stream-x-0", "stream-x-1"):
        ls._add_rows(rows, str(tmp_path / "table"), part)
    assert sorted(r["a"] for r in ls.read_stream_table(spark, str(tmp_path / "table"), rows.schema).collect()) == [1, 1, 2, 2]


def test_late_rows_reach_gold_rows_already_written(spark, sf001):
    raws = {t: read_raw(spark, sf001, RAW_OF[t], parallel=False) for t in FEATURE_TABLES}
    run = new_run_folder(spark, "stream-test")
    store = Store(os.path.join(run, "store"))
    landings = {t: (os.path.join(run, t, "*"), raws[t].schema) for t in FEATURE_TABLES}
    for late in (False, True):
        for t in FEATURE_TABLES:  # every clickstream row lands first, half of the others late
            half = F.pmod(F.xxhash64("Customer_ID"), F.lit(2)) == 0
            part = raws[t].where(F.lit(not late) if t == "clickstream" else half if late else ~half)
            part.write.parquet(os.path.join(run, t, f"late-{late}"))
        ls.update_feature_store(spark, landings, store, os.path.join(run, "_cp"))
    silver = {t: SILVER[t][0](select_snapshots(raws[t], DEFAULT_WINDOW)) for t in FEATURE_TABLES}
    expected = gold_feature_store(silver["clickstream"], silver["financials"], silver["attributes"])
    assert _rows(read_gold(spark, store)) == _rows(expected)
