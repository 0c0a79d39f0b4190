"""The salted feature join equals the plain chain of left joins."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.operators.gold import hot_keys, join_features


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_salted_join_matches_plain_join(spark):
    # Made-up rows: one hot customer holding most base rows, exact repeats,
    # a NULL key, repeated side keys and an unmatched side row.
    base_rows = [("hot", 1, i % 3) for i in range(60)] + [("a", 1, 7), ("a", 1, 7), ("b", 2, 8), (None, 1, 9)]
    base = spark.createDataFrame(base_rows, "k string, m int, x int")
    fin = spark.createDataFrame([("hot", 1, 10.0), ("hot", 1, 11.0), ("a", 1, 12.0), ("z", 1, 0.0)],
                                "k string, m int, f double")
    attr = spark.createDataFrame([("hot", 1, "u"), ("b", 2, "v"), (None, 1, "w")], "k string, m int, a string")
    plain = base.join(fin, ["k", "m"], "left").join(attr, ["k", "m"], "left")
    salted = join_features(base, [fin, attr], ["k", "m"], hot_rows=10, rows_per_bucket=7)
    assert salted.columns == plain.columns
    assert _rows(salted) == _rows(plain)
    assert salted.count() == 60 * 2 + 2 + 1 + 1


def test_keys_that_are_hot_in_any_table_match_plain_join(spark):
    # Made-up rows: keys with very many rows in one table, in two or in all three.
    counts = {"one": (1, 50, 0), "both": (20, 30, 2), "all": (12, 15, 11), "none": (2, 1, 3), "bare": (40, 0, 30),
              "alone": (3, 0, 0), "unmatched": (0, 40, 40)}
    tables = [spark.createDataFrame([(k, 1, i) for k, n in counts.items() for i in range(n[t])], f"k string, m int, {c} int")
              for t, c in enumerate("xyz")]
    plain = tables[0].join(tables[1], ["k", "m"], "left").join(tables[2], ["k", "m"], "left")
    for per_bucket in (1, 3, 7):
        salted = join_features(tables[0], tables[1:], ["k", "m"], hot_rows=10, rows_per_bucket=per_bucket)
        assert _rows(salted) == _rows(plain)


def test_rows_of_a_key_that_is_hot_in_a_side_go_to_several_tasks(spark):
    base = spark.createDataFrame([("a", 1, 0)], "k string, m int, x int")
    side = spark.range(4_000).select(F.lit("a").alias("k"), F.lit(1).alias("m"), F.col("id").alias("y"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_features(base, [side], ["k", "m"], hot_rows=1_000, rows_per_bucket=200)
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(r["count"] for r in tasks) == 4_000 and max(r["count"] for r in tasks) < 2_000


def test_every_hot_key_is_split(spark):
    base = spark.range(12_000).select((F.col("id") % 1_200).cast("string").alias("k"), F.lit(1).alias("m"))
    rows = hot_keys(base, ["k", "m"], hot_rows=10, rows_per_bucket=4).collect()
    assert len(rows) == 1_200
    assert all(r["__buckets"] == 3 for r in rows)


def test_spread_keeps_every_row(spark):
    from ledgerlake.sources.raw import spread

    # Made-up rows: one partition holding many exact repeats.
    df = spark.createDataFrame([("a", 1)] * 50 + [("b", 2)] * 3, "k string, v int").coalesce(1)
    out = spread(df, 4)
    assert out.rdd.getNumPartitions() == 4
    assert _rows(out) == _rows(df)
    assert spread(out, 4) is out


def test_months_dealt_into_parts_are_joined_where_they_are_written(spark):
    # Made-up rows: two months, repeated and null keys, and keys without a match.
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    clicks = spark.createDataFrame([(f"c{i % 40}" if i % 50 else None, months[i % 2], i) for i in range(400)],
                                   "Customer_ID string, snapshot_date date, x int")
    money = spark.createDataFrame([(f"c{i % 30}", months[i % 2], i) for i in range(90)],
                                  "Customer_ID string, snapshot_date date, y int")
    keys = ["Customer_ID", "snapshot_date"]
    plain = clicks.join(money, keys, "left")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_features(clicks, [money], keys, month_parts={months[0]: 1, months[1]: 3})
        assert joined.columns == plain.columns
        assert _rows(joined) == _rows(plain)
        placed = joined.withColumn("task", F.spark_partition_id())
        tasks = placed.groupBy("snapshot_date").agg(F.countDistinct("task").alias("n")).collect()
        shuffles = joined._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(Customer_ID")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    found = {r["snapshot_date"]: r["n"] for r in tasks}
    assert found[months[0]] == 1 and found[months[1]] <= 3
    assert shuffles <= 2  # those that count the keys' rows


def test_rows_are_not_dealt_into_cells_without_a_hot_key(spark):
    base = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, x int")
    side = spark.createDataFrame([("a", 10), ("a", 11)], "k string, y int")
    for hot_rows, cells in ((1_000, False), (2, True)):
        joined = join_features(base, [side], ["k"], hot_rows=hot_rows)
        assert ("Generate" in joined._jdf.queryExecution().executedPlan().toString()) == cells
        assert sorted(map(str, map(tuple, joined.collect()))) == [
            "('a', 1, 10)", "('a', 1, 11)", "('b', 2, None)", "(None, 3, None)"]
