"""Data-quality reports on the layers: rejections, quarantines, keys, coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.config import CUSTOMER_PREFIX, FEATURE_COLUMNS, KEYS, PERSONAL_COLUMNS, Window
from ledgerlake.functions.cleaning import SSN_ANYWHERE, clean_int, ensure_prefix
from ledgerlake.functions.dates import month_spine, utc_midnight_micros
from ledgerlake.operators.bronze import select_snapshots
from ledgerlake.operators.silver import AGE_MAX, AGE_MIN, RULE_NAMES, breaks_rule
from ledgerlake.operators.stats import unpivot_values

# Rank accuracy of approximate quantiles (relative rank error 1 / accuracy).
LAG_ACCURACY = 1_000
# Relative standard deviation allowed to the distinct-customer sketches.
DISTINCT_RSD = 0.01


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rule_rejections(bronze_financials: DataFrame) -> DataFrame:
    """Per month with bronze rows and per rule: rows the rule rejects (zeros kept)."""
    agg = bronze_financials.groupBy("snapshot_date").agg(
        *[F.count_if(breaks_rule(n)).alias(f"r{i}") for i, n in enumerate(RULE_NAMES)])
    per = [F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("rejected")) for i, n in enumerate(RULE_NAMES)]
    return agg.select("snapshot_date", F.explode(F.array(*per)).alias("kv")).select(
        "snapshot_date", "kv.rule", F.col("kv.rejected").cast("long").alias("rejected"))


def financials_quarantine(bronze_financials: DataFrame) -> DataFrame:
    """Bronze financial rows that break a rule, as delivered, with the rules broken."""
    failed = F.filter(F.array(*[F.when(breaks_rule(n), F.lit(n)) for n in RULE_NAMES]), lambda x: x.isNotNull())
    return bronze_financials.withColumn("failed_rules", failed).where(F.size("failed_rules") > 0)


def attributes_quarantine(bronze_attributes: DataFrame) -> DataFrame:
    """Bronze attribute rows that silver drops for age; no personal data kept."""
    age = clean_int("Age")
    reason = (F.when(age.isNull(), F.lit("age_unparseable"))
              .when(~age.between(AGE_MIN, AGE_MAX), F.lit("age_out_of_range")))
    return bronze_attributes.select(
        "Customer_ID", "Age", "Occupation", "snapshot_date", "received_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def category_counts(silver: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows per (column, month, value) of categorical silver columns; NULL is a value."""
    long = _union([
        unpivot_values(df, cols, keep=["snapshot_date"]).select("column", "snapshot_date", "value")
        for df, cols in silver.values()
    ])
    return long.groupBy("column", "snapshot_date", "value").agg(F.count(F.lit(1)).alias("rows"))


def prefix_repairs(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per source and month: bronze rows, and rows whose key lacks the prefix."""
    return _union([
        df.groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.col("Customer_ID").startswith(CUSTOMER_PREFIX)).alias("repaired"))
        .select(F.lit(name).alias("source"), "snapshot_date", "rows", F.col("repaired").cast("long"))
        for name, df in bronze.items()
    ])


def duplicate_keys(silver: dict[str, DataFrame], keys: list[str] = KEYS) -> DataFrame:
    """Keys held by two or more rows of a table, with how many distinct rows they hold."""
    frames = []
    for name, df in silver.items():
        cols = df.columns
        not_null = F.col(keys[0]).isNotNull()
        for k in keys[1:]:
            not_null = not_null & F.col(k).isNotNull()
        # Repeats of a whole row are combined first, so a key whose rows are
        # mostly exact copies shrinks before it is grouped.
        per_row = df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        per_key = per_row.groupBy(*keys).agg(
            F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(per_key.where(F.col("copies") >= 2).select(
            F.lit(name).alias("table"), *keys, F.col("copies").cast("long"),
            F.col("distinct_rows").cast("long")))
    return _union(frames)


def personal_data_hits(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns that are personal data, or text holding an SSN-shaped value."""
    frames = []
    for name, df in tables.items():
        checks = []
        for f in df.schema.fields:
            if f.name in PERSONAL_COLUMNS:
                checks.append((f.name, F.count(F.col(f.name))))
            elif isinstance(f.dataType, T.StringType):
                checks.append((f.name, F.count_if(F.col(f.name).rlike(SSN_ANYWHERE))))
        if not checks:
            continue
        agg = df.agg(*[e.alias(f"h{i}") for i, (_, e) in enumerate(checks)])
        per = [F.struct(F.lit(c).alias("column"), F.col(f"h{i}").alias("hits")) for i, (c, _) in enumerate(checks)]
        frames.append(agg.select(F.explode(F.array(*per)).alias("kv")).select(
            F.lit(name).alias("table"), "kv.column", F.col("kv.hits").cast("long").alias("hits")))
    return _union(frames).where(F.col("hits") > 0)


def coverage_by_month(gold: DataFrame, window: Window) -> DataFrame:
    """Per window month: gold rows, rows matched to financials and to attributes."""
    spark = gold.sparkSession
    agg = gold.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.count("Is_Min_Payment_Only").alias("with_financials"),
        F.count("Age").alias("with_attributes"))
    return month_spine(spark, window).join(agg, "snapshot_date", "left").select(
        "snapshot_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                           for c in ("gold_rows", "with_financials", "with_attributes")])


def coverage_from_keys(clickstream: DataFrame, financials: DataFrame, attributes: DataFrame,
                       window: Window, keys: list[str] = KEYS) -> DataFrame:
    """The gold coverage report computed from per-key row counts, without the wide join.

    For a customer-month key with ``c`` clickstream, ``f`` financial and ``a``
    attribute rows, the gold store holds ``c * max(1, f) * max(1, a)`` rows,
    ``c * f * max(1, a)`` of them with financials and ``c * max(1, f) * a``
    with attributes. Each table is first reduced to one count per key
    (combined map-side), so only keys are shuffled and joined.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    c = counted(clickstream, "__c")
    f = counted(financials.where(F.col(keys[0]).isNotNull()), "__f")
    a = counted(attributes.where(F.col(keys[0]).isNotNull()), "__a")
    joined = c.join(f, keys, "left").join(a, keys, "left").select(
        "snapshot_date", "__c", F.coalesce("__f", F.lit(0)).alias("__f"), F.coalesce("__a", F.lit(0)).alias("__a"))
    one_f = F.greatest(F.col("__f"), F.lit(1))
    one_a = F.greatest(F.col("__a"), F.lit(1))
    agg = joined.groupBy("snapshot_date").agg(
        F.sum(F.col("__c") * one_f * one_a).alias("gold_rows"),
        F.sum(F.col("__c") * F.col("__f") * one_a).alias("with_financials"),
        F.sum(F.col("__c") * one_f * F.col("__a")).alias("with_attributes"))
    return month_spine(clickstream.sparkSession, window).join(agg, "snapshot_date", "left").select(
        "snapshot_date", *[F.coalesce(x, F.lit(0)).cast("long").alias(x)
                           for x in ("gold_rows", "with_financials", "with_attributes")])


def feature_profile_by_month(clickstream: DataFrame) -> DataFrame:
    """Per month and feature: count, mean, sample deviation, minimum and maximum.

    Features are unpivoted to (month, feature, value) and aggregated with
    five statistics per group; partial aggregation combines them map-side.
    (A single wide aggregation of all features measured slower: its 160
    buffer fields do not get generated code.)
    """
    feats = [c for c in FEATURE_COLUMNS if c in clickstream.columns]
    long = unpivot_values(clickstream, feats, name="feature", keep=["snapshot_date"])
    return long.groupBy("snapshot_date", "feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def late_months(raw: dict[str, DataFrame], window: Window, received_after: dt.datetime) -> DataFrame:
    """Per source and window month: bronze-kept rows received after the cutoff.

    Months without such rows are absent. The result has at most one row per
    source and window month.
    """
    cutoff = F.lit(received_after).cast("timestamp")
    return _union([
        select_snapshots(df.where(F.col("received_at") > cutoff), window)
        .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("late_rows"))
        .select(F.lit(name).alias("source"), "snapshot_date", "late_rows")
        for name, df in raw.items()
    ])


def arrival_lags(bronze: dict[str, DataFrame], accuracy: int = LAG_ACCURACY) -> DataFrame:
    """Days from month start (midnight UTC) to arrival: count, p50, p95, p99, max."""
    day_us = 86_400_000_000.0
    long = _union([
        df.select(F.lit(name).alias("source"),
                  ((F.unix_micros("received_at") - utc_midnight_micros("snapshot_date")) / F.lit(day_us))
                  .alias("lag_days"))
        for name, df in bronze.items()
    ])
    qs = F.percentile_approx("lag_days", [0.5, 0.95, 0.99], accuracy)
    return long.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), qs.alias("qs"), F.max("lag_days").alias("max_lag_days")
    ).select("source", "rows", F.col("qs")[0].alias("p50"), F.col("qs")[1].alias("p95"),
             F.col("qs")[2].alias("p99"), "max_lag_days")


def distinct_customers(bronze: dict[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct normalised customers per source and month (HyperLogLog++)."""
    return _union([
        df.groupBy("snapshot_date").agg(
            F.approx_count_distinct(ensure_prefix("Customer_ID"), rsd).alias("customers"))
        .select(F.lit(name).alias("source"), "snapshot_date", F.col("customers").cast("long"))
        for name, df in bronze.items()
    ])


def label_coverage(labels: DataFrame, gold: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per label month: labels, and labels whose customer has a gold feature row that month.

    Gold keys are reduced to distinct pairs first (combined map-side), so a
    customer with very many feature rows weighs one row in the semi join.
    """
    have = gold.select(*keys).where(F.col(keys[0]).isNotNull()).distinct()
    matched = labels.join(have, keys, "left_semi").groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("with_features"))
    total = labels.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("labels"))
    return total.join(matched, "snapshot_date", "left").select(
        "snapshot_date", "labels", F.coalesce("with_features", F.lit(0)).cast("long").alias("with_features"),
        (F.coalesce("with_features", F.lit(0)) / F.col("labels")).alias("coverage"))


def quarantine_summary(financials: DataFrame, attributes: DataFrame) -> DataFrame:
    """Quarantined rows per table, month and reason (a broken rule or an age reason).

    A financial row breaking several rules counts under each of them.
    """
    fin = financials.select("snapshot_date", F.explode("failed_rules").alias("reason")).select(
        F.lit("features_financials").alias("table"), "snapshot_date", "reason")
    attr = attributes.select(F.lit("features_attributes").alias("table"), "snapshot_date", "reason")
    return fin.unionByName(attr).groupBy("table", "snapshot_date", "reason").agg(
        F.count(F.lit(1)).alias("rows"))
