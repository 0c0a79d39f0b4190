"""Distributed statistics: long-format unpivots and exact quantiles.

Exact quantiles come from narrowing. One pass counts values per range of a fixed
scale, about one percent wide, so it moves a few thousand counts per group whatever
the number of rows. The counts tell which ranges hold the wanted ranks. A second pass
keeps the values of these ranges alone; they are range-partitioned and ranked there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ledgerlake.sources.store import shared_root


def unpivot_values(df: DataFrame, columns: list[str], value: Column | None = None,
                   name: str = "column", value_name: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Long format: one row per input row and listed column.

    ``value`` maps a column name to the expression to emit (default: the column
    itself). Extra ``keep`` columns are carried along.
    """
    keep = keep or []
    pairs = [F.struct(F.lit(c).alias(name), (value(c) if callable(value) else F.col(c)).alias(value_name))
             for c in columns]
    return df.select(*keep, F.explode(F.array(*pairs)).alias("__kv")).select(
        *keep, F.col(f"__kv.{name}").alias(name), F.col(f"__kv.{value_name}").alias(value_name))


def counted_ranges(df: DataFrame, groups: list[str], value: str, rows: str | None = None) -> DataFrame:
    """Rows per group and ``__range`` of values, with the moments and extremes of each range.

    ``rows`` names a column with the number of rows that each row stands for, if values
    were counted before; moments are left out then. The result is checkpointed, so
    that ``df`` is read once. It has at most some 140,000 ranges per group.
    """
    v = F.col(value).cast("double")
    count = F.sum(rows) if rows else F.count(F.lit(1))
    moments = [] if rows else [F.avg(v).alias("mean"), (F.var_pop(v) * count).alias("squares"),
                               F.min(v).alias("min"), F.max(v).alias("max")]
    shared_root(df.sparkSession)
    return (df.where(F.col(value).isNotNull()).groupBy(*groups, _range_of(v).alias("__range"))
            .agg(count.alias("__n"), *moments).checkpoint())


def _range_of(v: Column) -> Column:
    """A whole number that never falls as ``v`` rises: steps of one percent, finer than 0.001 around 0."""
    step = F.signum(v) * F.floor(F.log1p(F.abs(v) * 1_000) * 100)
    return F.when(F.isnan(v), F.lit(float("inf"))).otherwise(step)


def moments(ranges: DataFrame, groups: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max per group from :func:`counted_ranges`.

    Deviations within ranges and between their means are added up, which stays accurate
    when values are large and their spread small. NULL deviation below two values.
    """
    whole = W.partitionBy(*groups)
    n = F.sum("__n").over(whole)
    apart = F.col("mean") - F.sum(F.col("mean") * F.col("__n") / n).over(whole)
    out = ranges.withColumns({"__ss": F.col("squares") + F.col("__n") * apart**2}).groupBy(*groups).agg(
        F.sum("__n").alias("count"), F.sum(F.col("mean") * F.col("__n")).alias("__sum"), F.sum("__ss").alias("__ss"),
        F.min("min").alias("min"), F.max("max").alias("max"))
    return out.select(*groups, "count", (F.col("__sum") / F.col("count")).alias("mean"),
                      F.when(F.col("count") > 1, F.sqrt(F.col("__ss") / (F.col("count") - 1))).alias("std"), "min", "max")


def exact_quantiles(df: DataFrame, groups: list[str], value: str, quantiles: list[float],
                    partitions: int | None = None, ranges: DataFrame | None = None,
                    discrete: bool = False, rows: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly.

    For ``n`` non-null values the ``q`` quantile sits at 0-based position
    ``h = (n - 1) * q``; it is ``x[floor(h)] + (h - floor(h)) * (x[ceil(h)] -
    x[floor(h)])`` over the sorted values (1, 2, 3, 10 give 1.75, 2.5, 4.75).
    With ``discrete`` it is the smallest value with at least a share of ``q`` at or below it.
    Returns one row per group with columns ``q0``, ``q1``, ... in the order of
    ``quantiles``; groups without values are absent. ``ranges`` reuses the output of
    :func:`counted_ranges` for the same groups and value, and ``rows`` is as there.
    """
    if ranges is None:
        ranges = counted_ranges(df, groups, value, rows)
    # Positions each quantile needs (0-based): floor(h) and ceil(h).
    targets = []
    for i, q in enumerate(quantiles):
        # Rounded, since a product such as 100 * 0.07 may end just above a whole number.
        h = (F.ceil(F.round(F.col("__count") * F.lit(float(q)), 6)) - 1 if discrete
             else (F.col("__count") - 1) * F.lit(float(q))).cast("double")
        targets += [F.struct(F.lit(i).alias("qi"), h.alias("h"), at(h).cast("long").alias("pos")) for at in (F.floor, F.ceil)]
    below = F.sum("__n").over(W.partitionBy(*groups).orderBy("__range")) - F.col("__n")
    placed = ranges.select(*groups, "__range", "__n", below.alias("__below"),
                           F.sum("__n").over(W.partitionBy(*groups)).alias("__count"))
    # At most two ranges per quantile and group, so the list is small enough to broadcast.
    wanted = placed.select("*", F.explode(F.array_distinct(F.array(*targets))).alias("t")).where(
        (F.col("t.pos") >= F.col("__below")) & (F.col("t.pos") < F.col("__below") + F.col("__n"))
    ).select(*groups, "__range", "t.qi", "t.h", (F.col("t.pos") - F.col("__below")).alias("pos"))
    kept = df.where(F.col(value).isNotNull()).withColumn("__range", _range_of(F.col(value).cast("double"))).join(
        F.broadcast(wanted.select(*groups, "__range").distinct()), [*groups, "__range"], "left_semi")
    picked = _at_positions(kept, [*groups, "__range"], value, wanted, partitions, rows)
    per_q = picked.groupBy(*groups, "qi", "h").agg(F.min(value).alias("__a"), F.max(value).alias("__b"))
    interp = F.col("__a") + (F.col("h") - F.floor("h")) * (F.col("__b") - F.col("__a"))
    out = per_q.select(*groups, "qi", interp.alias("__q")).groupBy(*groups).pivot(
        "qi", list(range(len(quantiles)))).agg(F.first("__q"))
    return out.select(*groups, *[F.col(str(i)).alias(f"q{i}") for i in range(len(quantiles))])


def _at_positions(df: DataFrame, keys: list[str], value: str, wanted: DataFrame, partitions: int | None,
                  rows: str | None) -> DataFrame:
    """The values at the positions ``pos`` (0-based, per key) that ``wanted`` lists.

    Values are counted and range-partitioned, so that a key with very many of them is
    ranked by several tasks. Totals per partition say where each of them starts.
    """
    counts = df.groupBy(*keys, value).agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("__n"))
    # Adaptive execution may merge neighbouring partitions; a merged one still holds one stretch of values.
    ranged = (counts.repartitionByRange(partitions, *keys, value) if partitions else counts.repartitionByRange(*keys, value))
    # Written out, so that every reader sees the same partition numbers.
    ranged = ranged.withColumn("__pid", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(*keys, "__pid").agg(F.sum("__n").alias("__part"))  # bounded by partitions and keys
    start = F.sum("__part").over(W.partitionBy(*keys).orderBy("__pid")) - F.col("__part")
    within = W.partitionBy("__pid", *keys).orderBy(value)
    ends = F.sum("__n").over(within) + F.col("__start")
    ranked = ranged.join(F.broadcast(totals.select(*keys, "__pid", start.alias("__start"))), [*keys, "__pid"]).select(
        *keys, value, ends.alias("__end"), "__n")
    return ranked.join(F.broadcast(wanted), keys).where(
        (F.col("pos") < F.col("__end")) & (F.col("pos") >= F.col("__end") - F.col("__n")))


def weighted_moments(counted: DataFrame, groups: list[str], value: str, rows: str) -> DataFrame:
    """Count, mean, sample deviation, min and max from values that were counted before.

    The deviation takes a second pass over the distinct values around the
    group means (broadcast, one row per group), which stays accurate when
    values are large and their spread small. NULL deviation below two values.
    """
    first = counted.groupBy(*groups).agg(
        F.sum(rows).alias("count"), (F.sum(F.col(value) * F.col(rows)) / F.sum(rows)).alias("mean"),
        F.min(value).alias("min"), F.max(value).alias("max"))
    dev = counted.join(F.broadcast(first.select(*groups, "mean", "count")), groups).groupBy(*groups).agg(
        F.sum(F.col(rows) * (F.col(value) - F.col("mean")) ** 2).alias("__ss"), F.first("count").alias("__c"))
    std = F.when(F.col("__c") > 1, F.sqrt(F.col("__ss") / (F.col("__c") - 1)))
    return first.join(dev.select(*groups, std.alias("std")), groups).select(
        *groups, F.col("count").cast("long").alias("count"), "mean", "std", "min", "max")
