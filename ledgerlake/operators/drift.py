"""Drift of feature distributions against a baseline period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.stats import exact_quantiles, unpivot_values

LEAST_SHARE = 0.0001  #: shares below this count as this, so that empty bins have a logarithm
DECILES = [k / 10 for k in range(1, 10)]


def stability_index(tables: dict[str, tuple[DataFrame, list[str]]], since: dt.date) -> DataFrame:
    """Population stability index per table, feature and month from ``since`` on.

    All earlier months form the baseline. Its deciles cut the values into bins,
    and nulls have a bin of their own. A table without baseline rows gives null.
    Values are reduced to counts per month first; everything after that works on
    these counts.
    """
    long = None
    for name, (df, columns) in tables.items():
        part = unpivot_values(df, columns, value=lambda c: F.col(c).cast("double"), name="feature",
                              keep=["snapshot_date"])
        part = part.select(F.lit(name).alias("table"), "feature", "value",
                           F.when(F.col("snapshot_date") >= F.lit(since), F.col("snapshot_date")).alias("month"))
        long = part if long is None else long.unionAll(part)
    keys = ["table", "feature"]
    deciles = exact_quantiles(long.where("month is null"), keys, "value", DECILES, discrete=True)
    cuts = deciles.select(*keys, F.array_distinct(F.array(*[f"q{i}" for i in range(len(DECILES))])).alias("cuts"))

    counts = long.groupBy(*keys, "month", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row of cut points per feature, so the list is small enough to broadcast.
    at = F.when(F.col("value").isNull(), -1).otherwise(
        F.coalesce(F.size(F.filter("cuts", lambda cut: cut < F.col("value"))), F.lit(0)))
    bins = counts.join(F.broadcast(cuts), keys, "left").groupBy(*keys, "month", at.alias("bin")).agg(
        F.sum("n").alias("n"))
    per_month = bins.groupBy(*keys, "month").agg(
        F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("bins"))
    baseline = per_month.where("month is null").select(
        *keys, F.col("rows").alias("base_rows"), F.col("bins").alias("base_bins"))

    def share(found: str, total: str, which) -> F.Column:
        return F.greatest(F.coalesce(F.try_element_at(found, which), F.lit(0)) / F.col(total), F.lit(LEAST_SHARE))

    def term(total, which):
        p, q = share("bins", "rows", which), share("base_bins", "base_rows", which)
        return total + (p - q) * F.log(p / q)

    index = F.aggregate(F.sequence(F.lit(-1), F.lit(len(DECILES))), F.lit(0.0), term)
    return per_month.where("month is not null").join(F.broadcast(baseline), keys, "left").select(
        *keys, F.col("month").alias("snapshot_date"), "rows",
        F.when(F.col("base_rows").isNotNull(), index).alias("psi"))
