"""Weight of evidence and information value of features, to choose those a scorecard uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from ledgerlake.operators.drift import DECILES, LEAST_SHARE
from ledgerlake.operators.stats import exact_quantiles, unpivot_values
from ledgerlake.sources.store import shared_root


def risk_bins(rows: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Goods (``label`` 0), bads (1) and weight of evidence per bin, and information value per feature.

    Numbers are cut at their deciles; a bin includes its ``upper`` end, and the last has
    none. Texts have one bin per ``value``. Bins count from 1 in ascending order, and nulls
    are bin 0. ``woe`` is the logarithm of a bin's share of all goods over its share of all
    bads, so it is positive where risk is low. Without goods or bads, it is null and so is ``iv``.

    Rows are reduced to counts per value first; everything after that works on these counts.
    """
    texts = [c for c in features if isinstance(rows.schema[c].dataType, T.StringType)]

    def typed(name):
        number, text = (F.lit(None), F.col(name)) if name in texts else (F.col(name), F.lit(None))
        return F.struct(number.cast("double").alias("number"), text.cast("string").alias("value"))

    long = unpivot_values(rows, features, value=typed, name="feature", value_name="cell", keep=[label])
    shared_root(rows.sparkSession)
    counts = long.groupBy("feature", "cell.number", "cell.value").agg(
        F.count_if(F.col(label) == 0).alias("goods"), F.count_if(F.col(label) == 1).alias("bads"),
        F.count(F.lit(1)).alias("rows")).checkpoint()

    bins = _number_bins(counts.where("value is null")).unionByName(_text_bins(counts.where("value is not null")))
    # One row per feature on the broadcast side of both joins.
    totals = counts.groupBy("feature").agg(F.sum("goods").alias("all_goods"), F.sum("bads").alias("all_bads"))
    g, b = [F.greatest(F.col(c) / F.nullif(F.col(f"all_{c}"), F.lit(0)), F.lit(LEAST_SHARE)) for c in ("goods", "bads")]
    woe = F.when((F.col("all_goods") > 0) & (F.col("all_bads") > 0), F.log(g / b))
    weighed = bins.join(F.broadcast(totals), "feature").select(
        "feature", "bin", "upper", "value", "goods", "bads", woe.alias("woe"), ((g - b) * woe).alias("part"))
    values = weighed.groupBy("feature").agg(F.sum("part").alias("iv"))
    return weighed.drop("part").join(F.broadcast(values), "feature")


def _number_bins(counts: DataFrame) -> DataFrame:
    """Counts per bin between deciles, and those of nulls of any type."""
    deciles = exact_quantiles(counts, ["feature"], "number", DECILES, discrete=True, rows="rows")
    cuts = deciles.select("feature", F.array_distinct(F.array(*[f"q{i}" for i in range(len(DECILES))])).alias("cuts"))
    below = F.size(F.filter("cuts", lambda cut: cut < F.col("number")))
    known = F.col("number").isNotNull()
    return counts.join(F.broadcast(cuts), "feature", "left").groupBy(
        "feature", F.when(known, below + 1).otherwise(0).alias("bin"), F.when(known, F.get("cuts", below)).alias("upper"),
    ).agg(F.sum("goods").alias("goods"), F.sum("bads").alias("bads")).withColumn("value", F.lit(None).cast("string"))


def _text_bins(counts: DataFrame) -> DataFrame:
    """One numbered bin per text. Sorted ranges are numbered side by side, however many texts a feature has."""
    # Written out, so that every reader sees the same partition numbers.
    ranged = counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("feature", "range").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(W.partitionBy("feature").orderBy("range")) - F.col("size")
    place = F.row_number().over(W.partitionBy("feature", "range").orderBy("value"))
    return ranged.withColumn("place", place).join(
        F.broadcast(sizes.select("feature", "range", before.alias("before"))), ["feature", "range"]).select(
        "feature", (F.col("before") + F.col("place")).cast("int").alias("bin"), F.lit(None).cast("double").alias("upper"),
        "goods", "bads", "value")
