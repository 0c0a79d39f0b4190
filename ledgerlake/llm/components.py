"""Connected components of a large graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every id in ``links`` (long columns ``a``, ``b``).

    A component is named by its smallest id. Each round gives every node the
    smallest name among its neighbours and then the name that this name has
    itself, so chains shorten by half or more. Rounds end when no name changes.
    Links with a null end are ignored.
    """
    both = links.where("a is not null and b is not null").select("a", "b")
    both = saved(both.unionAll(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    names = saved(both.groupBy(F.col("a").alias("node"))
                  .agg(F.least(F.min("b"), F.col("node")).alias("component")), "components")
    while True:
        heard = (both.join(names.withColumnRenamed("node", "b"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard")))
        lower = names.join(heard, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "heard").alias("near"))
        onward = names.select(F.col("node").alias("near"), F.col("component").alias("far"))
        step = saved(lower.join(onward, "near").select(
            "node", "old", F.least("near", "far").alias("component")), "components")
        names = step.select("node", "component")
        if step.where("component < old").isEmpty():
            return names
