"""Digests that tell whether a month's raw rows changed, whatever their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ROWS = "0"


def row_hash(columns: list[str], seed: int) -> Column:
    """A 64-bit hash of a row's values; a column that is null has no part in it, so a new, empty one changes nothing."""
    # Spark's hash passes over nulls, so each value goes with its column's name.
    parts = [F.when(F.col(c).isNotNull(), F.lit(c)) for c in columns]
    return F.xxhash64(F.lit(seed), *[x for part, c in zip(parts, columns) for x in (part, F.col(c))])


def digests(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` (their number) and ``digest`` per key: equal digests mean equal rows, each as often.

    Two independent 64-bit hashes of each row are summed up exactly, so the digest does
    not depend on the order of rows, and only one small row per key and task is shuffled.
    """
    columns = sorted(c for c in rows.columns if c not in keys)
    sums = [F.sum(row_hash(columns, seed).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    number = F.count(F.lit(1))
    return rows.groupBy(*keys).agg(number.alias("rows"), F.concat_ws("/", number, *sums).alias("digest"))


def month_digests(bronze: DataFrame) -> DataFrame:
    """Digest and number of rows of each month that has any."""
    return digests(bronze, ["snapshot_date"])


def changed_keys(before: DataFrame, now: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose rows differ between two versions of a table, with both numbers of rows.

    ``change`` is ``new`` for a key without rows before, ``gone`` for one without rows
    now, and else ``changed``.
    """
    old, new = (digests(df, keys).withColumnsRenamed({"rows": f"rows_{name}", "digest": f"digest_{name}"})
                for df, name in ((before, "before"), (now, "now")))
    both = old.join(new, keys, "full").where(~F.col("digest_before").eqNullSafe(F.col("digest_now")))
    change = F.when(F.col("rows_before").isNull(), "new").when(F.col("rows_now").isNull(), "gone").otherwise("changed")
    return both.select(*keys, change.alias("change"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rows_before", "rows_now")))
