"""Customer histories: trailing averages, and the features known at a date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ledgerlake.config import KEYS


def trailing_means(monthly: DataFrame, columns: list[str], months: int = 3) -> DataFrame:
    """Mean of each column over a customer's last ``months`` calendar months, per customer and month.

    Every row in the window counts once; a skipped month adds nothing. Rows are
    summed per customer and month before the window, so a customer with very many
    rows costs no more there than any other.
    """
    per_month = monthly.groupBy(*KEYS).agg(
        *[F.sum(c).alias(f"{c}_sum") for c in columns], *[F.count(c).alias(f"{c}_n") for c in columns])
    number = F.year("snapshot_date") * 12 + F.month("snapshot_date")
    window = W.partitionBy("Customer_ID").orderBy(number).rangeBetween(1 - months, 0)
    return per_month.select(
        *KEYS, F.count(F.lit(1)).over(window).cast("int").alias("months_seen"),
        *[F.try_divide(F.sum(f"{c}_sum").over(window), F.sum(f"{c}_n").over(window)).alias(f"{c}_avg{months}")
          for c in columns])


def row_in_force(features: DataFrame) -> DataFrame:
    """One row per customer and month, with ``until``: the month of the customer's next row.

    Of several rows for a month, the one received last counts; ties go to the
    smallest values, column by column.
    """
    values = [c for c in features.columns if c not in (*KEYS, "received_at")]
    newest_first = (-F.unix_micros("received_at")).alias("__age")
    rows = features.groupBy(*KEYS).agg(F.min(F.struct(newest_first, *values)).alias("row"))
    following = F.lead("snapshot_date").over(W.partitionBy("Customer_ID").orderBy("snapshot_date"))
    return rows.select(*KEYS, following.alias("until"), *[F.col(f"row.{c}").alias(c) for c in values])


def profile_periods(tables: list[DataFrame]) -> DataFrame:
    """A customer's values from several tables as periods in which none of them changed.

    In a month, each table counts with the row in force there (see :func:`row_in_force`),
    or with nulls before its first. Returns ``Customer_ID, valid_from, valid_to`` and the
    values. Periods have no gaps and don't overlap, and the last one is open: its
    ``valid_to`` is null. Values that return after a change start a new period.
    """
    months, values = None, []
    for i, features in enumerate(tables):
        rows = row_in_force(features).drop("until")
        names = [c for c in rows.columns if c not in KEYS]
        values += [F.col(f"row{i}.{c}").alias(c) for c in names]
        rows = rows.select(*KEYS, F.struct(*names).alias(f"row{i}"))
        months = rows if months is None else months.join(rows, KEYS, "full")
    order = W.partitionBy("Customer_ID").orderBy("snapshot_date")
    months = months.select(*KEYS, *[F.last(f"row{i}", ignorenulls=True).over(order).alias(f"row{i}") for i in range(len(tables))])
    profile = F.col("profile")
    starts = months.select(*KEYS, F.struct(*values).alias("profile")).withColumn("before", F.lag(profile).over(order)).where(
        F.col("before").isNull() | ~profile.eqNullSafe(F.col("before")))
    until = F.add_months(F.lead("snapshot_date").over(order), -1)
    return starts.select("Customer_ID", F.col("snapshot_date").alias("valid_from"), until.alias("valid_to"), "profile.*")


def features_at(labels: DataFrame, tables: dict[str, DataFrame], date: str) -> DataFrame:
    """Add to each label the customer's row of every table that was in force on ``date``.

    ``<table>_date`` tells the month of the row. No label is dropped or multiplied:
    a customer's rows cover separate spans of time, so at most one matches. Without
    a match, or a date, the table's columns are null.
    """
    out = labels
    for name, features in tables.items():
        month = f"{name}_date"
        known = row_in_force(features).withColumnsRenamed({"Customer_ID": "__customer", "snapshot_date": month})
        in_force = (F.col(date) >= F.col(month)) & (F.col("until").isNull() | (F.col(date) < F.col("until")))
        out = out.join(known, (F.col("Customer_ID") == F.col("__customer")) & in_force, "left").drop(
            "__customer", "until")
    return out
