"""Compare a Spark result with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW = ["features_attributes", "features_financials", "feature_clickstream", "lms_loan_daily"]


def duck(data_dir: str, sql: str, tables=RAW) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0 or math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, data_dir: str, sql: str, ordered: bool = False, digits: int = 9):
    cols, expected = duck(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(norm(v, digits) for v in r) for r in rows_of(spark_df)]
    exp = [tuple(norm(v, digits) for v in r) for r in expected]
    if ordered:
        assert got == exp
    else:
        cg, ce = Counter(got), Counter(exp)
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        assert cg == ce, f"rows {len(got)} vs {len(exp)}; missing {missing}; extra {extra}"
