"""Command line for the store jobs, for ``spark-submit`` or ``python -m ledgerlake``.

Examples::

    spark-submit --py-files ledgerlake.zip ledgerlake/__main__.py backfill \
        --raw /landing --store /lake/mart --start 2023-01-01 --end 2024-12-01
    python -m ledgerlake rerun --raw /landing --store /lake/mart --month 2024-06-01
    python -m ledgerlake refresh --raw /landing --store /lake/mart --after 2024-06-30T23:59:59+00:00
    python -m ledgerlake resume --raw /landing --store /lake/mart --run-id 3f2a9c1d7b4e
    python -m ledgerlake audit --store /lake/mart

Each command prints one line per (table, layer) it wrote, with its rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from ledgerlake.config import DEFAULT_WINDOW, LABEL_DPD, LABEL_MOB, Window
from ledgerlake.plans import store_jobs as sj
from ledgerlake.sources.raw import read_raw_tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def common(cmd: argparse.ArgumentParser, raw: bool = True) -> None:
        if raw:
            cmd.add_argument("--raw", required=True, help="folder holding <table>.parquet or <table>.csv")
            cmd.add_argument("--raw-format", default="parquet", choices=["parquet", "csv"])
        cmd.add_argument("--store", required=True, help="store folder")
        cmd.add_argument("--bronze-format", default="parquet", choices=["parquet", "csv"])
        cmd.add_argument("--quarantine", action="store_true", help="keep the rows silver drops")
        cmd.add_argument("--labels", action="store_true", help="work on the label store instead of features")
        cmd.add_argument("--mob", type=int, default=LABEL_MOB)
        cmd.add_argument("--dpd", type=int, default=LABEL_DPD)

    b = sub.add_parser("backfill", help="build every layer for a month range")
    common(b)
    b.add_argument("--start", default=DEFAULT_WINDOW.start.isoformat())
    b.add_argument("--end", default=DEFAULT_WINDOW.end.isoformat())
    b.add_argument("--run-id")
    r = sub.add_parser("rerun", help="replace one month in every layer")
    common(r)
    r.add_argument("--month", required=True)
    f = sub.add_parser("refresh", help="re-run the months that received rows after a time")
    common(f)
    f.add_argument("--after", required=True, help="ISO time, e.g. 2024-06-30T23:59:59+00:00")
    f.add_argument("--start", default=DEFAULT_WINDOW.start.isoformat())
    f.add_argument("--end", default=DEFAULT_WINDOW.end.isoformat())
    s = sub.add_parser("resume", help="finish a stopped backfill")
    common(s)
    s.add_argument("--run-id", required=True)
    s.add_argument("--start", default=DEFAULT_WINDOW.start.isoformat())
    s.add_argument("--end", default=DEFAULT_WINDOW.end.isoformat())
    a = sub.add_parser("audit", help="print rows per table, layer and month")
    common(a, raw=False)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> sj.RunReport | None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ledgerlake-{args.command}").getOrCreate()
    store = sj.Store(args.store, args.bronze_format, args.quarantine)
    if args.command == "audit":
        for r in sj.store_audit(spark, store).orderBy("table", "layer", "snapshot_date").collect():
            print(r["table"], r["layer"], r["snapshot_date"], r["rows"])
        return None
    # The bronze write regroups rows by month, so scans are not spread first.
    raw = read_raw_tables(spark, args.raw, fmt=args.raw_format, parallel=False)
    gold = "label_store" if args.labels else "feature_store"
    kw = {"mob": args.mob, "dpd": args.dpd} if args.labels else {}
    if args.command == "backfill":
        window = Window(args.start, args.end)
        report = (sj.backfill_labels(spark, raw, store, window, args.mob, args.dpd, args.run_id) if args.labels
                  else sj.backfill_features(spark, raw, store, window, args.run_id))
    elif args.command == "rerun":
        report = sj.rerun_month(spark, raw, store, args.month, gold, **kw)
    elif args.command == "refresh":
        after = dt.datetime.fromisoformat(args.after)
        report = sj.refresh_late(spark, raw, store, Window(args.start, args.end), after, gold, **kw)
    else:
        report = sj.resume(spark, raw, store, Window(args.start, args.end), args.run_id, gold, **kw)
    print("run", report.run_id)
    for (table, layer), counts in sorted(report.counts.items()):
        print(table, layer, sum(counts.values()))
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
