"""The command line runs the store jobs."""

from collections import Counter

from ledgerlake.__main__ import main
from ledgerlake.plans import store_jobs as sj
from ledgerlake.sources.store import new_run_folder


def test_backfill_rerun_and_audit_from_the_command_line(spark, sf001, capsys):
    store = new_run_folder(spark, "cli")
    report = main(["backfill", "--raw", sf001, "--store", store, "--start", "2023-11-01", "--end", "2023-12-01",
                   "--run-id", "cli-run"], spark)
    assert report.run_id == "cli-run" and ("feature_store", "gold") in report.counts
    before = Counter(tuple(r) for r in sj.read_gold(spark, sj.Store(store)).collect())
    main(["rerun", "--raw", sf001, "--store", store, "--month", "2023-12-01"], spark)
    after = Counter(tuple(r) for r in sj.read_gold(spark, sj.Store(store)).collect())
    assert before == after and before
    main(["backfill", "--labels", "--raw", sf001, "--store", store, "--start", "2023-11-01", "--end", "2023-12-01"],
         spark)
    main(["audit", "--store", store], spark)
    out = capsys.readouterr().out
    assert "label_store gold 2023-11-01" in out and "feature_store gold 2023-12-01" in out


def test_refresh_and_label_rerun_from_the_command_line(spark, sf001, capsys):
    store = new_run_folder(spark, "cli")
    main(["backfill", "--labels", "--raw", sf001, "--store", store], spark)
    before = Counter(tuple(r) for r in sj.read_gold(spark, sj.Store(store), "label_store").collect())
    main(["rerun", "--labels", "--raw", sf001, "--store", store, "--month", "2024-06-01"], spark)
    report = main(["refresh", "--labels", "--raw", sf001, "--store", store, "--after", "2024-06-30T23:59:59+00:00"],
                  spark)
    after = Counter(tuple(r) for r in sj.read_gold(spark, sj.Store(store), "label_store").collect())
    assert before == after and before
    assert ("label_store", "gold") in report.counts
    assert "run " in capsys.readouterr().out
