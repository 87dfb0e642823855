"""Run outputs: status upsert, archive merge, replacement and resumable backfill."""

from __future__ import annotations

import datetime as dt
import os

from feedstatus.plans import runs
from feedstatus.plans.runs import backfill_runs, merge_run, upsert_item_status
from tests.compare import spark_rows
from tests.conftest import data

D = dt.date


def reports(spark, rows):
    return spark.createDataFrame(rows, "run_date date, item_number string, status string")


def test_upsert_latest_run_wins_and_replay_changes_nothing(spark, scratch_dir):
    runs_ = [
        (D(2024, 1, 2), "A", "Add"), (D(2024, 1, 2), "A", "Change"), (D(2024, 1, 2), "B", "Add"),
        (D(2024, 1, 3), "A", "Delete"), (D(2024, 1, 3), "C", None), (D(2024, 1, 4), "B", "Change"),
        (D(2024, 1, 4), "B", "Change"), (D(2024, 1, 4), None, "Add"),
    ]
    one_by_one = os.path.join(scratch_dir, "seq")
    for day in sorted({r[0] for r in runs_}):
        upsert_item_status(spark, one_by_one, reports(spark, [r for r in runs_ if r[0] == day]))
    at_once = upsert_item_status(spark, os.path.join(scratch_dir, "batch"), reports(spark, runs_))
    sequential = spark.read.parquet(one_by_one)
    assert spark_rows(sequential.select(*at_once.columns)) == spark_rows(at_once)
    got = {r["item_number"]: r for r in at_once.collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"]["last_run_date"], got["A"]["statuses"], got["A"]["first_run_date"]) == (
        D(2024, 1, 3), ["Delete"], D(2024, 1, 2))
    assert got["B"]["statuses"] == ["Change"]
    replayed = upsert_item_status(spark, one_by_one, reports(spark, [r for r in runs_ if r[0] == D(2024, 1, 2)]))
    assert spark_rows(replayed.select(*at_once.columns)) == spark_rows(at_once)


def test_archive_merge_replaces_its_run_only(spark, scratch_dir):
    archive = os.path.join(scratch_dir, "archive")
    first = spark.createDataFrame([("s", 1), ("s", 2)], "store_name string, row_pos int")
    second = spark.createDataFrame([("t", 9)], "store_name string, row_pos int")
    merge_run(archive, D(2024, 6, 17), first)
    merge_run(archive, D(2024, 6, 18), second)
    merge_run(archive, D(2024, 6, 17), first.limit(1))
    rows = sorted((str(r["run_date"]), r["store_name"], r["row_pos"]) for r in spark.read.parquet(archive).collect())
    assert rows == [("2024-06-17", "s", 1), ("2024-06-18", "t", 9)]
    merge_run(archive, D(2024, 6, 17), first.limit(0))
    assert [(r["store_name"], r["row_pos"]) for r in spark.read.parquet(archive).collect()] == [("t", 9)]
    merge_run(archive, D(2024, 6, 18), second.limit(0))
    merge_run(archive, D(2024, 6, 18), second)
    assert [(r["store_name"], r["row_pos"]) for r in spark.read.parquet(archive).collect()] == [("t", 9)]


def test_replace_leaves_no_stale_store(spark, scratch_dir):
    from feedstatus.sinks.tables import replace_table

    path = os.path.join(scratch_dir, "routed")
    replace_table(spark.createDataFrame([("a", 1), ("b", 2)], "store_name string, n int"), path, ["store_name"])
    out = replace_table(spark.createDataFrame([("b", 3)], "store_name string, n int"), path, ["store_name"])
    assert [(r["store_name"], r["n"]) for r in out.collect()] == [("b", 3)]


def test_backfill_resumes_to_the_same_result(spark, scratch_dir):
    root = data("odd")
    resumed = os.path.join(scratch_dir, "resumed")
    part = backfill_runs(spark, root, resumed, D(2024, 1, 1), D(2024, 3, 31))
    assert {r["run_date"].month for r in part.select("run_date").distinct().collect()} <= {1, 2, 3}
    full_after_stop = backfill_runs(spark, root, resumed)
    fresh = backfill_runs(spark, root, os.path.join(scratch_dir, "fresh"))
    assert spark_rows(full_after_stop) == spark_rows(fresh)
    again = backfill_runs(spark, root, resumed)
    assert spark_rows(again) == spark_rows(fresh)


def test_run_windows_tile_the_calendar(spark):
    feed = runs.with_run_date(spark.read.parquet(os.path.join(data("odd"), "vendor_lines.parquet")),
                              D(2024, 1, 1), D(2024, 12, 31))
    for run_date in (D(2024, 6, 17), D(2024, 6, 18), D(2024, 12, 2)):
        by_tag = feed.where(feed.run_date == run_date).count()
        by_window = runs.window_rows(spark.read.parquet(os.path.join(data("odd"), "vendor_lines.parquet")), run_date).count()
        assert by_tag == by_window
