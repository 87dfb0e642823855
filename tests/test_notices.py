"""The as-of join, notices worked out by hand, and workbook folders that are written again."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from feedstatus.operators.as_of import latest_before
from feedstatus.operators.notices import news, outdated_notices, store_notices
from feedstatus.schemas import REPORT_COLUMNS, ROUTE_CONFIGS
from feedstatus.sinks.workbooks import WorkbookFolder
from tests import frames


def test_latest_before(spark):
    events = spark.createDataFrame([("a", 1, (1,)), ("a", 3, (5,)), ("a", 3, (4,)), ("b", 2, (9,)), (None, 1, (7,))], "k string, at int, state struct<v: int>")
    asked = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 4), ("b", 1), ("c", 9)], "k string, at int")
    found = sorted((r.k, r.at, r.state and r.state.v) for r in latest_before(asked, events, ["k"], "at", "state").collect())
    assert found == [("a", 1, None), ("a", 2, 1), ("a", 3, 1), ("a", 4, 5), ("a", 4, 5), ("b", 1, None), ("c", 9, None)]


def test_notices_by_hand(spark):
    # Item 1 is deleted on 3 January and taken up again on 5 January; item 2 has no history.
    history = frames.history(spark, [("AA01", "1", 3, "D"), ("AA01", "1", 5, "C"), ("AA01", "1", 5, "C")])
    catalog = frames.catalog(spark, [("aa011 ", "2024-01-01")])
    days = [dt.date(2024, 1, d) for d in (3, 4, 5, 8)]
    feed = spark.createDataFrame([(d, k) for d in days for k in ("AA011", "AA012", "AA012", "ZZ991", None)], "run_date date, item_number string")

    def config(number, name, saved, stores):
        body = {"stores": [{"name": s, "process": on, "vendorname4plprefix": [{"V": p} for p in prefixes]} for s, on, prefixes in stores]}
        return number, name, saved, json.dumps(body)

    configs = spark.createDataFrame([
        config(1, "stores", dt.datetime(2024, 1, 3), [("North", True, ["AA01", "AA01"]), ("Off", False, ["AA01"])]),
        config(2, "stores", dt.datetime(2024, 1, 7), [("South", True, ["AA01"]), ("North", True, ["AA01"])]),
        config(3, "test", dt.datetime(2024, 1, 1), [("Trial", True, ["AA01"])])], ROUTE_CONFIGS)
    notices = store_notices(feed, history, catalog, configs, feed.select("run_date").distinct(), "stores").cache()
    # The first configuration was saved on 3 January at 00:00, so that day's run had none.
    assert {(r.run_date.day, r.store_name, r.item_number, *r.told_statuses) for r in notices.collect()} == {
        (4, "North", "AA011", "Delete"), (5, "North", "AA011", "Delete"), (8, "North", "AA011", "Change"), (8, "South", "AA011", "Change"),
        *[(d, "North", "AA012", "Add") for d in (4, 5, 8)], (8, "South", "AA012", "Add")}
    assert {(r.run_date.day, *r.told_statuses, *r.current_statuses) for r in outdated_notices(notices).collect()} == {
        (4, "Delete", "Change"), (5, "Delete", "Change")}
    told = {(r.run_date.day, r.store_name, r.item_number, r.previous_run_date and r.previous_run_date.day) for r in news(notices).collect()}
    assert told == {(4, "North", "AA011", None), (4, "North", "AA012", None), (8, "North", "AA011", 5), (8, "South", "AA011", None), (8, "South", "AA012", None)}


def test_folder_holds_exactly_what_was_written_last(spark, scratch_dir):
    def rows(**stores):
        counted = spark.createDataFrame(list(stores.items()), "store_name string, n int")
        numbered = counted.select("store_name", F.explode(F.sequence(F.lit(1), "n")).alias("row_num"))
        return numbered.select("*", *[F.lit("x").alias(c) for c in REPORT_COLUMNS])

    folder = WorkbookFolder(scratch_dir)
    for stores in ({"A": 3, "B/1": 2}, {"A": 1}, {"C": 1, "A": 2}):
        manifest = folder.write(rows(**stores), dt.date(2024, 1, 1)).collect()
        files = {os.path.join(d, f) for d, _, names in os.walk(scratch_dir) for f in names if f.endswith(".xlsx")}
        assert {m.path for m in manifest} == files
        assert {m.store_name: m.row_count for m in manifest} == stores
