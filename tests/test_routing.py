"""Routing configuration, per-store routing, coverage, outbox and report numbering."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedstatus.operators.ordering import number_within
from feedstatus.operators.routing import compose_outbox, prefix_coverage, route_report, unrouted_rows
from feedstatus.schemas import ROUTE_CONFIGS
from feedstatus.sources.routes import enabled_routes, enabled_stores, parse_routes, parse_stores

# Store names, labels and addresses are made up for the test.
CONFIG = {"stores": [
    {"name": "North", "process": True, "vendorname4plprefix": [{"Vendor B": "AA02", "Vendor A": "AA01"}],
     "distributionList": {"to": "a@example.com, b@example.com,b@example.com", "cc": "c@example.com",
                          "from_replyTo": "r@example.com", "emailbody": "<p>x</p>"}},
    {"name": "Off", "process": False, "vendorname4plprefix": [{"V": "BB01"}],
     "distributionList": {"to": "o@example.com", "from_replyTo": "r@example.com", "emailbody": ""}},
    {"name": "Twice/Ä", "process": True, "vendorname4plprefix": [{"V": "AA01"}, {"W": "AA01"}],
     "distributionList": {"to": "t@example.com", "cc": "", "from_replyTo": "r@example.com", "emailbody": "b"}},
    {"name": "Quiet", "process": True, "vendorname4plprefix": [{"V": "ZZ01"}],
     "distributionList": {"to": "q@example.com", "from_replyTo": "r@example.com", "emailbody": "b"}},
    {"name": "Empty", "process": True, "vendorname4plprefix": [],
     "distributionList": {"to": "e@example.com", "from_replyTo": "r@example.com", "emailbody": "b"}},
], "version": 1}


def configs(spark):
    return spark.createDataFrame([(7, "stores", dt.datetime(2024, 1, 1), json.dumps(CONFIG))], ROUTE_CONFIGS)


def report(spark):
    rows = [("f", 1, dt.datetime(2024, 1, 1), "AA01", "Add"), ("f", 2, dt.datetime(2024, 1, 1), "AA02", None),
            ("f", 3, dt.datetime(2024, 1, 1), "BB01", "Add"), ("f", 4, dt.datetime(2024, 1, 1), None, None),
            ("g", 1, dt.datetime(2024, 1, 2), "aa01", "Add")]
    return spark.createDataFrame(rows, "file_name string, row_pos long, loaded_at timestamp_ntz, prefix string, status string")


def test_parse_keeps_written_order(spark):
    routes = parse_routes(configs(spark)).orderBy("store_pos", "prefix_pos").collect()
    assert [(r["store_name"], r["prefix_pos"], r["vendor_label"], r["prefix"]) for r in routes] == [
        ("North", 0, "Vendor B", "AA02"), ("North", 1, "Vendor A", "AA01"), ("Off", 0, "V", "BB01"),
        ("Twice/Ä", 0, "V", "AA01"), ("Twice/Ä", 1, "W", "AA01"), ("Quiet", 0, "V", "ZZ01")]
    stores = {r["store_name"]: r for r in parse_stores(configs(spark)).collect()}
    assert stores["Off"]["cc"] is None and stores["Twice/Ä"]["cc"] == ""
    assert stores["North"]["to"] == "a@example.com, b@example.com,b@example.com"


def test_route_many_to_many(spark):
    routed = route_report(report(spark), enabled_routes(configs(spark), 7)).collect()
    got = sorted((r["store_name"], r["prefix"], r["row_pos"]) for r in routed)
    assert got == [("North", "AA01", 1), ("North", "AA02", 2), ("Twice/Ä", "AA01", 1), ("Twice/Ä", "AA01", 1)]
    unrouted = sorted((r["file_name"], r["row_pos"]) for r in unrouted_rows(report(spark), enabled_routes(configs(spark), 7)).collect())
    assert unrouted == [("f", 3), ("f", 4), ("g", 1)]
    cover = sorted((r["store_name"], r["prefix_pos"], r["found"]) for r in
                   prefix_coverage(enabled_routes(configs(spark), 7), report(spark)).collect())
    assert cover == [("North", 0, True), ("North", 1, True), ("Quiet", 0, False), ("Twice/Ä", 0, True), ("Twice/Ä", 1, True)]


def test_outbox(spark):
    routes = enabled_routes(configs(spark), 7)
    routed = route_report(report(spark), routes)
    out = {r["store_name"]: r for r in
           compose_outbox(enabled_stores(configs(spark), 7), routed, dt.date(2024, 1, 5), report(spark)).collect()}
    assert set(out) == {"North", "Twice/Ä", "Quiet", "Empty"}
    assert (out["North"]["row_count"], out["North"]["has_attachment"]) == (2, True)
    assert (out["Quiet"]["row_count"], out["Quiet"]["has_attachment"]) == (0, False)
    assert out["Twice/Ä"]["attachment_name"] == "Twice/Ä_2024-01-05.xlsx"
    assert out["North"]["subject"] == "North Item Add/Change/Delete Report 2024-01-05 "
    assert (out["North"]["sender"], out["North"]["reply_to"], out["North"]["bcc"]) == ("r@example.com", "r@example.com", "")
    empty_feed = report(spark).limit(0)
    assert compose_outbox(enabled_stores(configs(spark), 7), routed.limit(0), dt.date(2024, 1, 5), empty_feed).count() == 0


def test_number_within_matches_row_number(spark):
    from pyspark.sql import Window

    # One group holds most rows, so it spans several range partitions.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, "big").otherwise(F.concat(F.lit("s"), (F.col("id") % 3).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 1000).alias("a"), (F.col("id") % 5).alias("b"),
    )
    order = [F.col("a").asc(), F.col("b").asc()]
    got = number_within(df, "g", order, partitions=7)
    want = df.withColumn("row_num", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    key = ["g", "a", "b", "row_num"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))
