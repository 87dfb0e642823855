"""Every size-checked broadcast has a shuffle-join path beyond the bound; both give the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from feedstatus.operators import classify as C
from feedstatus.operators.report import build_report
from feedstatus.operators.routing import route_report
from feedstatus.sources.mail import extract_attachments
from feedstatus.sources.routes import enabled_routes
from feedstatus.sources.tables import catalog_table, feed_table, history_table, read_table
from tests import frames
from tests.compare import spark_rows
from tests.conftest import data


def test_classification_paths_agree(spark):
    root = data("odd")
    feed, history, catalog = feed_table(spark, root), history_table(spark, root), catalog_table(spark, root)
    for job in (
        lambda limit: C.classify_changes(feed, history, catalog, broadcast_limit=limit),
        lambda limit: C.latest_actions(feed, history, broadcast_limit=limit),
        lambda limit: C.max_process_dates(feed, history, broadcast_limit=limit),
        lambda limit: C.catalog_lookup(feed, catalog, broadcast_limit=limit),
        lambda limit: build_report(feed, history, catalog, "2024-06-14", broadcast_limit=limit),
    ):
        assert spark_rows(job(0)) == spark_rows(job(1_000_000))


def test_rows_off_the_allow_list_spread_over_tasks(spark):
    rows = spark.createDataFrame([(f"ZZ99{i % 5}", i) for i in range(400)] + [(None, i) for i in range(400)], "item_number string, n int")
    basis = C.status_basis(frames.history(spark, [("AA01", "1", 3, "D")]), frames.catalog(spark, [("AA01 ", None)]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = C.with_basis(rows, basis).select("item_number", "statuses", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(found) == 800 and all(r.statuses is None for r in found)
    assert max(Counter(r.task for r in found).values()) < 200


def test_routing_and_extraction_paths_agree(spark):
    root = data("odd")
    report = build_report(feed_table(spark, root), history_table(spark, root), catalog_table(spark, root), "2024-06-14")
    routes = enabled_routes(read_table(spark, root, "route_configs"), 102)
    assert spark_rows(route_report(report, routes, False)) == spark_rows(route_report(report, routes, True))
    msgs, atts = read_table(spark, root, "mail_messages"), read_table(spark, root, "mail_attachments")
    args = (msgs, atts, dt.date(2024, 1, 1), "Item Feed Adds/Updates")
    assert spark_rows(extract_attachments(*args, broadcast_limit=0)) == spark_rows(extract_attachments(*args))
