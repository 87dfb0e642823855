"""Table-fed classification and report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstatus.functions.keys import is_allowed, prefix_of
from feedstatus.operators import classify as C
from feedstatus.operators.repair import misspelled_items
from feedstatus.operators.report import build_report, unclassified_rows
from feedstatus.plans.settings import PREFIXES, TABLE_STATUS_DATE
from feedstatus.sources.tables import catalog_table, feed_table, history_table

FEED_CARRY = ("file_name", "row_pos", "loaded_at")


def _inputs(spark: SparkSession, root: str):
    return feed_table(spark, root), history_table(spark, root), catalog_table(spark, root)


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    """Add, Change or Delete for each distinct allowed feed item number."""
    feed, history, catalog = _inputs(spark, root)
    return C.classify_changes(feed, history, catalog, PREFIXES)


def change_report(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with the statuses of its exact item number, stamped with the status date."""
    feed, history, catalog = _inputs(spark, root)
    return build_report(feed, history, catalog, TABLE_STATUS_DATE, FEED_CARRY, PREFIXES)


def distinct_feed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct allowed item-number spellings with match key and feed row count."""
    items = C.allowed_items(feed_table(spark, root), PREFIXES)
    return items.select("item_number", "match_key", F.col("feed_rows").cast("long").alias("feed_rows"))


def allowed_feed_items(spark: SparkSession, root: str) -> DataFrame:
    """Each feed row's prefix and whether it is on the allow-list."""
    feed = feed_table(spark, root)
    return feed.select(
        "file_name", "row_pos", "loaded_at", "item_number",
        prefix_of("item_number").alias("prefix"),
        is_allowed("item_number", PREFIXES).alias("allowed"),
    )


def history_match_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every history row with its comparable key and delete test."""
    return C.keyed_history(history_table(spark, root)).select("match_key", "process_date", "action", "is_delete")


def max_process_date(spark: SparkSession, root: str) -> DataFrame:
    """Latest dated action per allowed feed item, items without history kept."""
    feed, history, _ = _inputs(spark, root)
    return C.max_process_dates(feed, history, PREFIXES)


def latest_actions(spark: SparkSession, root: str) -> DataFrame:
    """Every action on each allowed item's latest date, ties kept, with the delete flag."""
    feed, history, _ = _inputs(spark, root)
    return C.latest_actions(feed, history, PREFIXES)


def catalog_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog listing of each allowed item, with whether its date is set."""
    feed, _, catalog = _inputs(spark, root)
    return C.catalog_lookup(feed, catalog, PREFIXES)


def report_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each allowed item's report row count explained by feed rows, ties and listings."""
    feed, history, catalog = _inputs(spark, root)
    return C.fanout_audit(feed, history, catalog, PREFIXES)


def unclassified_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Report rows left without a status, with the reason.

    Allowed items always have a status, so neither history nor catalog is read.
    """
    feed = feed_table(spark, root).withColumn("prefix", prefix_of("item_number"))
    left = feed.where(~F.coalesce(is_allowed("item_number", PREFIXES), F.lit(False)))
    return unclassified_rows(left.withColumn("status", F.lit(None).cast("string")), FEED_CARRY)


def status_counts_by_prefix_day(spark: SparkSession, root: str) -> DataFrame:
    """Report rows per delivery day, prefix and status."""
    feed, history, catalog = _inputs(spark, root)
    report = build_report(feed, history, catalog, TABLE_STATUS_DATE, (*FEED_CARRY, "received_at"), PREFIXES)
    return (
        report.groupBy(F.to_date("received_at").alias("received_date"), "prefix", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def vendor_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Report rows and distinct items per vendor name (as written) and status."""
    report = change_report(spark, root)
    return report.groupBy("vendor_name", "status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("item_number").alias("distinct_items"),
    )


def misspelled_item_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows left unclassified only because of how their item number is written, with the statuses they miss."""
    return misspelled_items(*_inputs(spark, root), PREFIXES).select(
        "file_name", "row_pos", "loaded_at", "item_number", "repaired_item_number", "statuses"
    )
