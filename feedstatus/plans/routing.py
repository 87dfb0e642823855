"""Routing jobs: configuration parsing, per-store reports, coverage, outbox and names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstatus.functions.dates import lookback_date, weekday
from feedstatus.functions.keys import prefix_of
from feedstatus.functions.naming import attachment_name, report_subject, search_date, sheet_date
from feedstatus.operators import routing as RT
from feedstatus.operators.ordering import number_within
from feedstatus.plans.reports import change_report
from feedstatus.plans.settings import CURRENT_CONFIG_ID, PREVIOUS_CONFIG_ID, TABLE_STATUS_DATE, YEAR_END, YEAR_START
from feedstatus.session import source_key, work_dir
from feedstatus.sinks.tables import replace_table
from feedstatus.sources.routes import enabled_routes, enabled_stores, parse_routes, parse_stores
from feedstatus.sources.tables import feed_table, read_table


def report_order() -> list[Column]:
    """Order of a store's routed rows: configured prefix order, file order, sheet order, then status (nulls first)."""
    return [
        F.col("prefix_pos").asc(), F.col("loaded_at").asc(), F.col("file_name").asc(),
        F.col("row_pos").asc(), F.col("status").asc_nulls_first(),
    ]


def _configs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "route_configs")


def route_config_load(spark: SparkSession, root: str) -> DataFrame:
    """Every routing configuration as one row per store and prefix, in file order."""
    return parse_routes(_configs(spark, root))


def store_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Each configured store's distribution fields, exactly as written."""
    return parse_stores(_configs(spark, root))


def route_report(spark: SparkSession, root: str) -> DataFrame:
    """The report rows of each enabled store's prefixes, many-to-many."""
    routes = enabled_routes(_configs(spark, root), CURRENT_CONFIG_ID)
    return RT.route_report(change_report(spark, root), routes)


def prefix_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each enabled store's configured prefix, whether the report holds any row with it.

    Every feed row is in the report at least once, so the feed alone answers this.
    """
    routes = enabled_routes(_configs(spark, root), CURRENT_CONFIG_ID)
    return RT.prefix_coverage(routes, feed_table(spark, root).select(prefix_of("item_number").alias("prefix")))


def unrouted_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Report rows that no enabled store receives."""
    routes = enabled_routes(_configs(spark, root), CURRENT_CONFIG_ID)
    return RT.unrouted_rows(change_report(spark, root), routes)


def status_counts_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Routed rows per enabled store and status, with distinct item numbers."""
    routed = route_report(spark, root)
    return routed.groupBy("store_name", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("item_number").alias("distinct_items")
    )


def delete_notices_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Per enabled store, the routed items whose latest action is a delete."""
    routed = route_report(spark, root).where(F.col("status") == "Delete")
    return routed.groupBy("store_name", "item_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("vendor_name")).alias("vendor_names"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def routed_report_order(spark: SparkSession, root: str) -> DataFrame:
    """Routed rows numbered per store in report order."""
    routed = route_report(spark, root)
    numbered = number_within(routed, "store_name", report_order())
    return numbered.select("row_num", *routed.columns)


def store_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One outgoing message row per enabled store, written as the outbox table."""
    configs = _configs(spark, root)
    routed = route_report(spark, root)
    feed = feed_table(spark, root)
    outbox = RT.compose_outbox(enabled_stores(configs, CURRENT_CONFIG_ID), routed, TABLE_STATUS_DATE, feed)
    path = work_dir(spark, "store_outbox", source_key(root), "outbox")
    return replace_table(outbox, path)


def report_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Status date and rendered names for each enabled store and working-day run date of the year."""
    stores = enabled_stores(_configs(spark, root), CURRENT_CONFIG_ID).select("store_name")
    days = F.explode(F.sequence(F.lit(YEAR_START), F.lit(YEAR_END), F.expr("INTERVAL 1 DAY")))
    runs = stores.select("store_name", days.alias("run_date")).where(weekday("run_date") < 5)
    runs = runs.withColumn("status_date", lookback_date("run_date"))
    return runs.select(
        "store_name", "run_date", "status_date",
        search_date("status_date").alias("search_date"),
        report_subject(F.col("store_name"), F.col("status_date")).alias("subject"),
        attachment_name(F.col("store_name"), F.col("status_date")).alias("attachment_name"),
        sheet_date("status_date").alias("sheet_date"),
    )


def config_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Store and prefix routes whose counts differ between the previous and current configuration."""
    routes = parse_routes(_configs(spark, root)).where(F.col("enabled"))

    def counts(config_id: int, name: str) -> DataFrame:
        return (
            routes.where(F.col("config_id") == config_id)
            .groupBy("store_name", "prefix")
            .agg(F.count(F.lit(1)).alias(name))
        )

    both = counts(PREVIOUS_CONFIG_ID, "old_count").join(
        counts(CURRENT_CONFIG_ID, "new_count"), ["store_name", "prefix"], "full_outer"
    )
    both = both.select(
        "store_name", "prefix",
        F.coalesce("old_count", F.lit(0)).cast("long").alias("old_count"),
        F.coalesce("new_count", F.lit(0)).cast("long").alias("new_count"),
    )
    return both.where(F.col("old_count") != F.col("new_count"))


def lookback_dates(spark: SparkSession, root: str) -> DataFrame:
    """Status date of each calendar date on which feed rows were received."""
    runs = feed_table(spark, root).select(F.to_date("received_at").alias("run_date")).distinct()
    return runs.select(
        "run_date",
        weekday("run_date").cast("int").alias("weekday"),
        lookback_date("run_date").alias("status_date"),
    )

