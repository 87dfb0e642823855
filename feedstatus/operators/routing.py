"""Route the report to stores by prefix, and compose the outbox.

Routes are a configuration table: a handful of stores, each listing a few
prefixes.  The routing join is many-to-many: a store that lists a prefix twice
gets those rows twice, a prefix in two stores goes to both, and vendor labels
play no part.  The route table is broadcast only after its size is checked;
beyond the bound it is an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstatus.functions.dates import as_date
from feedstatus.functions.naming import attachment_name, report_subject
from feedstatus.operators.joins import BROADCAST_ROW_LIMIT, is_small

ROUTE_COLUMNS = ["store_name", "store_pos", "prefix_pos"]


def _sized(routes: DataFrame, small: bool | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    if small is None:
        small = is_small(routes, limit)
    return F.broadcast(routes) if small else routes


def route_report(report: DataFrame, routes: DataFrame, small_routes: bool | None = None) -> DataFrame:
    """One row per (route, report row) with equal prefixes (exact; a null prefix matches nothing).

    Output: ``store_name, store_pos, prefix_pos`` then all report columns unchanged.
    ``small_routes`` passes on a size check already made; by default the route
    table is counted here.
    """
    r = routes.select(*ROUTE_COLUMNS, F.col("prefix").alias("_route_prefix"))
    joined = report.join(_sized(r, small_routes), report["prefix"] == F.col("_route_prefix"), "inner")
    return joined.select(*ROUTE_COLUMNS, *report.columns)


def unrouted_rows(report: DataFrame, routes: DataFrame) -> DataFrame:
    """Report rows that no route takes: null prefixes and prefixes no enabled store lists."""
    r = routes.select(F.col("prefix").alias("_route_prefix")).distinct()
    return report.join(_sized(r), report["prefix"] == F.col("_route_prefix"), "left_anti")


def prefix_coverage(routes: DataFrame, report: DataFrame) -> DataFrame:
    """Each route with ``found``: does any report row carry exactly its prefix?"""
    wanted = routes.select(F.col("prefix").alias("_p")).distinct()
    small = is_small(wanted)
    present = report.select(F.col("prefix").alias("_p")).where(F.col("_p").isNotNull())
    present = present.join(F.broadcast(wanted) if small else wanted, "_p", "left_semi").distinct()
    present = present.withColumn("found", F.lit(True))
    # ``present`` holds at most the routes' distinct prefixes, so it is as small as the check found them.
    out = routes.join(F.broadcast(present) if small else present, routes["prefix"] == present["_p"], "left")
    return out.select("store_name", "prefix_pos", "prefix", F.coalesce("found", F.lit(False)).alias("found"))


def routed_counts(routed: DataFrame) -> DataFrame:
    """Routed rows per store."""
    return routed.groupBy("store_name").agg(F.count(F.lit(1)).alias("row_count"))


def compose_outbox(stores: DataFrame, routed: DataFrame, status_date, run_input: DataFrame) -> DataFrame:
    """One outgoing message row per enabled store, also for stores without rows.

    ``run_input`` is what the run read (feed rows, or the attachments that
    passed): when it is empty there is nothing to announce and the outbox is
    empty.  Only its existence is tested, with an ``EXISTS`` subquery.  Nothing
    is sent.
    """
    d = as_date(status_date)
    counts = routed_counts(routed)
    out = stores.join(counts, "store_name", "left").where(run_input.select(F.lit(1)).limit(1).exists())
    n = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    return out.select(
        "store_name",
        F.col("from_reply_to").alias("sender"),
        F.col("from_reply_to").alias("reply_to"),
        F.col("to"),
        F.col("cc"),
        F.lit("").alias("bcc"),
        report_subject(F.col("store_name"), d).alias("subject"),
        F.col("email_body").alias("body_html"),
        attachment_name(F.col("store_name"), d).alias("attachment_name"),
        n.alias("row_count"),
        (n > 0).alias("has_attachment"),
    )
