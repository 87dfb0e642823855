"""What past runs told stores about items, compared with what is known now and with what they told before.

A notice is a run date, a store and an item number as written.  A run at midnight knew the actions of earlier days only, so the
history is first reduced to one state per item and day; that bounds what the as-of join sorts per item, however many
actions the item has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstatus.functions.keys import DEFAULT_ALLOWED_PREFIXES, is_allowed, match_key, prefix_of
from feedstatus.operators.as_of import latest_before
from feedstatus.operators.classify import keyed_catalog, keyed_history, listing_counts, status_counts_expr
from feedstatus.operators.joins import is_small, restrict_to_keys
from feedstatus.session import materialize
from feedstatus.sources.routes import parse_routes


def daily_states(history: DataFrame) -> DataFrame:
    """Per match key and day with dated actions: ``state``, the day's latest process date with its rows and deletes."""
    per_date = history.filter("process_date IS NOT NULL AND match_key IS NOT NULL").groupBy("match_key", "process_date").agg(
        F.count(F.lit(1)).alias("ties"), F.count_if("is_delete").alias("deletes"))
    return per_date.groupBy("match_key", F.to_date("process_date").alias("day")).agg(
        F.max(F.struct("process_date", "ties", "deletes")).alias("state"))


def routes_in_force(configs: DataFrame, run_dates: DataFrame, config_name: str) -> DataFrame:
    """``run_date, store_name, prefix``: enabled routes of the configuration version saved last before each run date."""
    saved = configs.select(
        "config_name", F.col("saved_at").alias("at"), F.struct(F.col("config_id").cast("long").alias("config_id")).alias("version"))
    asked = run_dates.select("run_date", F.lit(config_name).alias("config_name"), F.col("run_date").cast("timestamp_ntz").alias("at"))
    in_force = latest_before(asked, saved, ["config_name"], "at", "version").select("run_date", "version.config_id")
    return parse_routes(configs).filter("enabled").join(in_force, "config_id").select("run_date", "store_name", "prefix").distinct()


def _distinct_statuses(state: Column) -> Column:
    counts = status_counts_expr(state["ties"], state["deletes"], F.col("listings"), F.col("listed_rows"))
    return F.array_sort(F.transform(counts, lambda s: s["status"]))


def store_notices(
    feed: DataFrame, history: DataFrame, catalog: DataFrame, configs: DataFrame, run_dates: DataFrame, config_name: str,
    prefixes=DEFAULT_ALLOWED_PREFIXES,
) -> DataFrame:
    """Every notice of the runs: ``run_date, store_name, item_number, told_statuses, current_statuses``.

    ``feed`` holds feed rows with the ``run_date`` that reported them.  ``told_statuses`` are the item's distinct statuses by the
    actions dated before the run date, ``current_statuses`` those by all actions, both sorted.  The catalog keeps no past
    versions and serves both as it is.  Repeated feed rows and prefixes listed twice give one notice.
    """
    items = materialize(feed.filter(is_allowed("item_number", prefixes)).select(
        "run_date", "item_number", match_key("item_number").alias("match_key")).distinct(), "reported_items")
    keys = items.select("match_key").distinct()
    small = is_small(keys)
    days = materialize(daily_states(restrict_to_keys(keyed_history(history), keys, "match_key", small)), "daily_states")
    listed = listing_counts(restrict_to_keys(keyed_catalog(catalog), keys, "match_key", small))
    told = latest_before(items.withColumnRenamed("run_date", "day"), days, ["match_key"], "day", "state")
    latest = days.groupBy("match_key").agg(F.max("state").alias("latest"))
    known = told.join(latest, "match_key", "left").join(listed, "match_key", "left").select(
        F.col("day").alias("run_date"), "item_number", prefix_of("item_number").alias("prefix"),
        _distinct_statuses(F.col("state")).alias("told_statuses"), _distinct_statuses(F.col("latest")).alias("current_statuses"))
    routes = materialize(routes_in_force(configs, run_dates, config_name), "routes_in_force")
    return known.join(F.broadcast(routes) if is_small(routes) else routes, ["run_date", "prefix"]).select(
        "run_date", "store_name", "item_number", "told_statuses", "current_statuses")


def outdated_notices(notices: DataFrame) -> DataFrame:
    """Notices whose statuses later actions have changed."""
    return notices.filter("told_statuses <> current_statuses")


def news(notices: DataFrame) -> DataFrame:
    """Notices that tell a store something new: an item's first one, and those with other statuses than the one before."""
    earlier = Window.partitionBy("store_name", "item_number").orderBy("run_date")
    before = F.lag(F.struct("run_date", "told_statuses")).over(earlier)
    return notices.withColumn("before", before).filter("before IS NULL OR before.told_statuses <> told_statuses").select(
        "run_date", "store_name", "item_number", "told_statuses", F.col("before.run_date").alias("previous_run_date"),
        F.col("before.told_statuses").alias("previous_statuses"))
