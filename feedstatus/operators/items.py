"""What is known of each item: its time line, contradictions with the catalog, and look-ups for new deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstatus.functions.keys import action_code, history_match_key, is_listed, match_key
from feedstatus.operators.carry import carry_forward
from feedstatus.operators.classify import latest_action_counts
from feedstatus.operators.joins import is_small
from feedstatus.sinks.tables import replace_table


def _history_key() -> Column:
    return F.coalesce(history_match_key(), F.lit(""))


def _is_delete() -> Column:
    return F.coalesce(action_code() == "D", F.lit(False))


def item_timeline(feed: DataFrame, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """``match_key, event_time, event_type, rows, deleted, last_delivery_at``: deliveries, dated actions and listing updates of each item.

    ``deleted`` tells whether a delete is among the actions on the item's latest process date by then, null before any.
    ``last_delivery_at`` is the delivery last before the event.  Rows of one item, moment and type are one event with their number.
    """
    def events(rows: DataFrame, key: Column, at: str, kind: str, delete: Column = F.lit(None).cast("boolean")) -> DataFrame:
        told = rows.select(key.alias("match_key"), F.col(at).alias("event_time"), delete.alias("delete"))
        return told.filter("match_key IS NOT NULL AND event_time IS NOT NULL").groupBy("match_key", "event_time").agg(
            F.count(F.lit(1)).alias("rows"), F.bool_or("delete").alias("delete")).withColumn("event_type", F.lit(kind))

    merged = events(feed, match_key("item_number"), "received_at", "delivery").unionByName(
        events(history, _history_key(), "process_date", "action", _is_delete())).unionByName(
        events(catalog, match_key("item_number"), "updated_at", "listing"))
    # One row per item and moment, so that its events agree; an array holds at most the three types.
    moments = merged.groupBy("match_key", "event_time").agg(
        F.collect_list(F.struct("event_type", "rows")).alias("events"), F.bool_or("delete").alias("delete"),
        F.max(F.when(F.col("event_type") == "delivery", F.col("event_time"))).alias("delivered"))
    known = carry_forward(
        moments, ["match_key"], "event_time", deleted=(F.col("delete"), True), last_delivery_at=(F.col("delivered"), False))
    return known.select("match_key", "event_time", F.explode("events").alias("event"), "deleted", "last_delivery_at").select(
        "match_key", "event_time", "event.event_type", "event.rows", "deleted", "last_delivery_at")


def catalog_conflicts(history: DataFrame, catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Items that are deleted yet listed, or active yet unlisted, with their dates and number of feed rows.

    Only items with dated actions count.  Each table is summed up per item before it is joined.
    """
    actions = history.select(_history_key().alias("match_key"), "process_date", _is_delete().alias("is_delete"))
    latest = latest_action_counts(actions)
    listings = catalog.groupBy(match_key("item_number").alias("match_key")).agg(
        F.bool_or(is_listed()).alias("listed"), F.max("updated_at").alias("catalog_updated_at"))
    rows = feed.groupBy(match_key("item_number").alias("match_key")).agg(F.count(F.lit(1)).alias("feed_rows"))
    deleted, listed = F.col("latest_deletes") > 0, F.coalesce("listed", F.lit(False))
    conflict = F.when(deleted & listed, "deleted_but_listed").when(~deleted & ~listed, "active_but_unlisted")
    found = latest.join(listings, "match_key", "left").withColumn("conflict", conflict).filter("conflict IS NOT NULL")
    return found.join(rows, "match_key", "left").select(
        "match_key", "conflict", "latest_date", "catalog_updated_at", F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"))


class ItemStore:
    """History, catalog and feed arranged by item under a folder, for look-ups that read little of them.

    Rows lie in folders by a hash of their match key and are sorted by it inside.  A look-up reads only the folders of its keys, and in them
    only the row groups that can hold one.
    """

    def __init__(self, path: str, buckets: int = 16):
        self.path, self.buckets = path, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("match_key"), F.lit(self.buckets)).cast("int")

    def put(self, name: str, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which have a ``match_key``, as table ``name``, replacing an earlier one."""
        arranged = rows.filter("match_key IS NOT NULL").withColumn("bucket", self._bucket())
        # A range of keys goes to one task; rows of a very frequent key are dealt over several by their content.
        spread = F.pmod(F.xxhash64(*arranged.columns), F.lit(8))
        sorted_rows = arranged.repartitionByRange("bucket", "match_key", spread).sortWithinPartitions("bucket", "match_key")
        return replace_table(sorted_rows, f"{self.path}/{name}", partitioned_as_dealt=["bucket"])

    def find(self, table: DataFrame, keys: DataFrame) -> DataFrame:
        """The rows of a stored table with one of the ``keys`` (distinct ``match_key``)."""
        wanted = keys.select("match_key").withColumn("bucket", self._bucket())
        # The folders are chosen by this filter alone, so the join needs only the key.
        touched = [r.bucket for r in wanted.select("bucket").distinct().collect()]  # at most the number of folders
        table = table.filter(F.col("bucket").isin(touched))
        wanted = wanted.select("match_key")
        return table.join(F.broadcast(wanted) if is_small(keys) else wanted, "match_key", "left_semi")


def delivery_briefing(new: DataFrame, earlier: DataFrame, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per match key of ``new``: its rows, the last earlier delivery, and what history and catalog hold; numbers are 0, never null.

    All tables have a ``match_key``; the last three need only hold the keys of ``new``.
    """
    delivered = earlier.groupBy("match_key").agg(F.max("received_at").alias("last_delivered_at"))
    acted = history.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("actions"), F.max("process_date").alias("last_action_at"), F.count_if(_is_delete()).alias("deletes"))
    listed = catalog.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("listings"), F.array_sort(F.collect_set(F.when(is_listed(), F.col("catalog_date")))).alias("catalog_dates"))
    out = new.groupBy("match_key").agg(F.count(F.lit(1)).alias("new_rows"))
    for known in (delivered, acted, listed):
        out = out.join(known, "match_key", "left")
    return out.fillna(0, ["actions", "deletes", "listings"]).select(
        "match_key", "new_rows", "last_delivered_at", "actions", "last_action_at", "deletes", "listings",
        F.coalesce("catalog_dates", F.array().cast("array<string>")).alias("catalog_dates"))
