"""Jobs about single items: their time line, catalog conflicts and briefings on new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstatus.functions.keys import history_match_key, match_key
from feedstatus.operators import items as I
from feedstatus.session import source_key, work_dir
from feedstatus.sources.tables import catalog_table, feed_table, history_table


def item_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, actions and catalog updates of each item in one order, to explain what stores were told."""
    return I.item_timeline(feed_table(spark, root), history_table(spark, root), catalog_table(spark, root))


def catalog_action_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Items whose listing contradicts their latest action, so that the catalog can be corrected."""
    return I.catalog_conflicts(history_table(spark, root), catalog_table(spark, root), feed_table(spark, root))


def new_delivery_briefing(spark: SparkSession, root: str) -> DataFrame:
    """What is known about each item of the deliveries that landed on the latest day.

    History, catalog and feed are stored by item first; every further delivery can be looked up in the same store.
    """
    store = I.ItemStore(work_dir(spark, "items", source_key(root)))
    keyed = match_key("item_number").alias("match_key")
    history = store.put("history", history_table(spark, root).select(
        F.coalesce(history_match_key(), F.lit("")).alias("match_key"), "process_date", "action"))
    catalog = store.put("catalog", catalog_table(spark, root).select(keyed, "catalog_date"))
    feed = feed_table(spark, root).select(keyed, "received_at", F.to_date("loaded_at").alias("landed"))
    latest = feed.agg(F.max("landed")).first()[0]
    new = feed.filter(F.col("landed") == F.lit(latest)).filter("match_key IS NOT NULL")
    deliveries = store.put("deliveries", feed)
    keys = new.select("match_key").distinct()
    earlier = store.find(deliveries, keys).filter(F.col("landed") < F.lit(latest))
    return I.delivery_briefing(new, earlier, store.find(history, keys), store.find(catalog, keys))
