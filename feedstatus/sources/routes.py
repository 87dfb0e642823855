"""Routing configuration: JSON documents parsed into route and store tables.

The document is parsed with a declared schema.  The vendor objects are read
into maps, which keep the entries in written order; letting Spark infer the
schema would turn each object into a struct sorted by label and lose the
configured prefix order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstatus.schemas import ROUTE_DOCUMENT


def _stores(configs: DataFrame) -> DataFrame:
    """One row per (config, store); a body that is no JSON document with a list of stores fails, naming its config."""
    parsed = F.from_json("body", ROUTE_DOCUMENT)
    malformed = F.raise_error(F.concat(F.lit("route configuration is malformed: "), F.col("config_id").cast("string")))
    doc = configs.select(
        "config_id", "config_name", F.when(parsed.getField("stores").isNotNull(), parsed).otherwise(malformed).alias("doc"))
    return doc.select("config_id", "config_name", F.posexplode("doc.stores").alias("store_pos", "store"))


def parse_routes(configs: DataFrame) -> DataFrame:
    """One row per (config, store, prefix value), disabled stores included.

    ``prefix_pos`` numbers a store's values across its vendor objects, in list
    order and then in written order within each object.  A prefix listed twice
    gives two rows; a store without entries gives none.
    """
    stores = _stores(configs)
    entries = F.flatten(F.transform("store.vendorname4plprefix", lambda m: F.map_entries(m)))
    routes = stores.select(
        "config_id", "config_name", "store_pos",
        F.col("store.name").alias("store_name"),
        F.col("store.process").alias("enabled"),
        F.posexplode(entries).alias("prefix_pos", "entry"),
    )
    return routes.select(
        F.col("config_id").cast("long").alias("config_id"),
        "config_name",
        F.col("store_pos").cast("int").alias("store_pos"),
        "store_name",
        "enabled",
        F.col("prefix_pos").cast("int").alias("prefix_pos"),
        F.col("entry.key").alias("vendor_label"),
        F.col("entry.value").alias("prefix"),
    )


def parse_stores(configs: DataFrame) -> DataFrame:
    """One row per (config, store) with its distribution fields exactly as written."""
    stores = _stores(configs)
    return stores.select(
        F.col("config_id").cast("long").alias("config_id"),
        F.col("store_pos").cast("int").alias("store_pos"),
        F.col("store.name").alias("store_name"),
        F.col("store.process").alias("enabled"),
        F.col("store.distributionList.to").alias("to"),
        F.col("store.distributionList.cc").alias("cc"),
        F.col("store.distributionList.from_replyTo").alias("from_reply_to"),
        F.col("store.distributionList.emailbody").alias("email_body"),
    )


def enabled_routes(configs: DataFrame, config_id: int) -> DataFrame:
    """Routes of the enabled stores of one configuration."""
    routes = parse_routes(configs.where(F.col("config_id") == config_id))
    return routes.where(F.col("enabled")).select("store_name", "store_pos", "prefix_pos", "prefix")


def enabled_stores(configs: DataFrame, config_id: int) -> DataFrame:
    """Enabled stores of one configuration, with their distribution fields."""
    stores = parse_stores(configs.where(F.col("config_id") == config_id))
    return stores.where(F.col("enabled")).drop("config_id", "enabled")
