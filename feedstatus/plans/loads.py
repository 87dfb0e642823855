"""Copy source tables into the lake under their declared schemas, every row kept.

In production the sources are database tables read with
:func:`feedstatus.sources.jdbc.read_database_table`; here the same copy runs
from the Parquet exports of those tables.  A load replaces the previous copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstatus.schemas import CATALOG_ITEMS, ITEM_ACTIONS
from feedstatus.session import source_key, work_dir
from feedstatus.sinks.tables import replace_table
from feedstatus.sources.jdbc import conform
from feedstatus.sources.tables import read_table


def load_to_lake(source: DataFrame, schema, path: str) -> DataFrame:
    """Write ``source`` conformed to ``schema`` as the whole table at ``path``; returns the copy."""
    return replace_table(conform(source, schema), path)


def action_history_load(spark: SparkSession, root: str) -> DataFrame:
    """The action history copied into the lake."""
    path = work_dir(spark, "lake", source_key(root), "item_actions")
    return load_to_lake(read_table(spark, root, "item_actions", ITEM_ACTIONS), ITEM_ACTIONS, path)


def catalog_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """The catalog listings copied into the lake."""
    path = work_dir(spark, "lake", source_key(root), "catalog_items")
    return load_to_lake(read_table(spark, root, "catalog_items", CATALOG_ITEMS), CATALOG_ITEMS, path)
