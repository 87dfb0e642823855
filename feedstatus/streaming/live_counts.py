"""Counts of feed items per prefix and status that follow the action history as it arrives.

An item's statuses depend on its latest process date and on whether deletes and other actions lie on it.  That state is two
maxima, so it can be merged from any parts of the history in any order, and merging a part twice changes nothing.
States and counts are stored by bucket of the item key.  A batch of actions rewrites only the buckets it touches and never reads
older actions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstatus.functions.keys import DEFAULT_ALLOWED_PREFIXES, prefix_of
from feedstatus.operators.classify import allowed_items, keyed_catalog, keyed_history
from feedstatus.session import materialize
from feedstatus.sinks.tables import replace_partitions, replace_table

STATE_SCHEMA = (
    "match_key string, deleted struct<process_date: timestamp_ntz, found: boolean>, "
    "other struct<process_date: timestamp_ntz, found: boolean>, bucket int")
COUNT_SCHEMA = "prefix string, status string, items long, last_action_at timestamp_ntz, bucket int"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("match_key"), F.lit(buckets)).cast("int")


def action_states(history: DataFrame) -> DataFrame:
    """Per match key of dated actions: the latest date, once with whether a delete lies on it and once with whether another action does."""
    def latest(flag: Column) -> Column:
        return F.max(F.struct("process_date", flag.alias("found")))

    dated = keyed_history(history).filter("process_date IS NOT NULL AND match_key IS NOT NULL")
    return dated.groupBy("match_key").agg(latest(F.col("is_delete")).alias("deleted"), latest(~F.col("is_delete")).alias("other"))


def merged_states(*parts: DataFrame) -> DataFrame:
    """One state per key from the states of several parts of the history."""
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    return both.groupBy("match_key", "bucket").agg(F.max("deleted").alias("deleted"), F.max("other").alias("other"))


def counted(items: DataFrame, states: DataFrame) -> DataFrame:
    """Items per bucket, prefix and status with the latest action date among them; ``items`` is :func:`listed_items`."""
    known = items.join(states.drop("bucket"), "match_key", "left")
    others = F.coalesce(F.col("other.found"), F.lit(True))
    statuses = F.array_compact(F.array(
        F.when(F.col("deleted.found"), "Delete"), F.when(others & F.col("listed"), "Change"), F.when(others & F.col("unlisted"), "Add")))
    return known.select("bucket", prefix_of("item_number").alias("prefix"), "deleted", F.explode(statuses).alias("status")).groupBy(
        "bucket", "prefix", "status").agg(F.count(F.lit(1)).alias("items"), F.max("deleted.process_date").alias("last_action_at"))


def listed_items(feed: DataFrame, catalog: DataFrame, buckets: int, prefixes=DEFAULT_ALLOWED_PREFIXES) -> DataFrame:
    """Allowed feed spellings with their key's bucket and whether some listing has, and some lacks, a catalog date."""
    listings = keyed_catalog(catalog).groupBy("match_key").agg(F.bool_or("listed").alias("listed"), F.bool_or(~F.col("listed")).alias("unlisted"))
    return allowed_items(feed, prefixes).withColumn("bucket", _bucket(buckets)).join(listings, "match_key", "left").select(
        "item_number", "match_key", "bucket", F.coalesce("listed", F.lit(False)).alias("listed"), F.coalesce("unlisted", F.lit(True)).alias("unlisted"))


def _stored(df: DataFrame, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows while there is none."""
    spark = df.sparkSession
    try:
        table = spark.read.schema(schema).parquet(path)
        table.schema
        return table
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def live_status_counts(
    action_stream: DataFrame, feed: DataFrame, catalog: DataFrame, work: str, prefixes=DEFAULT_ALLOWED_PREFIXES, buckets: int = 16,
) -> DataFrame:
    """``prefix, status, items, last_action_at`` after all actions that have arrived.

    An item counts once under each status it has.  States, counts and the stream's progress are kept under ``work``; the next call goes
    on from there.  The feed and the catalog are taken as they are when the counts are first made.  Choose ``buckets`` so
    that one of them is quick to rewrite, and keep the number for as long as ``work`` is used.
    """
    spark = action_stream.sparkSession
    states_path, counts_path, items_path = f"{work}/states", f"{work}/counts", f"{work}/items"
    if _stored(feed, counts_path, COUNT_SCHEMA).isEmpty():
        items = replace_table(listed_items(feed, catalog, buckets, prefixes), items_path, ["bucket"])
        # Counts come last: while they are missing, a stopped start is made again from the stored states.
        replace_table(counted(items, _stored(feed, states_path, STATE_SCHEMA)), counts_path, ["bucket"])
    items = spark.read.schema("item_number string, match_key string, listed boolean, unlisted boolean, bucket int").parquet(items_path)

    def update(batch: DataFrame, _: int) -> None:
        new = materialize(action_states(batch).withColumn("bucket", _bucket(buckets)), "new_states")
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]  # at most the number of buckets
        if touched:
            own = F.col("bucket").isin(touched)
            states = materialize(merged_states(_stored(feed, states_path, STATE_SCHEMA).filter(own), new), "merged_states")
            replace_partitions(states, states_path, ["bucket"])
            replace_partitions(counted(items.filter(own), states), counts_path, ["bucket"])

    query = action_stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(update).trigger(availableNow=True).start()
    query.awaitTermination()
    return _stored(feed, counts_path, COUNT_SCHEMA).groupBy("prefix", "status").agg(
        F.sum("items").alias("items"), F.max("last_action_at").alias("last_action_at"))
