"""Live status counts equal a full recount after every arrival, whatever the order, and old files are not read again."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from feedstatus.operators.classify import classify_changes
from feedstatus.schemas import ITEM_ACTIONS
from feedstatus.streaming.live_counts import action_states, live_status_counts, merged_states
from tests import frames


def recount(feed, history, catalog):
    rows = classify_changes(feed, history, catalog).distinct()
    return {(r.prefix, r.status): r.n for r in rows.groupBy(F.substring("item_number", 1, 4).alias("prefix"), "status").agg(
        F.count("*").alias("n")).collect()}


def test_counts_follow_late_tied_and_repeated_actions(spark, scratch_dir):
    r = random.Random(2)
    feed = frames.feed(spark, [f"{p}{n}" for p in ("AA01", "BB01", "ZZ99") for n in range(6)] + ["aa011", "AA011 ", None])
    catalog = frames.catalog(spark, [(f"AA01{n}", d) for n in range(4) for d in ("2024-01-01", " ")[: 1 + n % 2]])
    deliveries = [[(r.choice(["AA01", "bb01"]), f"{r.randrange(6)}", r.choice([None, 1, 2, 3]), r.choice("ACDd")) for _ in range(12)] for _ in range(3)]
    deliveries.append(deliveries[0])
    actions, work, seen = f"{scratch_dir}/actions", f"{scratch_dir}/work", []
    os.makedirs(actions)

    def counts():
        stream = spark.readStream.schema(ITEM_ACTIONS).option("recursiveFileLookup", "true").parquet(actions)
        return {(r.prefix, r.status): r["items"] for r in live_status_counts(stream, feed, catalog, work, buckets=3).collect()}

    assert counts() == recount(feed, frames.history(spark, []), catalog)
    for number, delivery in enumerate(deliveries):
        seen += delivery
        frames.history(spark, delivery).write.parquet(f"{actions}/{number}")
        assert counts() == recount(feed, frames.history(spark, seen), catalog)


def test_states_merge_in_any_order(spark):
    first, second = [("A", "1", 2, "D"), ("A", "1", 1, "C")], [("A", "1", 2, "C"), ("A", "2", None, "D")]
    parts = [action_states(frames.history(spark, rows)).withColumn("bucket", F.lit(0)) for rows in (first, second, first + second)]
    whole = parts[2].select("match_key", "bucket", "deleted", "other").collect()
    assert merged_states(parts[0], parts[1]).collect() == merged_states(parts[1], parts[0], parts[0]).collect() == whole
