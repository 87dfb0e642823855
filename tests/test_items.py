"""Values carried over range borders, and look-ups that read only the files they need."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from feedstatus.operators.carry import carry_forward
from feedstatus.operators.items import ItemStore


def test_carried_values_of_a_hot_key(spark):
    r = random.Random(1)
    rows = [(r.choice(["hot", "hot", f"k{r.randrange(30)}"]), at, r.choice([None, None, at * 10])) for at in range(900)]
    rows += [("silent", at, None) for at in range(1000, 1100)]
    table = spark.createDataFrame(rows, "k string, at int, v int")
    found = carry_forward(table, ["k"], "at", ranges=9, upto=(F.col("v"), True), before=(F.col("v"), False)).collect()
    last, expected = {}, set()
    for key, at, value in rows:
        before = last.get(key)
        last[key] = before if value is None else value
        expected.add((key, at, value, last[key], before))
    assert len(found) == len(rows)
    assert {tuple(x) for x in found} == expected


def test_look_up_reads_only_the_keys_folders(spark, scratch_dir):
    store = ItemStore(scratch_dir, buckets=8)
    rows = spark.range(4000).select(F.concat(F.lit("K"), F.col("id") % 400).alias("match_key"), "id")
    table = store.put("things", rows.unionByName(spark.createDataFrame([(None, -1)], "match_key string, id long")))
    assert table.count() == 4000
    keys = spark.createDataFrame([("K7",), ("missing",)], "match_key string")
    found = store.find(table, keys)
    assert sorted(r.id for r in found.collect()) == list(range(7, 4000, 400))
    scan = re.search(r"PartitionFilters: \[([^]]*bucket[^]]*)\]", found._jdf.queryExecution().executedPlan().toString())
    folders = {f.rsplit("/", 2)[1] for f in table.inputFiles()}
    assert len(folders) == 8
    assert "bucket" in scan[1] and scan[1].count(",") < 4
