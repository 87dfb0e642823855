"""Tables written by partition: how their rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedstatus.sinks.tables import clustered


def test_a_large_partition_is_split_by_size(spark):
    rows = spark.range(0, 200_000, 1, 16).select(F.lit("all").alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        tasks = clustered(rows, ["part"]).groupBy(F.spark_partition_id().alias("task")).agg(
            F.count(F.lit(1)).alias("rows"), F.max("text")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert sum(r["rows"] for r in tasks) == 200_000
    assert max(r["rows"] for r in tasks) < 50_000
