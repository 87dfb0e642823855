"""Intermediate tables: what is left on disk besides the table."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from feedstatus.llm.tables import Stored


def shuffle_files(spark) -> set[Path]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path for folder in folders for path in Path(folder).rglob("shuffle_*")}


def test_storing_a_table_leaves_no_shuffle_files(spark):
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    before = shuffle_files(spark)
    stored = Stored(counts, "counts")
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert sorted(stored.df.collect()) == [(k, 100) for k in range(100)]
    assert sorted(counts.collect()) == [(k, 100) for k in range(100)]
