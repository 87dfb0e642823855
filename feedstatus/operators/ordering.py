"""Distributed row numbering within groups.

A window ``row_number() OVER (PARTITION BY store ORDER BY ...)`` sends a whole
group to one task, and one store may hold a large share of the routed rows.
Instead the rows are range-partitioned on (group, order keys), so a large group
spreads over many partitions, and each row is numbered from

* its position inside its partition (rows of a group are contiguous there), and
* the number of rows its group has in earlier partitions,

the latter from a small table of per-(group, partition) counts.  The tagged
rows are written to the work folder first, so the positions cannot change if a partition has
to be recomputed after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstatus.operators.joins import is_small
from feedstatus.session import materialize


def number_within(
    df: DataFrame,
    group_col: str,
    order: list[Column],
    name: str = "row_num",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1-based, consecutive within ``group_col``, following ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group_col).asc_nulls_first(), *order]
    tagged = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id()),
        "numbered",
    )
    spans = tagged.groupBy(group_col, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first")
    )
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    offsets = F.broadcast(offsets) if is_small(offsets) else offsets
    numbered = tagged.join(offsets, [group_col, "_part"], "inner").withColumn(
        name, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long")
    )
    return numbered.drop("_part", "_id", "_first", "_offset")
