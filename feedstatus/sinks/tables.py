"""Lake-table writes with replace, per-partition replace and merge semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows dealt to tasks by the partition columns and a few values of a hash of the whole row.

    A partitioned write then creates about one file per partition value instead
    of one per task and value, while a value holding a large share of the rows
    still spreads over several tasks.  The shuffle is a rebalance: once its sizes
    are known, small tasks are merged and large ones are split, so a task's share
    does not grow with the table.  The hash is deterministic, so a recomputed
    task writes the same rows.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_spread", F.pmod(spread, F.lit(max(1, n // 8))))
    return dealt.hint("rebalance", n, *partition_by, "_spread").drop("_spread")


def replace_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, partitioned_as_dealt: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as the whole content of the table at ``path`` and return the table.

    Everything an earlier write left there is replaced, including partitions the
    new data no longer has.  ``partitioned_as_dealt`` names the partition columns of rows
    that already lie in the right tasks and order.
    """
    source = clustered(df, partition_by) if partition_by else df
    partition_by = partition_by or partitioned_as_dealt
    writer = source.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into the table at ``path``, replacing only the partitions it contains.

    Rerunning the same partitions replaces them; other partitions are untouched.
    """
    (
        clustered(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
