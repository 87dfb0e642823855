"""Database tables read in parallel ranges, under a declared schema.

Spark splits a partitioned JDBC read into ``num_partitions`` range predicates
on ``partition_column``; the first range also takes values below the lower
bound and nulls, the last those above the upper bound, so every row is read
exactly once whatever the bounds.  Column types come from the declared schema
(``customSchema``), never from the database's own mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema``, in its order and types; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"source lacks declared column(s): {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query) from ``url`` under ``schema``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("customSchema", ddl(schema))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    return conform(reader.load(), schema)
