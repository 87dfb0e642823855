"""Intermediate tables in the session's shared work folder.

Writing a table once and reading it back cuts lineage: a lost executor costs a reread, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstatus.session import dropping_shuffles, fresh_dir


class Stored:
    """A table written by this run, which may be dropped once nothing reads it any more."""

    def __init__(self, df: DataFrame, name: str):
        self.spark: SparkSession = df.sparkSession
        self.path = fresh_dir(self.spark, "corpus", name)
        with dropping_shuffles(self.spark):
            df.write.option("compression", "zstd").parquet(self.path)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Remove the folder that this object wrote."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, for tables that the caller's result still reads."""
    return Stored(df, name).df
