"""Lake tables read against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedstatus.schemas import FEED_COLUMNS, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema (no inference)."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder on whatever filesystem it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 schema: T.StructType | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: files that land are picked up once each.

    A table stored as a folder is streamed from its part files.  Otherwise the table is the file
    ``<name>.parquet`` under ``root`` and any numbered ones (``<name>_<number>.parquet``) that land beside it.
    Files are taken oldest first; the stream's offsets live in the query's checkpoint.
    """
    schema = schema or TABLE_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_folder(spark, table_path(root, name)):
        return reader.parquet(table_path(root, name))
    return reader.option("pathGlobFilter", f"{name}{{,_[0-9]*}}.parquet").parquet(root)


def check_stored_columns(spark: SparkSession, path: str, required: list[str]) -> None:
    """Fail, naming them, when the files at ``path`` lack required columns; a declared schema would read them as nulls."""
    stored = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c in required if c not in stored]
    if missing:
        raise ValueError(f"{path} is missing required column(s): {', '.join(missing)}")


def feed_table(spark: SparkSession, root: str) -> DataFrame:
    check_stored_columns(spark, table_path(root, "vendor_lines"), FEED_COLUMNS)
    return read_table(spark, root, "vendor_lines")


def history_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_actions")


def catalog_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_items")
