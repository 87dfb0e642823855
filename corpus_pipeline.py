"""From raw documents to packed training sequences.

Stages: rules reject poor documents and strip boilerplate, repeated lines go, one document of each near-duplicate group
stays, sources are mixed towards flatter weights, and the result is packed into sequences.  Every stage takes and
returns a table; each is written before the next one reads it, so a failed run can resume from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstatus.llm.line_dedup import remove_repeated_lines
from feedstatus.llm.mixing import mixed_documents
from feedstatus.llm.packing import pack_documents
from feedstatus.llm.quality_rules import keep_good_documents
from feedstatus.llm.simhash import keep_one_per_group
from feedstatus.llm.tables import store


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs, shingle_words=3, max_distance=3)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near-duplicate documents", near_dedup),
    ("source mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
