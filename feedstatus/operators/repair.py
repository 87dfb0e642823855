"""Find feed rows whose item number is only misspelled, and what its repaired form would report."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstatus.functions.keys import DEFAULT_ALLOWED_PREFIXES, is_allowed, match_key
from feedstatus.operators.classify import status_basis, with_basis
from feedstatus.operators.joins import is_small
from feedstatus.session import materialize


def repaired_item_number(item_number: Column) -> Column:
    """Compatibility characters (such as full-width letters) replaced, outer spaces removed, upper-cased."""

    @F.pandas_udf("string")
    def compatible(values: pd.Series) -> pd.Series:
        return values.map(lambda v: unicodedata.normalize("NFKC", v), na_action="ignore")

    return F.upper(F.trim(compatible(item_number)))


def misspelled_items(
    feed: DataFrame, history: DataFrame, catalog: DataFrame, prefixes=DEFAULT_ALLOWED_PREFIXES) -> DataFrame:
    """Feed rows off the allow-list whose repaired item number is on it, with that number's distinct statuses.

    Only rows off the allow-list are repaired.  History and catalog are read as they are and only for repaired keys.
    Repeated feed rows stay; null item numbers give no row.
    """
    rejected = feed.where(F.col("item_number").isNotNull() & ~is_allowed("item_number", prefixes)).select(
        "file_name", "row_pos", "loaded_at", "item_number",
        repaired_item_number(F.col("item_number")).alias("repaired_item_number"))
    rows = materialize(rejected.where(is_allowed("repaired_item_number", prefixes)), "repaired_items")
    keys = rows.select(match_key("repaired_item_number").alias("match_key")).distinct()
    small = is_small(keys)
    basis = status_basis(history, catalog, keys, small=small)
    labelled = with_basis(rows, basis, prefixes, item_col="repaired_item_number", broadcast_basis=small)
    return labelled.withColumn("statuses", F.array_sort(F.transform("statuses", lambda s: s["status"])))
