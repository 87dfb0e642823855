"""Join helpers with an explicit, measured size bound for broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a key relation may have to be shipped to every task.
# Key tables here are a string or two per row, so this stays well under the
# size a broadcast should have.
BROADCAST_ROW_LIMIT = 500_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; every task counts its own rows."""
    return df.count() <= max_rows


def restrict_to_keys(df: DataFrame, keys: DataFrame | None, key: str, small: bool) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` occurs in ``keys``, before any aggregation.

    With a measured-small key relation this is a broadcast semi-join that filters
    ``df`` where it is read, so a large table is never shuffled for keys it does
    not need.  Otherwise ``df`` is returned whole and the later join on the
    (aggregated, one row per key) result does the restriction instead.
    """
    if keys is None or not small:
        return df
    return df.join(F.broadcast(keys.select(key).distinct()), key, "left_semi")


# Most copies of one row generated in one step; larger counts are cut into chunks of this size.
FANOUT_CHUNK = 4096


def repeat_rows(df: DataFrame, count_col: str, chunk: int = FANOUT_CHUNK, may_exceed: bool = True) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count below 1 vanish).

    Rows with at most ``chunk`` copies (nearly all) are expanded where they lie.
    A row with more is first cut into chunks of ``chunk`` copies; the chunks are
    spread over tasks by a deterministic hash before being expanded, so neither
    an array nor a task's output grows with one row's count.  When the caller
    knows no count exceeds ``chunk`` (``may_exceed=False``), only the first,
    single-pass path is planned.
    """
    n = F.col(count_col)
    if not may_exceed:
        return df.where(n >= 1).withColumn(
            "_copy", F.explode(F.array_repeat(F.lit(True), n.cast("int")))
        ).drop("_copy")
    few = df.where((n >= 1) & (n <= chunk)).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), n.cast("int")))
    ).drop("_copy")
    many = df.where(n > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long")))
    )
    spread = F.xxhash64(*[F.col(c) for c in many.columns])
    many = many.repartition(spread).withColumn(
        "_copy",
        F.explode(F.array_repeat(F.lit(True), F.least(F.lit(chunk), n - F.col("_chunk") * chunk).cast("int"))),
    ).drop("_chunk", "_copy")
    return few.unionByName(many)
