"""Carry the last known value forward along each key's rows, also where one key holds a large share of all rows.

A window partitioned by the key alone would put such a key into one task.  Here the rows are cut into ranges of key and order.
A window runs inside each range, and what a range needs from the ones before it is one value per key that crosses its border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstatus.session import materialize


def carry_forward(rows: DataFrame, keys: list[str], order: str, ranges: int | None = None, **values: tuple[Column, bool]) -> DataFrame:
    """``rows`` with a further column per entry of ``values``: the value's last non-null state along the key's ``order``.

    An entry is (value, whether the row itself counts); without it only earlier rows do.  ``keys`` must not be null and
    ``order``, a column of any sortable type, must tell a key's rows apart.  Rows are stored once, in ``ranges`` ranges (by default
    as many as a shuffle has partitions).
    """
    ranges = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    states = {f"_{name}": value for name, (value, _) in values.items()}
    sliced = rows.withColumns(states).repartitionByRange(ranges, *keys, order).withColumn("_range", F.spark_partition_id())
    sliced = materialize(sliced, "ranges")
    of_range = Window.partitionBy(*keys, "_range").orderBy(order)
    of_key = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    last_in_range = sliced.groupBy(*keys, "_range").agg(
        *[F.max_by(s, F.when(F.col(s).isNotNull(), F.col(order))).alias(s) for s in states])
    carried = last_in_range.select(*keys, "_range", *[
        F.last(s, ignorenulls=True).over(of_key).alias(f"{s}_before") for s in states], F.row_number().over(
        Window.partitionBy(*keys).orderBy("_range")).alias("_nth")).filter("_nth > 1").drop("_nth")
    # At most one key reaches into a range from the one before, so this side never has more rows than there are ranges.
    joined = sliced.join(F.broadcast(carried), [*keys, "_range"], "left")
    found = {
        name: F.coalesce(
            F.last(f"_{name}", ignorenulls=True).over(of_range.rowsBetween(Window.unboundedPreceding, 0 if itself else -1)), F.col(f"_{name}_before"))
        for name, (_, itself) in values.items()}
    return joined.withColumns(found).select(*rows.columns, *values)
