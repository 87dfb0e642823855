"""As-of join: what was known just before a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(questions: DataFrame, events: DataFrame, keys: list[str], at: str, state: str) -> DataFrame:
    """``questions`` with the ``state`` of the event with the same ``keys`` that lies last before the question's ``at``.

    ``events`` has the keys, its time as ``at`` and a struct ``state``; of events at the same time the greatest state
    counts.  A question without an earlier event gets a null state; so does one with a null key.

    Both tables are laid into one order per key and read once, so no question is compared with many events.  A key's
    rows are sorted together: reduce the events first to those that questions can tell apart.
    """
    asked = questions.withColumn("_asks", F.lit(True)).withColumn(state, F.lit(None).cast(events.schema[state].dataType))
    told = events.select(*keys, at, state).withColumn("_asks", F.lit(False))
    # An event at the very moment of a question comes after it.
    order = Window.partitionBy(*keys).orderBy(F.col(at), F.desc("_asks"), F.col(state)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(told, allowMissingColumns=True)
    return both.withColumn(state, F.last(state, ignorenulls=True).over(order)).filter("_asks").drop("_asks")
