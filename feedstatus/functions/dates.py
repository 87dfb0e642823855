"""Run dates, status dates and working days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A date Column from a date, ISO text or an existing Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def weekday(d) -> Column:
    """0 = Monday to 6 = Sunday."""
    return F.weekday(_col(d))


def lookback_date(run_date) -> Column:
    """Status date of a run: Monday looks back three days, every other day one.

    Sunday gives Saturday; holidays are ignored.
    """
    d = _col(run_date)
    return F.date_sub(d, F.when(F.weekday(d) == 0, 3).otherwise(1))


def next_working_day(d) -> Column:
    """First Monday-to-Friday date strictly after ``d``: the run whose window holds ``d``.

    Monday to Thursday give the next day; Friday, Saturday and Sunday give Monday.
    """
    c = _col(d)
    wd = F.weekday(c)
    return F.date_add(c, F.when(wd == 4, 3).when(wd == 5, 2).otherwise(1))


def working_days(spark: SparkSession, first: dt.date, last: dt.date, name: str = "run_date") -> DataFrame:
    """One row per Monday-to-Friday date from ``first`` to ``last`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias(name)
    )
    return days.where(F.weekday(name) < 5)
