"""Column functions: dates, names, keys and decoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedstatus.functions import (
    attachment_name,
    history_match_key,
    lookback_date,
    next_working_day,
    prefix_of,
    report_subject,
    search_date,
    sheet_date,
)


def test_lookback_dates(spark):
    days = [dt.date(2024, 1, d) for d in (6, 7, 8, 9)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(lookback_date("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 5), dt.date(2024, 1, 8)]


def test_next_working_day(spark):
    days = [dt.date(2024, 1, d) for d in (4, 5, 6, 7, 8)]  # Thu to Mon
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(next_working_day("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 8), dt.date(2024, 1, 8), dt.date(2024, 1, 8),
                   dt.date(2024, 1, 9)]


def test_names(spark):
    df = spark.createDataFrame([("North", dt.date(2024, 1, 5))], "s string, d date")
    row = df.select(
        attachment_name("s", "d").alias("a"), report_subject("s", "d").alias("b"),
        search_date("d").alias("c"), sheet_date("d").alias("e"),
    ).first()
    assert row["a"] == "North_2024-01-05.xlsx"
    assert row["b"] == "North Item Add/Change/Delete Report 2024-01-05 "
    assert (row["c"], row["e"]) == ("2024/01/05", "01-05-2024")


def test_keys(spark):
    df = spark.createDataFrame(
        [(None, "AA01123 ", "AB"), ("aa01", "123x", None), (None, None, " AA01")], "pc string, no string, k string"
    )
    rows = df.select(history_match_key("pc", "no").alias("m"), prefix_of("k").alias("p")).collect()
    assert [(r["m"], r["p"]) for r in rows] == [("AA01123", "AB"), ("AA01123X", None), (None, " AA0")]


def test_prefix_of_null(spark):
    assert spark.range(1).select(prefix_of(F.lit(None).cast("string"))).first()[0] is None
