"""Jobs over the notices that the year's runs gave to stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstatus.functions.dates import working_days
from feedstatus.operators import notices as N
from feedstatus.plans.runs import with_run_date
from feedstatus.plans.settings import PREFIXES, ROUTING_CONFIG, YEAR_END, YEAR_START
from feedstatus.sources.tables import catalog_table, feed_table, history_table, read_table


def year_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notices of every working-day run of the year; a run reports only feed rows that had landed by its date."""
    feed = with_run_date(feed_table(spark, root), YEAR_START, YEAR_END)
    landed = feed.filter(F.col("loaded_at") < F.col("run_date").cast("timestamp_ntz"))
    return N.store_notices(
        landed, history_table(spark, root), catalog_table(spark, root), read_table(spark, root, "route_configs"),
        working_days(spark, YEAR_START, YEAR_END), ROUTING_CONFIG, PREFIXES)


def outdated_store_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notices that later actions have overturned, so that corrections can be sent."""
    return N.outdated_notices(year_notices(spark, root))


def store_news_report(spark: SparkSession, root: str) -> DataFrame:
    """Notices that told a store something new, so that items reported again stop filling its report."""
    return N.news(year_notices(spark, root))
