"""Build the item report: every feed row with the statuses of its item.

The merge starts from the whole feed, not only the allowed rows: rows whose
prefix is not allowed (or whose key is null) stay in the report once, with a
null status, and are routed like any other row.  An allowed spelling with
``f`` feed rows gives ``f`` times its number of statuses; repeated feed rows
repeat, they never square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstatus.functions.dates import as_date
from feedstatus.functions.keys import DEFAULT_ALLOWED_PREFIXES, prefix_of
from feedstatus.operators.classify import allowed_items, large_fanout, status_basis, status_rows, with_basis
from feedstatus.operators.joins import BROADCAST_ROW_LIMIT, is_small
from feedstatus.schemas import DROPPED_COLUMNS, FEED_COLUMNS, FEED_FIELDS
from feedstatus.session import materialize

# Report columns after the carried position columns, as the table-fed report lists them.
REPORT_TAIL = [
    "prefix", "status_date", "vendor_name", "status", "item_number", "item_name", "mfr_name",
    "part_number", "uom", "vendor_part_number", "sell_price",
]


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Stack vendor feeds by column name, keeping duplicates; a column one feed lacks is null there.

    Every feed column is cast to its declared type first, so an item number that
    one source typed as a number stays text (and two sources never disagree on a
    column's type).
    """
    declared = dict(FEED_FIELDS)

    def typed(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c) for c in df.columns])

    out = typed(feeds[0])
    for other in feeds[1:]:
        out = out.unionByName(typed(other), allowMissingColumns=True)
    return out


def check_feed_columns(feed: DataFrame) -> None:
    """Fail, naming them, when any of the 14 required feed columns is absent."""
    missing = [c for c in FEED_COLUMNS if c not in feed.columns]
    if missing:
        raise ValueError(f"feed is missing required column(s): {', '.join(missing)}")


def report_rows(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    status_date,
    prefixes=DEFAULT_ALLOWED_PREFIXES,
    case_sensitive: bool = False,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """All feed columns except the six dropped ones, plus ``prefix``, ``status`` and ``status_date``.

    ``status_date`` is a date (or ISO text) stamped on every row, or a Column
    computed per row.  Statuses are computed only for the feed's own allowed
    keys.  Above ``broadcast_limit`` distinct keys nothing is broadcast and the
    per-key table is joined to the feed by key instead.
    """
    check_feed_columns(feed)
    items = allowed_items(feed, prefixes, case_sensitive)
    small = is_small(items.select("match_key").distinct(), broadcast_limit)
    # Written once: read by the fan-out check and by the join, without recomputing history.
    basis = materialize(status_basis(history, catalog, items, case_sensitive, small=small), "status_by_key")
    rows = feed.drop(*DROPPED_COLUMNS).withColumn("prefix", prefix_of("item_number"))
    rows = rows.withColumn("status_date", as_date(status_date))
    labelled = with_basis(rows, basis, prefixes, case_sensitive, broadcast_basis=small)
    return status_rows(labelled, large_fanout(basis))


def build_report(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    status_date,
    carry=("file_name", "row_pos", "loaded_at"),
    prefixes=DEFAULT_ALLOWED_PREFIXES,
    case_sensitive: bool = False,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """The report: ``carry`` position columns, then the 11 report columns in report order."""
    rows = report_rows(feed, history, catalog, status_date, prefixes, case_sensitive, broadcast_limit)
    return rows.select(*carry, *REPORT_TAIL)


def unclassified_rows(report: DataFrame, carry=("file_name", "row_pos", "loaded_at")) -> DataFrame:
    """Report rows without a status and why: a null key, or a prefix off the allow-list.

    Every allowed item has at least one status, so no other reason occurs.
    """
    return report.where(F.col("status").isNull()).select(
        *carry,
        "item_number",
        "prefix",
        F.when(F.col("item_number").isNull(), F.lit("null_key")).otherwise(F.lit("prefix_not_allowed")).alias("reason"),
    )
