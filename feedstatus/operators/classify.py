"""Classify feed items as Add, Change or Delete.

The rule, for one item (its match key compared with history and catalog keys):

* L = the history rows with a non-null process date on the item's largest
  such date (ties and repeated rows kept);
* C = the catalog rows of the item.

One status per pair of (L row, or "none") and (C row, or "none"): ``Delete``
when the action code is ``D``; else ``Change`` when the catalog date is set
(non-null, not blank); else ``Add``.  An item therefore yields
``max(|L|,1) * max(|C|,1)`` statuses, possibly mixed.

That multiset is fully described by four counts per key: ``t = |L|``,
``d`` = deletes in L, ``c = |C|`` and ``s`` = listed rows in C.  The counts are
ordinary grouped aggregates, so a key that holds a large share of the history
collapses map-side instead of landing whole in one task, and rows are only
multiplied out at the very end (:func:`status_rows`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstatus.functions.keys import (
    DEFAULT_ALLOWED_PREFIXES,
    action_code,
    history_match_key,
    is_allowed,
    is_listed,
    match_key,
)
from feedstatus.operators.joins import BROADCAST_ROW_LIMIT, FANOUT_CHUNK, is_small, repeat_rows, restrict_to_keys
from feedstatus.session import materialize


def keyed_history(history: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """History rows with their comparable key and delete test; every row kept."""
    return history.select(
        history_match_key("project_code", "item_no", case_sensitive).alias("match_key"),
        "process_date",
        "action",
        F.coalesce(action_code("action") == F.lit("D"), F.lit(False)).alias("is_delete"),
    )


def keyed_catalog(catalog: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Catalog rows with their comparable key and whether the catalog date is set.

    The blank test follows the column's type: text is blank when empty or all
    spaces, a date column when it holds the empty-date value.
    """
    date_type = catalog.schema["catalog_date"].dataType
    typed = isinstance(date_type, (T.DateType, T.TimestampType, T.TimestampNTZType))
    return catalog.select(
        match_key("item_number", case_sensitive).alias("match_key"),
        F.col("item_number").alias("catalog_item_number"),
        "catalog_date",
        is_listed("catalog_date", typed).alias("listed"),
    )


def allowed_items(feed: DataFrame, prefixes=DEFAULT_ALLOWED_PREFIXES, case_sensitive: bool = False) -> DataFrame:
    """Distinct exact item-number spellings on the allow-list, with match key and row count.

    Spellings that differ only in case or trailing spaces stay separate rows.
    """
    return (
        feed.where(is_allowed("item_number", prefixes))
        .groupBy("item_number")
        .agg(F.count(F.lit(1)).alias("feed_rows"))
        .withColumn("match_key", match_key("item_number", case_sensitive))
    )


def latest_action_counts(keyed: DataFrame) -> DataFrame:
    """Per key: the latest non-null process date, the rows on it and the deletes among them.

    Two partial aggregations (per key and date, then per key) keep the shuffle to
    one row per key and date, however many rows a key has.
    """
    per_date = (
        keyed.where(F.col("process_date").isNotNull() & F.col("match_key").isNotNull())
        .groupBy("match_key", "process_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("is_delete").cast("long")).alias("deletes"),
        )
    )
    latest = per_date.groupBy("match_key").agg(
        F.max_by(F.struct("process_date", "rows", "deletes"), "process_date").alias("l")
    )
    return latest.select(
        "match_key",
        F.col("l.process_date").alias("latest_date"),
        F.col("l.rows").alias("latest_ties"),
        F.col("l.deletes").alias("latest_deletes"),
    )


def listing_counts(keyed_cat: DataFrame) -> DataFrame:
    """Per key: catalog listings and how many of them carry a set catalog date."""
    return (
        keyed_cat.where(F.col("match_key").isNotNull())
        .groupBy("match_key")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.sum(F.col("listed").cast("long")).alias("listed_rows"),
        )
    )


def status_basis(
    history: DataFrame,
    catalog: DataFrame,
    keys: DataFrame | None = None,
    case_sensitive: bool = False,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    small: bool | None = None,
) -> DataFrame:
    """Per match key: ``latest_date, latest_ties, latest_deletes, listings, listed_rows``.

    With ``keys`` (a relation with a ``match_key`` column) only those keys are
    computed; a measured-small key relation is broadcast into the history and
    catalog scans so neither table is shuffled for keys nobody asked about.
    Without ``keys`` every key of history or catalog is covered, which is what
    a stream needs when it cannot know its keys in advance.  ``small`` passes
    on a size check of ``keys`` already made.
    """
    if small is None:
        small = keys is not None and is_small(keys.select("match_key").distinct(), broadcast_limit)
    hist = restrict_to_keys(keyed_history(history, case_sensitive), keys, "match_key", small)
    cat = restrict_to_keys(keyed_catalog(catalog, case_sensitive), keys, "match_key", small)
    basis = latest_action_counts(hist).join(listing_counts(cat), "match_key", "full_outer")
    return basis.select(
        "match_key",
        "latest_date",
        F.coalesce("latest_ties", F.lit(0)).alias("latest_ties"),
        F.coalesce("latest_deletes", F.lit(0)).alias("latest_deletes"),
        F.coalesce("listings", F.lit(0)).alias("listings"),
        F.coalesce("listed_rows", F.lit(0)).alias("listed_rows"),
    )


def status_counts_expr(t: Column, d: Column, c: Column, s: Column) -> Column:
    """Array of (status, n) for one item from its counts; entries with n = 0 removed.

    "none" on either side counts as one non-delete action or one unlisted row.
    """
    t, d, c, s = (F.coalesce(x, F.lit(0)) for x in (t, d, c, s))
    other = F.when(t > 0, t - d).otherwise(F.lit(1))
    unlisted = F.when(c > 0, c - s).otherwise(F.lit(1))
    pairs = F.array(
        F.struct(F.lit("Delete").alias("status"), (d * F.greatest(c, F.lit(1))).alias("n")),
        F.struct(F.lit("Change").alias("status"), (other * s).alias("n")),
        F.struct(F.lit("Add").alias("status"), (other * unlisted).alias("n")),
    )
    return F.filter(pairs, lambda p: p["n"] > 0)


def with_basis(
    rows: DataFrame,
    basis: DataFrame,
    prefixes=DEFAULT_ALLOWED_PREFIXES,
    case_sensitive: bool = False,
    item_col: str = "item_number",
    broadcast_basis: bool = False,
) -> DataFrame:
    """Attach ``statuses`` (array of (status, n)) to each row; null when the item is not allowed.

    The basis has one row per key, so the join never multiplies rows.  Set
    ``broadcast_basis`` only when the basis is known to be small (it was built
    for a key relation whose size was checked): the rows are then never shuffled.
    Otherwise rows that are not allowed, often a large share, are spread over all
    tasks: their join key ends in a space, which no match key does.
    """
    allowed = is_allowed(item_col, prefixes)
    unmatched = F.concat(F.xxhash64(*[F.col(c) for c in rows.columns]).cast("string"), F.lit(" "))
    keyed = rows.withColumn(
        "_mk", F.when(allowed, match_key(item_col, case_sensitive)).otherwise(F.lit(None) if broadcast_basis else unmatched)
    )
    b = basis.select(
        F.col("match_key").alias("_mk"), "latest_ties", "latest_deletes", "listings", "listed_rows"
    )
    joined = keyed.join(F.broadcast(b) if broadcast_basis else b, "_mk", "left")
    statuses = F.when(
        allowed,
        status_counts_expr(F.col("latest_ties"), F.col("latest_deletes"), F.col("listings"), F.col("listed_rows")),
    )
    return joined.withColumn("statuses", statuses).drop("_mk", "latest_ties", "latest_deletes", "listings", "listed_rows")


def large_fanout(basis: DataFrame, chunk: int = FANOUT_CHUNK) -> bool:
    """True when some key gives more than ``chunk`` statuses (reads at most one such row)."""
    n = F.greatest(F.col("latest_ties"), F.lit(1)) * F.greatest(F.col("listings"), F.lit(1))
    return basis.where(n > chunk).limit(1).count() > 0


def status_rows(df: DataFrame, may_exceed: bool = True) -> DataFrame:
    """Expand ``statuses`` into a ``status`` column, one row per status occurrence.

    A row without statuses (null or empty array) is kept once with a null status.
    ``may_exceed=False`` (from :func:`large_fanout`) plans the single-pass expansion only.
    """
    exploded = df.select("*", F.explode_outer("statuses").alias("_s")).drop("statuses")
    exploded = exploded.withColumn("status", F.col("_s.status")).withColumn(
        "_n", F.coalesce(F.col("_s.n"), F.lit(1))
    ).drop("_s")
    return repeat_rows(exploded, "_n", may_exceed=may_exceed).drop("_n")


def classify_changes(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    prefixes=DEFAULT_ALLOWED_PREFIXES,
    case_sensitive: bool = False,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """``(item_number, status)``: the statuses of each distinct allowed feed spelling."""
    items = allowed_items(feed, prefixes, case_sensitive)
    small = is_small(items.select("match_key").distinct(), broadcast_limit)
    basis = materialize(status_basis(history, catalog, items, case_sensitive, small=small), "status_by_key")
    labelled = with_basis(items.select("item_number"), basis, prefixes, case_sensitive, broadcast_basis=small)
    return status_rows(labelled, large_fanout(basis)).select("item_number", "status")


def fanout_audit(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    prefixes=DEFAULT_ALLOWED_PREFIXES,
    case_sensitive: bool = False,
) -> DataFrame:
    """Per allowed spelling: feed rows f, latest ties t, listings c and f * max(t,1) * max(c,1)."""
    items = allowed_items(feed, prefixes, case_sensitive)
    small = is_small(items.select("match_key").distinct())
    basis = status_basis(history, catalog, items, case_sensitive, small=small)
    b = basis.select("match_key", "latest_ties", "listings")
    b = F.broadcast(b) if small else b
    out = items.join(b, "match_key", "left").select(
        "item_number",
        F.col("feed_rows").cast("long").alias("feed_rows"),
        F.coalesce("latest_ties", F.lit(0)).cast("long").alias("latest_ties"),
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
    )
    return out.withColumn(
        "report_rows",
        F.col("feed_rows") * F.greatest("latest_ties", F.lit(1)) * F.greatest("listings", F.lit(1)),
    )


def max_process_dates(
    feed: DataFrame, history: DataFrame, prefixes=DEFAULT_ALLOWED_PREFIXES, case_sensitive: bool = False,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Per allowed spelling, the greatest non-null process date of its history (null if none)."""
    items = allowed_items(feed, prefixes, case_sensitive)
    small = is_small(items.select("match_key").distinct(), broadcast_limit)
    hist = restrict_to_keys(keyed_history(history, case_sensitive), items, "match_key", small)
    latest = (
        hist.where(F.col("process_date").isNotNull() & F.col("match_key").isNotNull())
        .groupBy("match_key")
        .agg(F.max("process_date").alias("max_process_date"))
    )
    return items.join(latest, "match_key", "left").select("item_number", "max_process_date")


def latest_actions(
    feed: DataFrame, history: DataFrame, prefixes=DEFAULT_ALLOWED_PREFIXES, case_sensitive: bool = False,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Per allowed spelling, every history row on its latest dated day (ties kept).

    The latest date per key comes from a grouped maximum; the tied rows are then
    fetched with an equi-join on (key, date).  An item without dated history
    gives one row of nulls.  An older delete never shows.
    """
    items = allowed_items(feed, prefixes, case_sensitive).select("item_number", "match_key")
    small = is_small(items.select("match_key").distinct(), broadcast_limit)
    hist = restrict_to_keys(keyed_history(history, case_sensitive), items, "match_key", small)
    dated = hist.where(F.col("process_date").isNotNull() & F.col("match_key").isNotNull())
    latest = dated.groupBy("match_key").agg(F.max("process_date").alias("process_date"))
    tied = dated.join(latest, ["match_key", "process_date"], "inner")
    found = tied.join(items, "match_key", "inner").select(
        "item_number",
        "process_date",
        "action",
        F.when(F.col("is_delete"), F.lit("Delete")).alias("delete_flag"),
    )
    missing = items.join(latest, "match_key", "left_anti").select(
        "item_number",
        F.lit(None).cast("timestamp_ntz").alias("process_date"),
        F.lit(None).cast("string").alias("action"),
        F.lit(None).cast("string").alias("delete_flag"),
    )
    return found.unionByName(missing)


def catalog_lookup(
    feed: DataFrame, catalog: DataFrame, prefixes=DEFAULT_ALLOWED_PREFIXES, case_sensitive: bool = False,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Per allowed spelling, every catalog listing with the same match key (or one null row)."""
    items = allowed_items(feed, prefixes, case_sensitive).select("item_number", "match_key")
    small = is_small(items.select("match_key").distinct(), broadcast_limit)
    cat = restrict_to_keys(keyed_catalog(catalog, case_sensitive), items, "match_key", small)
    joined = items.join(cat, "match_key", "left")
    return joined.select(
        "item_number",
        "catalog_item_number",
        "catalog_date",
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )
