"""Whole daily runs and their histories: table-fed and mail-fed runs, replacement,
archives, backfills and the current-status table.

A run's feed window runs from its status date (the lookback date) to its run
date, so consecutive working-day windows tile the calendar without overlap:
a row received on day ``d`` belongs to the run on the first working day after
``d``.  Backfills use that to classify a whole year in one pass and write one
partition per run date, instead of looping over days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstatus.functions.dates import lookback_date, next_working_day, working_days
from feedstatus.functions.keys import prefix_of
from feedstatus.operators import routing as RT
from feedstatus.operators.classify import allowed_items, fanout_audit, large_fanout, status_basis, status_rows, with_basis
from feedstatus.operators.joins import is_small
from feedstatus.operators.ordering import number_within
from feedstatus.operators.report import REPORT_TAIL, build_report, check_feed_columns, report_rows
from feedstatus.plans import mail as MP
from feedstatus.plans.routing import report_order, route_report
from feedstatus.plans.settings import (
    CURRENT_CONFIG_ID,
    MAIL_RUN_DATE,
    NEXT_RUN_DATE,
    PREFIXES,
    RECALLED_FILES,
    TABLE_RUN_DATE,
    TABLE_STATUS_DATE,
    YEAR_END,
    YEAR_START,
)
from feedstatus.schemas import DROPPED_COLUMNS
from feedstatus.session import fresh_dir, materialize, new_version, source_key, work_dir
from feedstatus.sinks.landing import land_attachments
from feedstatus.sinks.tables import replace_partitions, replace_table
from feedstatus.sinks.workbooks import WorkbookFolder
from feedstatus.sources.routes import enabled_routes, enabled_stores
from feedstatus.sources.tables import catalog_table, feed_table, history_table, read_table
from feedstatus.sources.workbooks import scan_feed_workbooks

FEED_CARRY = ("file_name", "row_pos", "loaded_at")
ROUTED_COLUMNS = ["store_name", "store_pos", "prefix_pos", *FEED_CARRY, *REPORT_TAIL]


def _ts(d: dt.date) -> Column:
    return F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz")


def window_rows(feed: DataFrame, run_date: dt.date) -> DataFrame:
    """Feed rows of one run: received on or after its status date and before its run date."""
    status = run_date - dt.timedelta(days=3 if run_date.weekday() == 0 else 1)
    return feed.where((F.col("received_at") >= _ts(status)) & (F.col("received_at") < _ts(run_date)))


def status_date_of(run_date: dt.date) -> dt.date:
    return run_date - dt.timedelta(days=3 if run_date.weekday() == 0 else 1)


def table_report(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    """The report of one table-fed run (statuses from the whole history)."""
    feed = window_rows(feed_table(spark, root), run_date)
    return build_report(
        feed, history_table(spark, root), catalog_table(spark, root), status_date_of(run_date), FEED_CARRY, PREFIXES
    )


def table_routed(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    """The routed rows of one table-fed run, with the current routing configuration."""
    routes = enabled_routes(read_table(spark, root, "route_configs"), CURRENT_CONFIG_ID)
    return RT.route_report(table_report(spark, root, run_date), routes).select(*ROUTED_COLUMNS)


@dataclass
class RunOutputs:
    routed: DataFrame
    workbooks: DataFrame
    outbox: DataFrame


def run_table_feed(spark: SparkSession, root: str, run_date: dt.date, out: str) -> RunOutputs:
    """One table-fed daily run with all its outputs under ``out``.

    Writes the routed report partitioned by store (replacing the previous run's),
    one workbook per enabled store with rows, the workbook manifest and the outbox.
    """
    status = status_date_of(run_date)
    configs = read_table(spark, root, "route_configs")
    routed = replace_table(table_routed(spark, root, run_date), f"{out}/routed", ["store_name"])
    numbered = number_within(routed, "store_name", report_order())
    manifest = WorkbookFolder(f"{out}/workbooks/{run_date.isoformat()}").write(numbered, status)
    workbooks = replace_table(manifest, f"{out}/workbook_manifest")
    feed = window_rows(feed_table(spark, root), run_date)
    outbox = RT.compose_outbox(enabled_stores(configs, CURRENT_CONFIG_ID), routed, status, feed)
    outbox = replace_table(outbox, f"{out}/outbox")
    return RunOutputs(routed, workbooks, outbox)


def table_feed_change_run(spark: SparkSession, root: str) -> DataFrame:
    """The table-fed daily run of the table run date; returns the routed rows it wrote."""
    out = work_dir(spark, "table_feed_change_run", source_key(root))
    return run_table_feed(spark, root, TABLE_RUN_DATE, out).routed


def store_workbook_export(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks of the table run date, one per enabled store with rows; returns the manifest."""
    out = work_dir(spark, "store_workbook_export", source_key(root))
    manifest = run_table_feed(spark, root, TABLE_RUN_DATE, out).workbooks
    return manifest.select("store_name", "file_seq", "row_count", "file_name")


def routed_report_replace(spark: SparkSession, root: str) -> DataFrame:
    """Write two consecutive runs to one store-partitioned table; the second replaces the first."""
    path = work_dir(spark, "routed_report_replace", source_key(root), "routed")
    replace_table(table_routed(spark, root, TABLE_RUN_DATE), path, ["store_name"])
    return replace_table(table_routed(spark, root, NEXT_RUN_DATE), path, ["store_name"])


def merge_run(archive: str, run_date: dt.date, routed: DataFrame) -> None:
    """Merge one run into the archive, replacing every archived row of that run date, also by none."""
    rows = materialize(routed.select(F.lit(run_date).alias("run_date"), *routed.columns), "merged_run")
    if rows.isEmpty() and _table_exists(routed.sparkSession, archive):
        archived = routed.sparkSession.read.parquet(archive)
        kept = materialize(archived.where(F.col("run_date") != F.lit(run_date)), "archive")
        replace_table(kept, archive, ["run_date"])
    else:
        replace_partitions(rows, archive, ["run_date"])


def report_archive_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the runs of the table run date, the next day and the first again into a new archive."""
    archive = fresh_dir(spark, "report_archive", source_key(root))
    for run_date in (TABLE_RUN_DATE, NEXT_RUN_DATE, TABLE_RUN_DATE):
        merge_run(archive, run_date, table_routed(spark, root, run_date))
    return _read_runs(spark, archive)


# ---------------------------------------------------------------- backfill


def with_run_date(feed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Tag each feed row with the run that reports it; rows of runs outside [first, last] are dropped."""
    run = next_working_day(F.to_date("received_at"))
    tagged = feed.withColumn("run_date", run)
    return tagged.where((F.col("run_date") >= F.lit(first)) & (F.col("run_date") <= F.lit(last)))


def _month_chunks(days: list[dt.date], months_per_job: int = 1) -> list[list[dt.date]]:
    chunks: dict[tuple[int, int], list[dt.date]] = {}
    for d in days:
        chunks.setdefault((d.year, (d.month - 1) // months_per_job), []).append(d)
    return [chunks[k] for k in sorted(chunks)]


def ensure_status_table(spark: SparkSession, path: str, items: DataFrame, history: DataFrame,
                        catalog: DataFrame) -> DataFrame:
    """Per-key status counts stored at ``path``, covering at least the keys of ``items``.

    Keys not yet stored are computed (history and catalog are read only for
    them) and appended, one row per key even when it has no history or
    listing.  A key's counts never change while history and catalog stay the
    same, so earlier rows stay valid and a resumed job reuses them.
    """
    keys = items.select("match_key").distinct()
    needed = keys
    if _table_exists(spark, path):
        needed = keys.join(spark.read.parquet(path).select("match_key"), "match_key", "left_anti")
    if needed.limit(1).count() > 0:
        needed = materialize(needed, "status_keys")
        found = status_basis(history, catalog, needed)
        rows = needed.join(found, "match_key", "left").select(
            "match_key", "latest_date",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("latest_ties", "latest_deletes", "listings", "listed_rows")],
        )
        rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def backfill_runs(spark: SparkSession, root: str, out: str, first: dt.date = YEAR_START,
                  last: dt.date = YEAR_END, months_per_job: int = 3) -> DataFrame:
    """Routed rows of every working-day run from ``first`` to ``last``, one partition per run date.

    Run dates are written ``months_per_job`` calendar months per job: each job
    replaces its run dates' partitions and then records them as complete, so
    after a stop the next call resumes at the first run date not complete (a
    job's partitions are committed together).  Statuses come from a stored
    per-key table that only grows by the keys new feed rows add.
    """
    feed = with_run_date(feed_table(spark, root), first, last)
    check_feed_columns(feed)
    history, catalog = history_table(spark, root), catalog_table(spark, root)
    basis_path, progress_path, runs_path = f"{out}/status_by_key", f"{out}/progress", f"{out}/runs"
    done = set()
    if _table_exists(spark, progress_path):
        done = {r["run_date"] for r in spark.read.parquet(progress_path).collect()}  # at most one row per day
    routes = enabled_routes(read_table(spark, root, "route_configs"), CURRENT_CONFIG_ID)
    all_days = [r["run_date"] for r in working_days(spark, first, last).collect()]  # the calendar, not data
    todo = [chunk for chunk in _month_chunks(all_days, months_per_job) if not set(chunk) <= done]
    if not todo:
        return _read_runs(spark, runs_path)
    basis = ensure_status_table(spark, basis_path, allowed_items(feed, PREFIXES), history, catalog)
    small_routes = is_small(routes)
    small_basis = is_small(basis)
    big_fanout = large_fanout(basis)
    for chunk in todo:
        # The received_at bounds reach the Parquet scan; run_date then picks the chunk's rows exactly.
        lo, hi = status_date_of(min(chunk)), max(chunk)
        rows = feed.where((F.col("received_at") >= _ts(lo)) & (F.col("received_at") < _ts(hi)))
        rows = rows.where(F.col("run_date").isin(chunk)).withColumn("status_date", lookback_date("run_date"))
        rows = rows.drop(*DROPPED_COLUMNS).withColumn("prefix", prefix_of("item_number"))
        report = status_rows(with_basis(rows, basis, PREFIXES, broadcast_basis=small_basis), big_fanout)
        report = report.select("run_date", *FEED_CARRY, *REPORT_TAIL)
        routed = RT.route_report(report, routes, small_routes).select("run_date", *ROUTED_COLUMNS)
        replace_partitions(routed, runs_path, ["run_date"])
        marks = spark.createDataFrame([(d,) for d in chunk], "run_date date")
        marks.write.mode("append").parquet(progress_path)
    return _read_runs(spark, runs_path)


def _table_exists(spark: SparkSession, path: str, never_empty: bool = False) -> bool:
    """True when there is a table at ``path``.

    A partitioned table whose runs had no rows is a folder without files and counts as absent.  With
    ``never_empty``, such a folder can only be what a broken-off write left, and raises.
    """
    absent = {"PATH_NOT_FOUND"} if never_empty else {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as exc:
        if exc.getCondition() in absent:
            return False
        raise


ROUTED_RUN_SCHEMA = (
    "run_date date, store_name string, store_pos int, prefix_pos int, file_name string, row_pos bigint, "
    "loaded_at timestamp_ntz, prefix string, status_date date, vendor_name string, status string, "
    "item_number string, item_name string, mfr_name string, part_number string, uom string, "
    "vendor_part_number string, sell_price double"
)


def _read_runs(spark: SparkSession, path: str) -> DataFrame:
    if not _table_exists(spark, path):
        return spark.createDataFrame([], ROUTED_RUN_SCHEMA)
    table = spark.read.schema(ROUTED_RUN_SCHEMA).parquet(path)
    return table.select(*[c.split(" ")[0] for c in ROUTED_RUN_SCHEMA.split(", ")])


def change_run_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every working-day run of the year, one output partition per run date, resumable."""
    return backfill_runs(spark, root, work_dir(spark, "change_run_backfill", source_key(root)))


def store_vendor_volume(spark: SparkSession, root: str) -> DataFrame:
    """Routed rows and distinct items per run date of the year, enabled store and vendor name as written.

    Rows are counted, never expanded: an item's feed rows are multiplied by the number of its statuses.
    """
    feed = with_run_date(feed_table(spark, root), YEAR_START, YEAR_END)
    audit = fanout_audit(feed, history_table(spark, root), catalog_table(spark, root), PREFIXES)
    copies = audit.select("item_number", (
        F.greatest("latest_ties", F.lit(1)) * F.greatest("listings", F.lit(1))).alias("copies"))
    items = feed.groupBy("run_date", "vendor_name", "item_number").agg(F.count(F.lit(1)).alias("feed_rows"))
    sized = items.join(copies, "item_number", "left").select(
        "run_date", "vendor_name", "item_number", prefix_of("item_number").alias("prefix"),
        (F.col("feed_rows") * F.coalesce("copies", F.lit(1))).alias("rows"))
    routes = enabled_routes(read_table(spark, root, "route_configs"), CURRENT_CONFIG_ID)
    return RT.route_report(sized, routes).groupBy("run_date", "store_name", "vendor_name").agg(
        F.sum("rows").alias("rows"), F.countDistinct("item_number").alias("distinct_items"))


# ---------------------------------------------------------------- recalls


def rerun_without_recalled(routed: DataFrame, recalled: Column, status_date: dt.date, out: str) -> DataFrame:
    """Export a report, then export it again without the recalled rows, and return per store what that changed.

    The rerun goes to the same folder, which then holds exactly its files, and replaces the routed table at ``<out>/routed``.
    Columns: ``store_name, rows_before, rows_after, retracted_items`` (item numbers the store got only in the first run) and ``outcome``.
    """
    first = materialize(routed.withColumn("recalled", F.coalesce(recalled, F.lit(False))), "first_run")
    kept = first.filter("NOT recalled")
    folder = WorkbookFolder(f"{out}/workbooks")
    for run in (first, kept):
        table = replace_table(run.drop("recalled"), f"{out}/routed", ["store_name"])
        replace_table(folder.write(number_within(table, "store_name", report_order()), status_date), f"{out}/workbook_manifest")
    items = first.groupBy("store_name", "item_number").agg(
        F.count(F.lit(1)).alias("before"), F.count_if(~F.col("recalled")).alias("after"))
    stores = items.groupBy("store_name").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), F.count_if(F.col("after") == 0).alias("retracted_items"))
    outcome = F.when(F.col("rows_after") == 0, "removed").when(F.col("rows_after") == F.col("rows_before"), "unchanged")
    return stores.withColumn("outcome", outcome.otherwise("rewritten"))


def recalled_delivery_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Rerun the report over the whole feed without the deliveries of the vendors that recalled theirs."""
    recalled = F.lit(False)
    for vendor in RECALLED_FILES:
        recalled = recalled | F.col("file_name").startswith(vendor)
    return rerun_without_recalled(
        route_report(spark, root), recalled, TABLE_STATUS_DATE, work_dir(spark, "recalled_delivery_rerun", source_key(root)))


# ---------------------------------------------------------- current status


def run_statuses(report: DataFrame) -> DataFrame:
    """Per (item number, run date): the distinct statuses the run gave it (non-null only)."""
    rows = report.where(F.col("status").isNotNull() & F.col("item_number").isNotNull())
    return rows.groupBy("item_number", "run_date").agg(F.array_sort(F.collect_set("status")).alias("statuses"))


def upsert_item_status(spark: SparkSession, table: str, report: DataFrame) -> DataFrame:
    """Merge runs' report rows (with ``run_date``) into the current-status table at ``table``.

    Per item: the latest run with a status wins (its statuses replace older
    ones), and the earliest such run is kept.  The merge is idempotent and its
    result does not depend on the order or grouping of runs, so replaying a run
    changes nothing and a batch of runs equals applying them one by one.
    """
    per_run = run_statuses(report)
    new = per_run.groupBy("item_number").agg(
        F.max("run_date").alias("n_last"),
        F.max_by("statuses", "run_date").alias("n_statuses"),
        F.min("run_date").alias("n_first"),
    )
    if _table_exists(spark, table, never_empty=True):
        old = spark.read.parquet(table).select(
            "item_number", F.col("last_run_date").alias("o_last"), F.col("statuses").alias("o_statuses"),
            F.col("first_run_date").alias("o_first"),
        )
        merged = old.join(new, "item_number", "full_outer")
    else:
        merged = new.select(
            "*", F.lit(None).cast("date").alias("o_last"), F.lit(None).cast("array<string>").alias("o_statuses"),
            F.lit(None).cast("date").alias("o_first"),
        )
    take_new = F.col("o_last").isNull() | (F.col("n_last").isNotNull() & (F.col("n_last") >= F.col("o_last")))
    result = merged.select(
        "item_number",
        F.when(take_new, F.col("n_last")).otherwise(F.col("o_last")).alias("last_run_date"),
        F.when(take_new, F.col("n_statuses")).otherwise(F.col("o_statuses")).alias("statuses"),
        F.least("o_first", "n_first").alias("first_run_date"),
    )
    # The new state is cut from the old files before it overwrites them.
    return replace_table(materialize(result, "item_status"), table)


def current_item_status_upsert(spark: SparkSession, root: str, months_per_merge: int = 3) -> DataFrame:
    """Current status of every item classified in the year's runs, merged into the table in date order.

    The year's report is classified once and written to the work folder; its runs are then
    merged ``months_per_merge`` calendar months at a time, oldest first.
    """
    feed = with_run_date(feed_table(spark, root), YEAR_START, YEAR_END)
    report = report_rows(feed, history_table(spark, root), catalog_table(spark, root), lookback_date("run_date"),
                         PREFIXES)
    report = materialize(report.select("run_date", "item_number", "status"), "year_statuses")
    table = fresh_dir(spark, "current_item_status", source_key(root))
    all_days = [r["run_date"] for r in working_days(spark, YEAR_START, YEAR_END).collect()]  # the calendar
    current = None
    for chunk in _month_chunks(all_days, months_per_merge):
        current = upsert_item_status(spark, table, report.where(F.col("run_date").isin(chunk)))
    return current


# ---------------------------------------------------------------- mail run


def daily_change_run(spark: SparkSession, root: str, run_date: dt.date = MAIL_RUN_DATE) -> DataFrame:
    """The whole mail-fed daily job; returns the outbox it wrote.

    Decodes and lands the window's attachments, reads their Vendor_data sheets
    (failing on a required column no file has), classifies, routes, writes one
    workbook per enabled store with rows, the routed report table and the outbox.
    """
    status = status_date_of(run_date)
    out = work_dir(spark, "daily_change_run", source_key(root))
    configs = read_table(spark, root, "route_configs")
    files = materialize(MP.extracted(spark, root, status), "mail_files")
    replace_table(land_attachments(files, new_version(f"{out}/landing/files")), f"{out}/landing/manifest")
    feed = scan_feed_workbooks(files, rejected_path=f"{out}/rejected_files")
    report = report_rows(feed, history_table(spark, root), catalog_table(spark, root), status, PREFIXES)
    report = report.join(files.select("message_id", "part_pos", "received_at"), ["message_id", "part_pos"])
    routes = enabled_routes(configs, CURRENT_CONFIG_ID)
    routed = RT.route_report(report, routes)
    routed = replace_table(routed, f"{out}/routed", ["store_name"])
    order = [
        F.col("prefix_pos").asc(), F.col("received_at").asc(), F.col("message_id").asc(),
        F.col("part_pos").asc(), F.col("row_pos").asc(), F.col("status").asc_nulls_first(),
    ]
    numbered = number_within(routed, "store_name", order)
    manifest = WorkbookFolder(f"{out}/workbooks/{run_date.isoformat()}").write(numbered, status)
    replace_table(manifest, f"{out}/workbook_manifest")
    # Mail goes out whenever an attachment passed, even if none of them held sheet rows.
    outbox = RT.compose_outbox(enabled_stores(configs, CURRENT_CONFIG_ID), routed, status, files)
    return replace_table(outbox, f"{out}/outbox")

