"""Incremental jobs over the landing tables, run until everything available is processed.

Each call resumes from its checkpoint under the shared work folder: files
already processed are not read again, and the returned table is everything the
stream has written so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstatus.plans.settings import FEED_SUBJECT, PREFIXES, YEAR_START
from feedstatus.session import source_key, work_dir
from feedstatus.sources.tables import catalog_table, check_stored_columns, feed_table, history_table, read_table, stream_table, table_path
from feedstatus.schemas import FEED_COLUMNS
from feedstatus.streaming import intake as S
from feedstatus.streaming.live_counts import live_status_counts

TABLE_ROW_SCHEMA = (
    "file_name string, row_pos bigint, loaded_at timestamp_ntz, prefix string, status_date date, "
    "vendor_name string, status string, item_number string, item_name string, mfr_name string, "
    "part_number string, uom string, vendor_part_number string, sell_price double"
)
MAIL_ROW_SCHEMA = (
    "message_id string, part_pos int, row_pos bigint, status_date date, prefix string, status string, "
    "item_number string, vendor_name string, item_name string, mfr_name string, part_number string, "
    "uom string, vendor_part_number string, sell_price double"
)
MANIFEST_SCHEMA = (
    "message_id string, part_pos int, filename string, received_at timestamp_ntz, size bigint, sha256 string"
)


def _names(schema: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in schema.split(",")]


def incremental_table_intake(spark: SparkSession, root: str, bytes_per_batch: int = 4_000_000_000) -> DataFrame:
    """Feed rows classified as they land in the feed table, late rows included."""
    work = work_dir(spark, "incremental_table_intake", source_key(root))
    check_stored_columns(spark, table_path(root, "vendor_lines"), FEED_COLUMNS)
    stream = stream_table(spark, root, "vendor_lines", max_bytes_per_trigger=bytes_per_batch)
    S.table_intake(stream, history_table(spark, root), catalog_table(spark, root), work, PREFIXES)
    return S.read_batches(spark, f"{work}/rows", TABLE_ROW_SCHEMA, _names(TABLE_ROW_SCHEMA))


def streaming_status_counts(spark: SparkSession, root: str, bytes_per_batch: int = 4_000_000_000) -> DataFrame:
    """Running report-row counts per prefix and status over the feed stream."""
    work = work_dir(spark, "streaming_status_counts", source_key(root))
    check_stored_columns(spark, table_path(root, "vendor_lines"), FEED_COLUMNS)
    stream = stream_table(spark, root, "vendor_lines", max_bytes_per_trigger=bytes_per_batch)
    return S.running_status_counts(stream, history_table(spark, root), catalog_table(spark, root), work, PREFIXES)


def incremental_mail_intake(spark: SparkSession, root: str, bytes_per_batch: int = 4_000_000_000) -> DataFrame:
    """Sheet rows of feed attachments classified as their messages arrive."""
    work = work_dir(spark, "incremental_mail_intake", source_key(root))
    stream = stream_table(spark, root, "mail_messages", max_bytes_per_trigger=bytes_per_batch)
    S.mail_intake(stream, read_table(spark, root, "mail_attachments"), history_table(spark, root),
                  catalog_table(spark, root), work, YEAR_START, FEED_SUBJECT, PREFIXES)
    return S.read_batches(spark, f"{work}/rows", MAIL_ROW_SCHEMA, _names(MAIL_ROW_SCHEMA))


def streaming_attachment_landing(spark: SparkSession, root: str, bytes_per_batch: int = 4_000_000_000) -> DataFrame:
    """Feed attachments landed as their messages arrive; returns the manifest so far."""
    work = work_dir(spark, "streaming_attachment_landing", source_key(root))
    stream = stream_table(spark, root, "mail_messages", max_bytes_per_trigger=bytes_per_batch)
    S.attachment_intake(stream, read_table(spark, root, "mail_attachments"), work, YEAR_START, FEED_SUBJECT)
    return S.read_batches(spark, f"{work}/manifest", MANIFEST_SCHEMA, _names(MANIFEST_SCHEMA))


def live_item_status_counts(spark: SparkSession, root: str, bytes_per_batch: int = 4_000_000_000) -> DataFrame:
    """Feed items per prefix and status, kept current while history actions arrive."""
    work = work_dir(spark, "live_item_status_counts", source_key(root))
    stream = stream_table(spark, root, "item_actions", max_bytes_per_trigger=bytes_per_batch)
    return live_status_counts(stream, feed_table(spark, root), catalog_table(spark, root), work, PREFIXES)
