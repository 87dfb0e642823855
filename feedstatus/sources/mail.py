"""Exported mailbox messages and attachments as tables.

Messages carry their top-level parts as an array of structs; attachments carry
their bytes as base64url text keyed by (message id, attachment id).  Turning
them into one row per named attachment is a filter, an ``posexplode`` and an
equi-join; decoding is a built-in expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstatus.functions.codecs import base64_size, base64url_to_binary
from feedstatus.operators.joins import BROADCAST_ROW_LIMIT, is_small


def _since(since) -> Column:
    if isinstance(since, str):
        since = dt.date.fromisoformat(since)
    if isinstance(since, dt.date) and not isinstance(since, dt.datetime):
        since = dt.datetime.combine(since, dt.time())
    return F.lit(since).cast("timestamp_ntz")


def subject_matches(phrase: str, subject: str = "subject") -> Column:
    """The subject contains ``phrase``, case ignored; a null subject fails."""
    return F.coalesce(F.lower(F.col(subject)).contains(phrase.lower()), F.lit(False))


def filter_messages(messages: DataFrame, since, phrase: str) -> DataFrame:
    """Messages received on or after ``since`` (00:00; no upper bound) whose subject carries ``phrase``."""
    return messages.where((F.col("received_at") >= _since(since)) & subject_matches(phrase))


def named_parts(messages: DataFrame) -> DataFrame:
    """One row per top-level part with a non-empty file name.

    A null payload, null parts or an empty part list give no rows; nested parts
    are not searched and the extension is not checked.
    """
    parts = messages.select(
        "message_id", "received_at", F.posexplode("payload.parts").alias("part_pos", "part")
    )
    parts = parts.where(F.col("part.filename").isNotNull() & (F.col("part.filename") != ""))
    return parts.select(
        "message_id",
        "received_at",
        F.col("part_pos").cast("int").alias("part_pos"),
        F.col("part.filename").alias("filename"),
        F.col("part.mimeType").alias("mime_type"),
        F.col("part.body.attachmentId").alias("attachment_id"),
    )


def decoded_attachments(attachments: DataFrame) -> DataFrame:
    """One row per distinct (message id, attachment id) with decoded bytes and a size check.

    Repeated export rows are copies and count once; the de-duplication is a
    grouped aggregate, so copies collapse before the shuffle.
    """
    distinct = attachments.groupBy("message_id", "attachment_id").agg(
        F.first("data").alias("data"), F.first("size").alias("size")
    )
    content = base64url_to_binary("data")
    return distinct.select(
        "message_id", "attachment_id", content.alias("content"),
        (F.length(content) == F.col("size")).alias("size_ok"),
    )


def size_mismatches(exports: DataFrame, messages: DataFrame) -> DataFrame:
    """Exports whose data decodes to another length than the stated size, with their message if it is known.

    Sizes are compared where the exports are read, so only the mismatches, without their data, are joined.
    """
    sized = exports.select(
        "export_id", "message_id", "attachment_id", "exported_at", "size", base64_size("data").alias("decoded_size"))
    wrong = sized.where(F.col("size") != F.col("decoded_size"))
    return wrong.withColumn("missing_bytes", F.col("size") - F.col("decoded_size")).join(
        messages.select("message_id", "received_at", "sender", "subject"), "message_id", "left")


def extract_attachments(
    messages: DataFrame,
    attachments: DataFrame,
    since,
    phrase: str,
    with_content: bool = True,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """One row per named part of a passing message that has its attachment payload.

    Columns: ``message_id, received_at, part_pos, filename, attachment_id`` and,
    with ``with_content``, the decoded ``content``.  Parts without an id or a
    payload give no row.  The parts of the window are the small side: once
    their number is measured they are broadcast, so the attachment table is
    read once and never shuffled.
    """
    parts = named_parts(filter_messages(messages, since, phrase)).where(F.col("attachment_id").isNotNull())
    parts = parts.select("message_id", "received_at", "part_pos", "filename", "attachment_id")
    payload_cols = ["message_id", "attachment_id"] + (["data"] if with_content else [])
    payloads = attachments.select(*payload_cols)
    side = F.broadcast(parts) if is_small(parts, broadcast_limit) else parts
    joined = payloads.join(side, ["message_id", "attachment_id"], "inner")
    # Repeated export rows of one payload are copies: keep one per part.
    joined = joined.dropDuplicates(["message_id", "part_pos"])
    cols = [F.col(c) for c in ("message_id", "received_at", "part_pos", "filename", "attachment_id")]
    if with_content:
        cols.append(base64url_to_binary("data").alias("content"))
    return joined.select(*cols)


def latest_per_filename(extracted: DataFrame) -> DataFrame:
    """For each exact file name, the copy received last (ties: greater message id, then part).

    A grouped ``max_by`` rather than a window, so a name delivered very often
    is reduced map-side.
    """
    order = F.struct("received_at", "message_id", "part_pos")
    best = extracted.groupBy("filename").agg(
        F.max_by(F.struct("message_id", "part_pos", "received_at", "attachment_id"), order).alias("b")
    )
    return best.select(
        "filename",
        F.col("b.message_id").alias("message_id"),
        F.col("b.part_pos").alias("part_pos"),
        F.col("b.received_at").alias("received_at"),
        F.col("b.attachment_id").alias("attachment_id"),
    )


def repeated_deliveries(messages: DataFrame, phrase: str) -> DataFrame:
    """File names attached to two or more feed messages, whatever their dates."""
    parts = named_parts(messages.where(subject_matches(phrase)))
    per_message = parts.groupBy("filename", "message_id").agg(F.first("received_at").alias("received_at"))
    out = per_message.groupBy("filename").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return out.where(F.col("messages") >= 2)
