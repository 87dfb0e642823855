"""Message filtering, part unnesting and attachment extraction."""

from __future__ import annotations

import base64
import datetime as dt

from feedstatus.schemas import MAIL_ATTACHMENTS, MAIL_MESSAGES
from feedstatus.sources.mail import (
    decoded_attachments,
    extract_attachments,
    filter_messages,
    latest_per_filename,
    named_parts,
    repeated_deliveries,
)

BODY = ("0", "text/html", "", ("", 10))


def part(i, name, att):
    return (str(i), "application/octet-stream", name, (att, 0))


def messages(spark):
    # Messages, subjects and payloads are made up for the test.
    rows = [
        ("m1", "t", dt.datetime(2024, 6, 14, 0, 0), "s", "RE: ITEM FEED ADDS/UPDATES - x", ([BODY, part(1, "a.xlsx", "A1")],)),
        ("m2", "t", dt.datetime(2024, 6, 15), "s", "[EXT] Item Feed Adds/Updates", ([BODY, part(1, "a.xlsx", "A2")],)),
        ("m3", "t", dt.datetime(2024, 6, 16), "s", "Item Feed Adds / Updates", ([part(0, "b.xlsx", "B1")],)),
        ("m4", "t", dt.datetime(2024, 6, 13, 23, 59), "s", "Item Feed Adds/Updates", ([part(0, "c.xlsx", "C1")],)),
        ("m5", "t", dt.datetime(2024, 6, 16), "s", None, ([part(0, "d.xlsx", "D1")],)),
        ("m6", "t", dt.datetime(2024, 6, 16), "s", "item feed adds/updates", None),
        ("m7", "t", dt.datetime(2024, 6, 16), "s", "item feed adds/updates", ([],)),
        ("m8", "t", dt.datetime(2024, 6, 16), "s", "item feed adds/updates", ([part(0, "e.xlsx", None), part(1, "f.xlsx", "F1")],)),
    ]
    return spark.createDataFrame(rows, MAIL_MESSAGES)


def attachments(spark):
    enc = lambda b: base64.urlsafe_b64encode(b).decode()
    rows = [("m1", "A1", 3, enc(b"\xfb\xff\xbf")), ("m1", "A1", 3, enc(b"\xfb\xff\xbf")),
            ("m2", "A2", 2, enc(b"hi")), ("m3", "B1", 1, enc(b"x")), ("m4", "C1", 1, enc(b"y")),
            ("m8", "F1", 5, enc(b"wrong"[:4]))]
    return spark.createDataFrame(rows, MAIL_ATTACHMENTS)


def test_filter(spark):
    got = {r["message_id"] for r in filter_messages(messages(spark), dt.date(2024, 6, 14), "Item Feed Adds/Updates").collect()}
    assert got == {"m1", "m2", "m6", "m7", "m8"}


def test_named_parts(spark):
    rows = named_parts(messages(spark)).collect()
    got = sorted((r["message_id"], r["part_pos"], r["filename"], r["attachment_id"]) for r in rows)
    assert ("m1", 1, "a.xlsx", "A1") in got and ("m8", 0, "e.xlsx", None) in got
    assert not [g for g in got if g[0] in ("m6", "m7")]
    assert len(got) == 7


def test_decode_and_extract(spark):
    decoded = {(r["message_id"], r["attachment_id"]): r for r in decoded_attachments(attachments(spark)).collect()}
    assert len(decoded) == 5
    assert bytes(decoded[("m1", "A1")]["content"]) == b"\xfb\xff\xbf" and decoded[("m1", "A1")]["size_ok"]
    assert not decoded[("m8", "F1")]["size_ok"]
    out = extract_attachments(messages(spark), attachments(spark), dt.date(2024, 6, 14), "Item Feed Adds/Updates")
    got = sorted((r["message_id"], r["part_pos"], bytes(r["content"])) for r in out.collect())
    assert got == [("m1", 1, b"\xfb\xff\xbf"), ("m2", 1, b"hi"), ("m8", 1, b"wron")]


def test_same_name_kept_and_latest_wins(spark):
    out = extract_attachments(messages(spark), attachments(spark), dt.date(2024, 1, 1), "Item Feed Adds/Updates",
                              with_content=False)
    assert sorted(r["message_id"] for r in out.where("filename = 'a.xlsx'").collect()) == ["m1", "m2"]
    latest = {r["filename"]: r["message_id"] for r in latest_per_filename(out).collect()}
    assert latest["a.xlsx"] == "m2"
    repeated = repeated_deliveries(messages(spark), "Item Feed Adds/Updates").collect()
    assert [(r["filename"], r["messages"]) for r in repeated] == [("a.xlsx", 2)]
