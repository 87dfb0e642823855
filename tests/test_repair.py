"""Misspelled item numbers, with expected rows worked out by hand."""

from __future__ import annotations

from feedstatus.operators.repair import misspelled_items
from tests.frames import catalog, feed, history


def test_misspelled_items_get_the_statuses_of_their_repaired_number(spark):
    keys = ["aa010000000123", " AA010000000123", "ＡＡ010000000123", "AA010000000123", "bb01x", "ZZ99", "", None, "cc017 "]
    rows = misspelled_items(
        feed(spark, keys),
        history(spark, [("AA01", "0000000123", 3, "A"), ("AA01", "0000000123", 3, "d "), ("BB01", "X", 2, "A")]),
        catalog(spark, [("AA010000000123", " "), ("bb01X ", "2024-01-01")])).collect()
    got = sorted((r["item_number"], r["repaired_item_number"], r["statuses"]) for r in rows)
    assert got == sorted([
        ("aa010000000123", "AA010000000123", ["Add", "Delete"]),
        (" AA010000000123", "AA010000000123", ["Add", "Delete"]),
        ("ＡＡ010000000123", "AA010000000123", ["Add", "Delete"]),
        ("bb01x", "BB01X", ["Change"]),
        ("cc017 ", "CC017", ["Add"]),
    ])
