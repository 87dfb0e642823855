"""Small input tables built by the tests, under the library's declared schemas."""

from __future__ import annotations

import datetime as dt

from feedstatus.schemas import CATALOG_ITEMS, FEED_COLUMNS, ITEM_ACTIONS, VENDOR_LINES

LOADED = dt.datetime(2024, 6, 14, 9, 0)


def feed(spark, keys, vendor="Vendor A", received=dt.datetime(2024, 6, 14, 8, 0)):
    """One feed row per key, in one file, with the other columns filled in."""
    rows = []
    for i, key in enumerate(keys):
        values = {c: None for c in FEED_COLUMNS}
        values.update(item_number=key, vendor_name=vendor, item_name=f"item {i}", sell_price=1.5 + i,
                      contract_number="C", bpa_number="B", sin="S", price_category="P",
                      sched_price=1.0, cost_price=0.5, uom="EA")
        rows.append(("f1.xlsx", i + 2, received, LOADED, *[values[c] for c in FEED_COLUMNS]))
    return spark.createDataFrame(rows, VENDOR_LINES)


def history(spark, rows):
    """rows: (project_code, item_no, day of January 2024 or None, action)."""
    out = [(pc, no, dt.datetime(2024, 1, day) if day else None, action) for pc, no, day, action in rows]
    return spark.createDataFrame(out, ITEM_ACTIONS)


def catalog(spark, rows):
    """rows: (item_number, catalog_date)."""
    out = [(key, date, None, None, dt.datetime(2024, 1, 1)) for key, date in rows]
    return spark.createDataFrame(out, CATALOG_ITEMS)
