"""Declared schemas, column lists and display headers.

Inputs are always read against these schemas, so item keys stay text even when
a source would infer numbers, and a missing or renamed column fails loudly.
"""

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 14 columns every vendor feed must carry, in snake_case, with their types.
FEED_FIELDS = [
    ("item_number", S), ("vendor_name", S), ("item_name", S), ("mfr_name", S),
    ("part_number", S), ("uom", S), ("vendor_part_number", S), ("sell_price", D),
    ("contract_number", S), ("bpa_number", S), ("sin", S), ("price_category", S),
    ("sched_price", D), ("cost_price", D),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]

# The sheet headers of those 14 columns, in the same order.
FEED_HEADERS = [
    "Item Number", "Vendor Name", "Item Name", "Mfr Name", "Part Number", "UOM",
    "Vendor Part Number", "Sell Price", "Contract Number", "BPA Number", "SIN",
    "Price Category", "Sched Price", "Cost Price",
]
HEADER_TO_COLUMN = dict(zip(FEED_HEADERS, FEED_COLUMNS))
PRICE_COLUMNS = {"sell_price", "sched_price", "cost_price"}

# Feed columns that are required on input but left out of every report.
DROPPED_COLUMNS = ["contract_number", "bpa_number", "sin", "price_category", "sched_price", "cost_price"]

# Report columns in report order; the workbook sink shows them under REPORT_HEADERS.
REPORT_COLUMNS = [
    "prefix", "status_date", "vendor_name", "status", "item_number", "item_name",
    "mfr_name", "part_number", "uom", "vendor_part_number", "sell_price",
]
REPORT_HEADERS = [
    "Edd Prefix", "Status Date", "Vendor Name", "Item Add or Change", "Item Number",
    "Item Name", "Mfr Name", "Part Number", "UOM", "Vendor Part Number", "Sell Price",
]

VENDOR_LINES = _struct(
    ("file_name", S), ("row_pos", L), ("received_at", TS), ("loaded_at", TS), *FEED_FIELDS,
)
ITEM_ACTIONS = _struct(("project_code", S), ("item_no", S), ("process_date", TS), ("action", S))
CATALOG_ITEMS = _struct(
    ("item_number", S), ("catalog_date", S), ("catalog_desc", S), ("list_price", D), ("updated_at", TS),
)
MESSAGE_PART = _struct(
    ("partId", S), ("mimeType", S), ("filename", S),
    ("body", _struct(("attachmentId", S), ("size", L))),
)
MAIL_MESSAGES = _struct(
    ("message_id", S), ("thread_id", S), ("received_at", TS), ("sender", S), ("subject", S),
    ("payload", _struct(("parts", T.ArrayType(MESSAGE_PART, True)))),
)
MAIL_ATTACHMENTS = _struct(("message_id", S), ("attachment_id", S), ("size", L), ("data", S))
ATTACHMENT_EXPORTS = _struct(
    ("export_id", L), ("message_id", S), ("attachment_id", S), ("exported_at", TS), ("size", L), ("data", S),
)
ROUTE_CONFIGS = _struct(("config_id", L), ("config_name", S), ("saved_at", TS), ("body", S))

TABLE_SCHEMAS = {
    "vendor_lines": VENDOR_LINES,
    "item_actions": ITEM_ACTIONS,
    "catalog_items": CATALOG_ITEMS,
    "mail_messages": MAIL_MESSAGES,
    "mail_attachments": MAIL_ATTACHMENTS,
    "attachment_exports": ATTACHMENT_EXPORTS,
    "route_configs": ROUTE_CONFIGS,
}

# The routing configuration document: a list of stores, each with an enabled
# flag, an ordered list of {vendor label: prefix} objects and a distribution list.
ROUTE_DOCUMENT = T.StructType([
    T.StructField("stores", T.ArrayType(T.StructType([
        T.StructField("name", S),
        T.StructField("process", T.BooleanType()),
        T.StructField("vendorname4plprefix", T.ArrayType(T.MapType(S, S))),
        T.StructField("distributionList", _struct(
            ("to", S), ("cc", S), ("from_replyTo", S), ("emailbody", S),
        )),
    ]))),
])
