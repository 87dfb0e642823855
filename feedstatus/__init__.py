"""feedstatus: item-feed change classification and report routing on Spark.

Vendors send item lines, either as mailed workbooks or as rows landed in a
table.  Each distinct item number is labelled ``Add``, ``Change`` or
``Delete`` from an action history and the current catalog; the resulting
report is routed to stores by the item number's 4-character prefix, written as
one workbook per store and announced through an outbox table.

Every step is a function from DataFrames to DataFrames, so it composes into
batch jobs (``feedstatus.plans``) and incremental jobs
(``feedstatus.streaming``) alike.
"""

from feedstatus.operators.classify import classify_changes, latest_actions, status_basis
from feedstatus.operators.ordering import number_within
from feedstatus.operators.report import build_report, union_feeds
from feedstatus.operators.routing import compose_outbox, prefix_coverage, route_report
from feedstatus.sinks.workbooks import export_store_workbooks
from feedstatus.sources.mail import extract_attachments, filter_messages
from feedstatus.sources.routes import parse_routes, parse_stores

__all__ = [
    "build_report", "classify_changes", "compose_outbox", "export_store_workbooks", "extract_attachments",
    "filter_messages", "latest_actions", "number_within", "parse_routes", "parse_stores", "prefix_coverage",
    "route_report", "status_basis", "union_feeds",
]
