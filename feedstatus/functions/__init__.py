"""Column expressions shared by every job; all are built-in Spark expressions."""
from feedstatus.functions.dates import as_date, lookback_date, next_working_day, weekday, working_days
from feedstatus.functions.keys import (
    DEFAULT_ALLOWED_PREFIXES,
    action_code,
    history_match_key,
    is_allowed,
    is_listed,
    match_key,
    prefix_of,
)
from feedstatus.functions.naming import attachment_name, report_subject, search_date, sheet_date

__all__ = [
    "DEFAULT_ALLOWED_PREFIXES", "action_code", "as_date", "attachment_name",
    "history_match_key", "is_allowed", "is_listed", "lookback_date", "match_key",
    "next_working_day", "prefix_of", "report_subject", "search_date",
    "sheet_date", "weekday", "working_days",
]
