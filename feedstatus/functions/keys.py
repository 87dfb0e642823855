"""Item keys: prefixes, the allow-list and collation-style match keys.

Two kinds of equality meet in this job.  Prefixes and the report merge compare
item numbers exactly, as stored.  History and catalog lookups compare them the
way a case-insensitive database collation does: trailing spaces are ignored and
case is folded.  Both are kept side by side (``item_number`` and ``match_key``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prefixes whose items are classified by default.
DEFAULT_ALLOWED_PREFIXES = ("AA01", "AA02", "BB01", "CC01", "DD01", "DD02", "EE01", "FF01")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_of(item_number) -> Column:
    """First 4 characters as stored; a shorter key is returned whole, null stays null."""
    return F.substring(_col(item_number), 1, 4)


def is_allowed(item_number, prefixes=DEFAULT_ALLOWED_PREFIXES) -> Column:
    """Exact, case-sensitive allow-list test of the prefix; false for a null key."""
    return F.coalesce(prefix_of(item_number).isin(list(prefixes)), F.lit(False))


def match_key(value, case_sensitive: bool = False) -> Column:
    """Comparable form of a key: trailing spaces removed, then upper-cased."""
    trimmed = F.rtrim(_col(value))
    return trimmed if case_sensitive else F.upper(trimmed)


def history_match_key(project_code="project_code", item_no="item_no", case_sensitive: bool = False) -> Column:
    """Full item key of a history row: project code then item number, null read as empty.

    Null only when both parts are null.
    """
    pc, no = _col(project_code), _col(item_no)
    joined = F.concat(F.coalesce(pc, F.lit("")), F.coalesce(no, F.lit("")))
    return F.when(pc.isNull() & no.isNull(), F.lit(None).cast("string")).otherwise(
        match_key(joined, case_sensitive)
    )


def action_code(action="action") -> Column:
    """Action code as the classification reads it: trailing spaces removed, upper-cased."""
    return F.upper(F.rtrim(_col(action)))


# The date a database stores when an empty string is written to a date column.
EMPTY_DATE = "1900-01-01"


def is_listed(catalog_date="catalog_date", typed_as_date: bool = False) -> Column:
    """A catalog date counts as set when it is non-null and not blank.

    For text, any non-blank value counts, including ``1900-01-01``.  For a
    column typed as a date or timestamp (``typed_as_date``), blank was stored as
    that empty-date value, so it counts as not set.
    """
    c = _col(catalog_date)
    if typed_as_date:
        return F.coalesce(F.to_date(c) != F.lit(EMPTY_DATE).cast("date"), F.lit(False))
    return F.coalesce(F.trim(c) != F.lit(""), F.lit(False))
