"""Names and date renderings used in mail search, subjects and attachments.

Dates are formatted before they are spliced into text: formatting a date with
``%s`` would print its internal day count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def search_date(status_date) -> Column:
    """Date as the mailbox search writes it: ``yyyy/MM/dd``."""
    return F.date_format(_col(status_date), "yyyy/MM/dd")


def sheet_date(status_date) -> Column:
    """Date as workbooks show it: month first, ``MM-dd-yyyy``."""
    return F.date_format(_col(status_date), "MM-dd-yyyy")


def report_subject(store_name, status_date) -> Column:
    """Mail subject: ``<store> Item Add/Change/Delete Report <yyyy-MM-dd> `` (trailing space kept)."""
    return F.concat(
        _col(store_name), F.lit(" Item Add/Change/Delete Report "),
        F.date_format(_col(status_date), "yyyy-MM-dd"), F.lit(" "),
    )


def attachment_name(store_name, status_date) -> Column:
    """Workbook attachment name: ``<store>_<yyyy-MM-dd>.xlsx``, the store name unaltered."""
    return F.concat(_col(store_name), F.lit("_"), F.date_format(_col(status_date), "yyyy-MM-dd"), F.lit(".xlsx"))
