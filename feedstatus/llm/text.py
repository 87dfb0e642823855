"""Column expressions shared by the text operators.

A *word* is a maximal run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x09-\x0D ]+"), "")


def trimmed(text: Column) -> Column:
    """The text without white space at its ends."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def lines(text: Column) -> Column:
    """The text cut at line feeds; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")
