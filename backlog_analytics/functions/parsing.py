"""Strict parsers for extract text: dates and plain decimal numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year with hyphens, one- or two-digit day and month, four-digit year.
DATE_TEXT = r"^\d{1,2}-\d{1,2}-\d{4}$"
# A plain decimal: optional sign, digits with an optional fraction, optional exponent.
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """A real calendar date from ``d-M-yyyy`` text (padding optional), else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "d-M-yyyy"))


def parse_number(c: Column | str) -> Column:
    """A double from plain decimal text, else null (commas, units, infinities rejected)."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))
