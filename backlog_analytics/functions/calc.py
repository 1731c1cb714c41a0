"""Exact ratios, percentage changes and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, scale: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` in decimal arithmetic, rounded half away from zero.

    Null when the denominator is 0 or null. Returned as a double. Decimal maths
    keeps ties exact (201 / 200 is 1.01), which binary doubles do not.
    """
    n = _col(num).cast("decimal(20,0)")
    if factor != 1:
        n = n * F.lit(factor).cast(f"decimal({len(str(abs(factor)))},0)")
    d = _col(den).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), scale).cast("double")


def pct_change(curr: Column | str, prev: Column | str, scale: int = 2) -> Column:
    """``100 * (curr - prev) / prev`` to ``scale`` places; null when prev is null or 0."""
    c, p = _col(curr), _col(prev)
    return ratio(c - p, F.nullif(p, F.lit(0)), scale=scale, factor=100)


def calendar_features(df: DataFrame, date_col: str = "archive_date") -> DataFrame:
    """Add ``year``, ``month``, ``month_name`` (``Mar``) and ``year_month`` (``2021-03``)."""
    d = F.col(date_col)
    return (df.withColumn("year", F.year(d).cast("int"))
              .withColumn("month", F.month(d).cast("int"))
              .withColumn("month_name", F.date_format(d, "MMM"))
              .withColumn("year_month", F.date_format(d, "yyyy-MM")))
