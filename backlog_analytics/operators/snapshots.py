"""Snapshot selection: latest, a year earlier, latest calendar year, cohorts.

All selections compare against a scalar subquery (the maximum date or year),
so Catalyst pushes the comparison into the scan as a data filter and, on a
table partitioned by ``archive_date``, as a partition filter.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_COHORT = {"age_profile": ["65+"], "time_bands": ["12-15 Months", "15-18 Months", "18+ Months"]}
# Spark's ICU collation that ignores letter case and accents, as the text
# columns of the original waiting-list database compared.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def max_date(f: DataFrame, date_col: str = "archive_date") -> Column:
    """The table's maximum date as a scalar-subquery column."""
    return f.select(F.max(date_col)).scalar()


def latest_snapshot(f: DataFrame, date_col: str = "archive_date") -> DataFrame:
    """Rows whose date equals the maximum date of the whole table."""
    return f.where(F.col(date_col) == max_date(f, date_col))


def prior_year_snapshot(f: DataFrame, date_col: str = "archive_date") -> DataFrame:
    """Rows dated exactly twelve calendar months before the maximum date.

    ``add_months`` keeps the day number and clamps to the month end, so
    2021-02-28 looks for 2020-02-28 only; a nearby date does not count.
    """
    target = f.select(F.add_months(F.max(date_col), -12)).scalar()
    return f.where(F.col(date_col) == target)


def latest_year(f: DataFrame, offset: int = 0, year_col: str = "year") -> DataFrame:
    """Rows of the maximum calendar year minus ``offset`` (may be empty)."""
    target = f.select(F.max(year_col) - F.lit(offset)).scalar()
    return f.where(F.col(year_col) == target)


def filter_cohort(f: DataFrame, values: Mapping[str, Sequence] | None = None,
                  collation: str | None = None) -> DataFrame:
    """Rows whose value in every listed column is one of that column's allowed values.

    Exact comparison by default; null never matches; an empty mapping keeps
    every row. With ``collation`` (for example :data:`CASE_ACCENT_INSENSITIVE`)
    text columns compare under that Spark collation, so a slicer value typed
    in another letter case or without accents still matches. Collated
    comparisons stay inside the JVM and whole-stage code generation, but the
    Parquet reader cannot evaluate them, so they filter after the scan rather
    than in it.
    """
    values = DEFAULT_COHORT if values is None else values
    text = {fld.name for fld in f.schema.fields if isinstance(fld.dataType, T.StringType)}

    def compared(c: str) -> Column:
        return F.collate(c, collation) if collation and c in text else F.col(c)

    conds = [compared(c).isin(*allowed) for c, allowed in values.items()]
    if not conds:
        return f
    return f.where(reduce(lambda a, b: a & b, conds))


FACT_COLUMNS_SQL = ("id, archive_date, case_type, specialty_name, age_profile, time_bands, total, "
                    "specialty_group, year, month")
LATEST_SNAPSHOT_ROWS_SQL = f"""
SELECT {FACT_COLUMNS_SQL} FROM waitlist_fact
WHERE archive_date = (SELECT max(archive_date) FROM waitlist_fact)
"""
PRIOR_YEAR_SNAPSHOT_ROWS_SQL = f"""
SELECT {FACT_COLUMNS_SQL} FROM waitlist_fact
WHERE archive_date = CAST((SELECT max(archive_date) FROM waitlist_fact) - INTERVAL 12 MONTH AS DATE)
"""
LATEST_YEAR_ROWS_SQL = f"""
SELECT {FACT_COLUMNS_SQL} FROM waitlist_fact
WHERE year = (SELECT max(year) FROM waitlist_fact)
"""
ELDERLY_LONG_BAND_COHORT_SQL = f"""
SELECT {FACT_COLUMNS_SQL} FROM waitlist_fact
WHERE age_profile IN ('65+') AND time_bands IN ('12-15 Months', '15-18 Months', '18+ Months')
"""
ELDERLY_LONG_BAND_COHORT_CASE_INSENSITIVE_SQL = f"""
SELECT {FACT_COLUMNS_SQL} FROM waitlist_fact
WHERE age_profile COLLATE NOCASE.NOACCENT IN ('65+')
  AND time_bands COLLATE NOCASE.NOACCENT IN ('12-15 Months', '15-18 Months', '18+ Months')
"""
