"""The figures of the dashboard's executive page, all from one pass over the loaded fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_analytics.functions import pct_change, ratio
from backlog_analytics.operators.loading import CONFORM_FACT_LOAD_SQL
from backlog_analytics.operators.snapshots import max_date
from backlog_analytics.operators.sqltext import pct_change_sql, ratio_sql

#: Tiles that break the latest snapshot down, with their column.
BREAKDOWNS = {"case_type": "case_type", "specialty": "specialty_name", "time_band": "time_bands"}


def dashboard_tiles(fact: DataFrame) -> DataFrame:
    """``tile``, archive_date, member, total_patients and pct.

    'latest' is the latest snapshot with its change against the one twelve calendar months before, 'previous_year' that
    one. 'case_type', 'specialty' and 'time_band' share the latest out among all their labels, so each adds up to its
    total. 'trend' holds every snapshot's case types.
    """
    latest = max_date(fact)
    year_before = F.add_months(latest, -12)
    date = F.col("archive_date")

    def tile(name: str, member: Column, shown: Column = F.lit(True)) -> Column:
        return F.when(shown, F.struct(F.lit(name).alias("tile"), member.cast("string").alias("member")))

    tiles = [tile("trend", F.col("case_type")), tile("latest", F.lit(None), date == latest),
             tile("previous_year", F.lit(None), date == year_before),
             *(tile(name, F.col(column), date == latest) for name, column in BREAKDOWNS.items())]
    figures = (fact.groupBy("archive_date", *BREAKDOWNS.values()).agg(F.sum("total").alias("total"))  # few rows go on
                   .withColumn("it", F.explode(F.array_compact(F.array(*tiles))))
                   .groupBy("it.tile", "archive_date", "it.member").agg(F.sum("total").alias("total_patients")))
    total_on = lambda day: fact.where(date == day).select(F.sum("total")).scalar()
    now, before = total_on(latest), total_on(year_before)
    pct = (F.when(F.col("tile") == "latest", pct_change(now, before))
            .when(F.col("tile").isin(list(BREAKDOWNS)), ratio("total_patients", F.nullif(now, F.lit(0)), factor=100)))
    return figures.withColumn("pct", pct)


_BREAKDOWNS_SQL = "".join(f"""
UNION ALL SELECT '{name}', archive_date, {column}, sum(total), {ratio_sql('sum(total)', 'any_value(now)', factor=100)}
          FROM loaded, ends WHERE archive_date = d GROUP BY archive_date, {column}""" for name, column in BREAKDOWNS.items())
DASHBOARD_REFRESH_SQL = f"""
WITH loaded AS (SELECT * FROM ({CONFORM_FACT_LOAD_SQL}) WHERE reject_reason IS NULL),
days AS (SELECT max(archive_date) AS d, CAST(max(archive_date) - INTERVAL 1 YEAR AS DATE) AS p FROM loaded),
ends AS (SELECT d, p, (SELECT sum(total) FROM loaded WHERE archive_date = d) AS now,
                (SELECT sum(total) FROM loaded WHERE archive_date = p) AS before FROM days),
tiles AS (
SELECT 'latest' AS tile, d AS archive_date, NULL AS member, now AS total_patients, {pct_change_sql('now', 'before')} AS pct FROM ends
UNION ALL SELECT 'previous_year', p, NULL, before, NULL FROM ends WHERE before IS NOT NULL
UNION ALL SELECT 'trend', archive_date, case_type, sum(total), NULL FROM loaded GROUP BY archive_date, case_type{_BREAKDOWNS_SQL})
SELECT tile, archive_date, member, CAST(total_patients AS BIGINT) AS total_patients, pct FROM tiles WHERE archive_date IS NOT NULL
"""
