"""Breakdowns by waiting-time band, age bracket and case type.

Current-state figures use the latest snapshot (a scalar-subquery filter);
trends group over all snapshots. Shares within a parent use a window over
the aggregated rows, which are bounded by the label vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog_analytics.functions import band_order, band_sort_key, ratio
from backlog_analytics.operators.kpis import share_of_all
from backlog_analytics.operators.snapshots import filter_cohort, latest_snapshot
from backlog_analytics.operators.sqltext import BAND_RANK_SQL, LATEST, ratio_sql

LONG_WAIT_BAND = "18+ Months"
ELDERLY_BANDS = ["12-15 Months", "15-18 Months", "18+ Months"]


def band_share(f: DataFrame) -> DataFrame:
    """Latest total and share per band label, unrecognised labels kept at rank 99."""
    return (latest_snapshot(f).groupBy("time_bands").agg(F.sum("total").alias("total_patients"))
            .select("time_bands", band_sort_key("time_bands").alias("band_order"), "total_patients",
                    share_of_all("total_patients").alias("pct_share")))


def long_wait_trend(f: DataFrame, band: str = LONG_WAIT_BAND) -> DataFrame:
    """Patients in the longest band at each snapshot; dates without such rows are absent."""
    return (f.where(F.col("time_bands") == band).groupBy("archive_date")
             .agg(F.sum("total").alias("long_wait_patients")))


def age_share(f: DataFrame) -> DataFrame:
    """Latest total and share per age bracket, ``Unknown`` included."""
    return (latest_snapshot(f).groupBy("age_profile").agg(F.sum("total").alias("total_patients"))
            .withColumn("pct_share", share_of_all("total_patients")))


def age_by_band(f: DataFrame) -> DataFrame:
    """Latest cross-tab of age bracket by band, in long form."""
    return (latest_snapshot(f).groupBy("age_profile", "time_bands").agg(F.sum("total").alias("total_patients"))
            .select("age_profile", "time_bands", band_sort_key("time_bands").alias("band_order"),
                    "total_patients"))


def elderly_long_waits(f: DataFrame, age: str = "65+", bands: list[str] | None = None) -> DataFrame:
    """Patients of one age bracket in the bands from twelve months up, per date and band."""
    cohort = filter_cohort(f, {"age_profile": [age], "time_bands": bands or ELDERLY_BANDS})
    return cohort.groupBy("archive_date", "time_bands").agg(F.sum("total").alias("elderly_patients"))


def age_trend(f: DataFrame) -> DataFrame:
    """Summed patients per snapshot date and age bracket."""
    return f.groupBy("archive_date", "age_profile").agg(F.sum("total").alias("total_patients"))


def latest_case_type_split(f: DataFrame) -> DataFrame:
    """Latest total per case type with a one-decimal share of the kept rows (null types dropped)."""
    return (latest_snapshot(f).where(F.col("case_type").isNotNull())
            .groupBy("case_type").agg(F.sum("total").alias("total_patients"))
            .withColumn("pct_share", share_of_all("total_patients", scale=1)))


def known_band_totals(f: DataFrame) -> DataFrame:
    """Latest total per recognised band (and ``Unknown``) with its rank; other labels dropped."""
    ranked = latest_snapshot(f).withColumn("time_band_order", band_order("time_bands"))
    return (ranked.where(F.col("time_band_order").isNotNull())
            .groupBy("time_bands", "time_band_order").agg(F.sum("total").alias("total_patients")))


def case_type_trend(f: DataFrame) -> DataFrame:
    """One dated series per case type; null dates and types dropped, gaps left absent."""
    return (f.where(F.col("archive_date").isNotNull() & F.col("case_type").isNotNull())
             .groupBy("archive_date", "case_type").agg(F.sum("total").alias("total_patients")))


def band_share_by_case_type(f: DataFrame) -> DataFrame:
    """Latest band mix within each case type: total and share of that type's latest total."""
    per_type = Window.partitionBy("case_type")
    return (latest_snapshot(f).groupBy("case_type", "time_bands").agg(F.sum("total").alias("total_patients"))
            .select("case_type", "time_bands", band_sort_key("time_bands").alias("band_order"), "total_patients",
                    ratio(F.col("total_patients"), F.sum("total_patients").over(per_type), factor=100)
                    .alias("pct_within_case_type")))


def long_wait_share_by_age(f: DataFrame, band: str = LONG_WAIT_BAND) -> DataFrame:
    """Share of each age bracket, and of everyone, in the longest band at the latest snapshot.

    A rollup over the bracket gives the per-bracket rows and the overall row in
    one aggregation; ``is_overall`` separates the overall row from a bracket
    whose label is null.
    """
    return (latest_snapshot(f).rollup("age_profile")
            .agg(F.sum(F.when(F.col("time_bands") == band, F.col("total")).otherwise(F.lit(0)))
                 .alias("long_wait_patients"),
                 F.sum("total").alias("total_patients"),
                 (F.grouping("age_profile") == 1).alias("is_overall"))
            .select("age_profile", "is_overall", "long_wait_patients", "total_patients",
                    ratio("long_wait_patients", "total_patients", factor=100).alias("pct_long_wait")))


BAND_SHARE_SQL = f"""
SELECT time_bands, {BAND_RANK_SQL} AS band_order, CAST(sum(total) AS BIGINT) AS total_patients,
       {ratio_sql('sum(total)', f'(SELECT sum(total) FROM waitlist_fact WHERE archive_date = {LATEST})', factor=100)}
         AS pct_share
FROM waitlist_fact WHERE archive_date = {LATEST} GROUP BY time_bands
"""
LONG_WAIT_TREND_SQL = """
SELECT archive_date, CAST(sum(total) AS BIGINT) AS long_wait_patients
FROM waitlist_fact WHERE time_bands = '18+ Months' GROUP BY archive_date
"""
AGE_SHARE_SQL = f"""
SELECT age_profile, CAST(sum(total) AS BIGINT) AS total_patients,
       {ratio_sql('sum(total)', f'(SELECT sum(total) FROM waitlist_fact WHERE archive_date = {LATEST})', factor=100)}
         AS pct_share
FROM waitlist_fact WHERE archive_date = {LATEST} GROUP BY age_profile
"""
AGE_BY_BAND_SQL = f"""
SELECT age_profile, time_bands, {BAND_RANK_SQL} AS band_order, CAST(sum(total) AS BIGINT) AS total_patients
FROM waitlist_fact WHERE archive_date = {LATEST} GROUP BY age_profile, time_bands
"""
ELDERLY_LONG_WAITS_SQL = """
SELECT archive_date, time_bands, CAST(sum(total) AS BIGINT) AS elderly_patients
FROM waitlist_fact
WHERE age_profile = '65+' AND time_bands IN ('12-15 Months', '15-18 Months', '18+ Months')
GROUP BY archive_date, time_bands
"""
AGE_TREND_SQL = """
SELECT archive_date, age_profile, CAST(sum(total) AS BIGINT) AS total_patients
FROM waitlist_fact GROUP BY archive_date, age_profile
"""
LATEST_CASE_TYPE_SPLIT_SQL = f"""
SELECT case_type, CAST(sum(total) AS BIGINT) AS total_patients,
       {ratio_sql('sum(total)', f'(SELECT sum(total) FROM waitlist_fact WHERE archive_date = {LATEST} AND case_type IS NOT NULL)', scale=1, factor=100)}
         AS pct_share
FROM waitlist_fact WHERE archive_date = {LATEST} AND case_type IS NOT NULL GROUP BY case_type
"""
KNOWN_BAND_TOTALS_SQL = f"""
SELECT time_bands, CAST(CASE WHEN time_bands = 'Unknown' THEN 99 ELSE {BAND_RANK_SQL} END AS INTEGER) AS time_band_order,
       CAST(sum(total) AS BIGINT) AS total_patients
FROM waitlist_fact
WHERE archive_date = {LATEST}
  AND time_bands IN ('0-3 Months', '3-6 Months', '6-9 Months', '9-12 Months', '12-15 Months', '15-18 Months',
                     '18+ Months', 'Unknown')
GROUP BY time_bands
"""
CASE_TYPE_TREND_SQL = """
SELECT archive_date, case_type, CAST(sum(total) AS BIGINT) AS total_patients
FROM waitlist_fact WHERE archive_date IS NOT NULL AND case_type IS NOT NULL GROUP BY archive_date, case_type
"""
BAND_SHARE_BY_CASE_TYPE_SQL = f"""
SELECT case_type, time_bands, {BAND_RANK_SQL} AS band_order, total_patients,
       {ratio_sql('total_patients', 'sum(total_patients) OVER (PARTITION BY case_type)', factor=100)}
         AS pct_within_case_type
FROM (SELECT case_type, time_bands, CAST(sum(total) AS BIGINT) AS total_patients
      FROM waitlist_fact WHERE archive_date = {LATEST} GROUP BY case_type, time_bands)
"""
LONG_WAIT_SHARE_BY_AGE_SQL = f"""
SELECT age_profile, grouping(age_profile) = 1 AS is_overall,
       CAST(sum(CASE WHEN time_bands = '18+ Months' THEN total ELSE 0 END) AS BIGINT) AS long_wait_patients,
       CAST(sum(total) AS BIGINT) AS total_patients,
       {ratio_sql("sum(CASE WHEN time_bands = '18+ Months' THEN total ELSE 0 END)", 'sum(total)', factor=100)}
         AS pct_long_wait
FROM waitlist_fact WHERE archive_date = {LATEST}
GROUP BY ROLLUP (age_profile)
"""
