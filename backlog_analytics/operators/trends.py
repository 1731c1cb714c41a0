"""Trends over time: running totals, year-over-year and growth.

Every series is aggregated first (to dates, years or months), so the windows
that follow run over a few hundred rows per partition, never over raw rows.
``lag`` compares with the previous period *present*, not the calendar
predecessor: with 2019 missing, 2020 is compared with 2018.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog_analytics.functions import pct_change, ratio
from backlog_analytics.operators.kpis import _ranked_top
from backlog_analytics.operators.sqltext import pct_change_sql, ratio_sql


def running_total(f: DataFrame) -> DataFrame:
    """Total per snapshot date and its cumulative sum over dates."""
    upto = Window.orderBy("archive_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (f.groupBy("archive_date").agg(F.sum("total").alias("monthly_total"))
             .withColumn("running_total", F.sum("monthly_total").over(upto)))


def lower_median(col: str = "total") -> "F.Column":
    """Value at zero-based position floor((n - 1) / 2) of the sorted values (exact)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def avg_and_median(f: DataFrame) -> DataFrame:
    """Row mean and exact lower median of total per case type.

    The lower median is ``percentile_disc(0.5)``: an exact aggregate whose
    partial buffers are value counts, so no raw-row window or global sort.
    """
    return (f.groupBy("case_type")
             .agg(F.sum("total").alias("_sum"), F.count(F.lit(1)).alias("_rows"),
                  lower_median("total").alias("_median"))
             .select("case_type", ratio("_sum", "_rows").alias("avg_wait_list"),
                     F.col("_median").cast("bigint").alias("approx_median")))


def yoy_change(f: DataFrame) -> DataFrame:
    """Each year's total against the previous year present."""
    by_year = Window.orderBy("year")
    return (f.groupBy("year").agg(F.sum("total").alias("total_wait_list"))
             .withColumn("prev_year_total", F.lag("total_wait_list").over(by_year))
             .withColumn("yoy_change", F.col("total_wait_list") - F.col("prev_year_total"))
             .withColumn("yoy_pct_change", pct_change("total_wait_list", "prev_year_total")))


def same_month_yoy(f: DataFrame) -> DataFrame:
    """Each calendar month's total against the same month in the previous year present."""
    same_month = Window.partitionBy("month").orderBy("year")
    return (f.groupBy("month", "year").agg(F.sum("total").alias("monthly_total"))
             .withColumn("same_month_prev_year", F.lag("monthly_total").over(same_month))
             .withColumn("yoy_pct_change", pct_change("monthly_total", "same_month_prev_year")))


def case_type_yoy(f: DataFrame) -> DataFrame:
    """Yearly totals within each case type against its previous year present.

    ``prev_year`` holds a total, not a year.
    """
    per_type = Window.partitionBy("case_type").orderBy("year")
    return (f.groupBy("case_type", "year").agg(F.sum("total").alias("total_wait_list"))
             .withColumn("prev_year", F.lag("total_wait_list").over(per_type))
             .withColumn("yoy_pct_change", pct_change("total_wait_list", "prev_year")))


def case_type_share_by_year(f: DataFrame) -> DataFrame:
    """Each case type's share of each year's total."""
    per_year = Window.partitionBy("year")
    return (f.groupBy("year", "case_type").agg(F.sum("total").alias("total_patients"))
             .withColumn("pct_of_year", ratio(F.col("total_patients"),
                                              F.sum("total_patients").over(per_year), factor=100)))


def latest_vs_prior_year(f: DataFrame) -> DataFrame:
    """Latest list size against the snapshot dated exactly twelve months earlier.

    One scan: the filter keeps only the two snapshot dates (pushed into the
    scan), and conditional sums produce both totals in a single aggregate.
    No row on an empty table.
    """
    dates = f.select(F.struct(F.max("archive_date").alias("cur"),
                              F.add_months(F.max("archive_date"), -12).alias("prev"))).scalar()
    d = F.col("archive_date")
    two = f.where((d == dates["cur"]) | (d == dates["prev"]))
    return (two.agg(F.max(F.when(d == dates["cur"], d)).alias("current_month"),
                    F.sum(F.when(d == dates["cur"], F.col("total"))).alias("current_total"),
                    F.sum(F.when(d == dates["prev"], F.col("total"))).alias("prev_year_total"))
               .where(F.col("current_month").isNotNull())
               .withColumn("absolute_change", F.col("current_total") - F.col("prev_year_total"))
               .withColumn("pct_change", pct_change("current_total", "prev_year_total")))


def specialty_growth(f: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` specialties by growth from the previous calendar year to the latest.

    The latest year may be partial. Specialties present only in the previous
    year are absent; new ones sort last with null growth. One scan with
    conditional sums replaces the join of two yearly aggregates.
    """
    y = f.select(F.max("year")).scalar()
    cur, prev = F.col("year") == y, F.col("year") == y - 1
    grouped = (f.where(cur | prev).groupBy("specialty_name")
               .agg(F.sum(F.when(cur, F.col("total"))).alias("current_total"),
                    F.sum(F.when(prev, F.col("total"))).alias("prev_year_total"),
                    F.count_if(cur).alias("_cur_rows"))
               .where(F.col("_cur_rows") > 0)
               .withColumn("absolute_growth", F.col("current_total") - F.col("prev_year_total"))
               .withColumn("pct_growth", pct_change("current_total", "prev_year_total")))
    top = grouped.orderBy(F.col("absolute_growth").desc_nulls_last(), F.col("specialty_name").asc()).limit(n)
    order = Window.orderBy(F.col("absolute_growth").desc_nulls_last(), F.col("specialty_name").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "specialty_name", "current_total",
                      "prev_year_total", "absolute_growth", "pct_growth")


RUNNING_TOTAL_SQL = """
SELECT archive_date, monthly_total,
       CAST(sum(monthly_total) OVER (ORDER BY archive_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_total
FROM (SELECT archive_date, CAST(sum(total) AS BIGINT) AS monthly_total FROM waitlist_fact GROUP BY archive_date)
"""
AVG_AND_MEDIAN_SQL = f"""
SELECT case_type, {ratio_sql('sum(total)', 'count(*)')} AS avg_wait_list,
       CAST(quantile_disc(total, 0.5) AS BIGINT) AS approx_median
FROM waitlist_fact GROUP BY case_type
"""
YOY_CHANGE_SQL = f"""
SELECT year, total_wait_list, prev_year_total, total_wait_list - prev_year_total AS yoy_change,
       {pct_change_sql('total_wait_list', 'prev_year_total')} AS yoy_pct_change
FROM (SELECT year, total_wait_list, lag(total_wait_list) OVER (ORDER BY year) AS prev_year_total
      FROM (SELECT year, CAST(sum(total) AS BIGINT) AS total_wait_list FROM waitlist_fact GROUP BY year))
"""
SAME_MONTH_YOY_SQL = f"""
SELECT month, year, monthly_total, same_month_prev_year,
       {pct_change_sql('monthly_total', 'same_month_prev_year')} AS yoy_pct_change
FROM (SELECT month, year, monthly_total,
             lag(monthly_total) OVER (PARTITION BY month ORDER BY year) AS same_month_prev_year
      FROM (SELECT month, year, CAST(sum(total) AS BIGINT) AS monthly_total FROM waitlist_fact GROUP BY month, year))
"""
CASE_TYPE_YOY_SQL = f"""
SELECT case_type, year, total_wait_list, prev_year,
       {pct_change_sql('total_wait_list', 'prev_year')} AS yoy_pct_change
FROM (SELECT case_type, year, total_wait_list,
             lag(total_wait_list) OVER (PARTITION BY case_type ORDER BY year) AS prev_year
      FROM (SELECT case_type, year, CAST(sum(total) AS BIGINT) AS total_wait_list
            FROM waitlist_fact GROUP BY case_type, year))
"""
CASE_TYPE_SHARE_BY_YEAR_SQL = f"""
SELECT year, case_type, total_patients,
       {ratio_sql('total_patients', 'sum(total_patients) OVER (PARTITION BY year)', factor=100)} AS pct_of_year
FROM (SELECT year, case_type, CAST(sum(total) AS BIGINT) AS total_patients FROM waitlist_fact GROUP BY year, case_type)
"""
LATEST_VS_PRIOR_YEAR_SQL = f"""
WITH d AS (SELECT max(archive_date) AS cur, CAST(max(archive_date) - INTERVAL 12 MONTH AS DATE) AS prev
           FROM waitlist_fact),
     t AS (SELECT d.cur AS current_month,
                  (SELECT CAST(sum(total) AS BIGINT) FROM waitlist_fact, d WHERE archive_date = d.cur) AS current_total,
                  (SELECT CAST(sum(total) AS BIGINT) FROM waitlist_fact, d WHERE archive_date = d.prev)
                    AS prev_year_total
           FROM d WHERE d.cur IS NOT NULL)
SELECT current_month, current_total, prev_year_total, current_total - prev_year_total AS absolute_change,
       {pct_change_sql('current_total', 'prev_year_total')} AS pct_change
FROM t
"""
SPECIALTY_GROWTH_SQL = f"""
WITH y AS (SELECT max(year) AS y FROM waitlist_fact),
     cur AS (SELECT specialty_name, CAST(sum(total) AS BIGINT) AS current_total
             FROM waitlist_fact, y WHERE year = y.y GROUP BY specialty_name),
     prev AS (SELECT specialty_name, CAST(sum(total) AS BIGINT) AS prev_year_total
              FROM waitlist_fact, y WHERE year = y.y - 1 GROUP BY specialty_name),
     g AS (SELECT cur.specialty_name, current_total, prev_year_total,
                  current_total - prev_year_total AS absolute_growth,
                  {pct_change_sql('current_total', 'prev_year_total')} AS pct_growth
           FROM cur LEFT JOIN prev USING (specialty_name))
SELECT CAST(row_number() OVER (ORDER BY absolute_growth DESC NULLS LAST, specialty_name ASC) AS INTEGER) AS rank, *
FROM g ORDER BY absolute_growth DESC NULLS LAST, specialty_name ASC LIMIT 10
"""
