"""Time-series analytics over snapshot totals: gaps, growth streaks, anomalies.

Each series is aggregated to one value per date first, then windows partition
by the series key, so a window partition holds one series' dates (a few
hundred rows at most) however large the fact grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEYS = ["specialty_name", "case_type", "age_profile", "time_bands"]
MAD_SCALE = 0.6745


def snapshot_gaps(f: DataFrame, date_col: str = "archive_date") -> DataFrame:
    """Calendar months without a month-end snapshot, and snapshots not taken at a month end.

    The calendar runs from the first to the last snapshot's month; it is
    generated from the two bounds, so it grows with the time span only.
    """
    d = F.col(date_col)
    dates = f.select(d.alias("archive_date")).where(F.col("archive_date").isNotNull()).distinct()
    months = (f.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
               .select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                            F.expr("interval 1 month"))).alias("m"))
               .select(F.last_day("m").alias("archive_date")))
    missing = months.join(dates, "archive_date", "left_anti").withColumn("issue", F.lit("missing"))
    off = dates.where(F.col("archive_date") != F.last_day("archive_date")).withColumn("issue", F.lit("off_month_end"))
    return (missing.unionByName(off)
            .select(F.date_format("archive_date", "yyyy-MM").alias("year_month"), "archive_date", "issue"))


def growth_streaks(f: DataFrame, key: str = "specialty_name") -> DataFrame:
    """Per specialty: longest run of consecutive snapshot-to-snapshot rises, and the current run.

    Gaps-and-islands: every non-rise starts a new island; an island's rises
    form a run. The later run wins ties.
    """
    daily = f.groupBy(key, "archive_date").agg(F.sum("total").alias("t"))
    w = Window.partitionBy(key).orderBy("archive_date")
    rise = F.coalesce(F.col("t") > F.lag("t").over(w), F.lit(False))
    marked = daily.withColumn("rise", rise)
    marked = marked.withColumn("island", F.sum(F.when(F.col("rise"), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = (marked.groupBy(key, "island")
            .agg(F.count_if("rise").cast("int").alias("length"), F.min("archive_date").alias("start"),
                 F.max("archive_date").alias("end")))
    best = F.max(F.struct("length", "end", "start"))
    per = runs.groupBy(key).agg(best.alias("_best"), F.max_by("length", "island").alias("current_streak"))
    longest = F.col("_best.length")
    return per.select(key, longest.alias("longest_rise_streak"),
                      F.when(longest > 0, F.col("_best.start")).alias("streak_start"),
                      F.when(longest > 0, F.col("_best.end")).alias("streak_end"),
                      F.col("current_streak").cast("int"))


def series_anomalies(f: DataFrame, keys: list[str] | None = None, min_dates: int = 6,
                     threshold: float = 3.5) -> DataFrame:
    """Series values far from the series' own median, by the robust (median/MAD) z-score.

    A series with fewer than ``min_dates`` dates, or a MAD of 0, is skipped.
    Medians are exact and interpolate between the two middle values.
    """
    keys = keys or SERIES_KEYS
    values = f.groupBy(*keys, "archive_date").agg(F.sum("total").alias("series_total"))
    w = Window.partitionBy(*keys)
    v = F.col("series_total").cast("double")
    with_median = values.withColumn("median", F.median(v).over(w)).withColumn("_n", F.count(F.lit(1)).over(w))
    with_mad = with_median.withColumn("mad", F.median(F.abs(v - F.col("median"))).over(w))
    scored = (with_mad.where((F.col("_n") >= min_dates) & (F.col("mad") != 0))
              .withColumn("score", F.lit(MAD_SCALE) * (v - F.col("median")) / F.col("mad")))
    return scored.where(F.abs("score") > threshold).select(*keys, "archive_date", "series_total", "median", "mad",
                                                           "score")


SNAPSHOT_GAPS_SQL = """
WITH b AS (SELECT date_trunc('month', min(archive_date)) AS lo, date_trunc('month', max(archive_date)) AS hi
           FROM waitlist_fact),
m AS (SELECT CAST(last_day(CAST(g AS DATE)) AS DATE) AS d FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(g)
      WHERE b.lo IS NOT NULL),
dates AS (SELECT DISTINCT archive_date FROM waitlist_fact WHERE archive_date IS NOT NULL)
SELECT strftime(d, '%Y-%m') AS year_month, d AS archive_date, 'missing' AS issue FROM m
WHERE d NOT IN (SELECT archive_date FROM dates)
UNION ALL
SELECT strftime(archive_date, '%Y-%m'), archive_date, 'off_month_end' FROM dates
WHERE archive_date <> last_day(archive_date)
"""
GROWTH_STREAKS_SQL = """
WITH daily AS (SELECT specialty_name, archive_date, sum(total) AS t FROM waitlist_fact GROUP BY ALL),
m AS (SELECT *, coalesce(t > lag(t) OVER (PARTITION BY specialty_name ORDER BY archive_date), false) AS rise
      FROM daily),
i AS (SELECT *, sum(CASE WHEN rise THEN 0 ELSE 1 END) OVER (PARTITION BY specialty_name ORDER BY archive_date
                                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
      FROM m),
runs AS (SELECT specialty_name, island, CAST(count(*) FILTER (WHERE rise) AS INTEGER) AS length,
                min(archive_date) AS start, max(archive_date) AS "end" FROM i GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY specialty_name ORDER BY length DESC, "end" DESC) AS r
                        FROM runs) WHERE r = 1),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY specialty_name ORDER BY island DESC) AS r FROM runs)
        WHERE r = 1)
SELECT best.specialty_name, best.length AS longest_rise_streak,
       CASE WHEN best.length > 0 THEN best.start END AS streak_start,
       CASE WHEN best.length > 0 THEN best."end" END AS streak_end, cur.length AS current_streak
FROM best JOIN cur USING (specialty_name)
"""
SERIES_ANOMALIES_SQL = """
WITH v AS (SELECT specialty_name, case_type, age_profile, time_bands, archive_date, CAST(sum(total) AS BIGINT) AS series_total
           FROM waitlist_fact GROUP BY ALL),
m AS (SELECT *, median(CAST(series_total AS DOUBLE)) OVER w AS median, count(*) OVER w AS n
      FROM v WINDOW w AS (PARTITION BY specialty_name, case_type, age_profile, time_bands)),
d AS (SELECT *, median(abs(series_total - median)) OVER (PARTITION BY specialty_name, case_type, age_profile, time_bands)
                AS mad FROM m),
s AS (SELECT *, 0.6745 * (series_total - median) / mad AS score FROM d WHERE n >= 6 AND mad <> 0)
SELECT specialty_name, case_type, age_profile, time_bands, archive_date, series_total, median, mad, score
FROM s WHERE abs(score) > 3.5
"""
