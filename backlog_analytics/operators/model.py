"""Dimensional model and dashboard interactions: star schema, drill-down, cross-filtering.

Dimensions are distinct label sets, bounded by the label vocabulary rather
than by the number of fact rows; keys are ranks in binary label order so they
are stable across runs. Fact rows get their keys through broadcast joins: a
shuffle by label would send most rows to the task of the commonest one. Subtotals use ``rollup`` and ``groupingSets``, which
expand each row once per level and aggregate them in a single pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog_analytics.functions import band_sort_key
from backlog_analytics.operators.snapshots import latest_snapshot
from backlog_analytics.operators.sqltext import LATEST

DRILL_LEVELS = ["specialty_name", "age_profile", "time_bands", "case_type"]
FILTER_DIMENSIONS = ["archive_date", "case_type", "specialty_name", "age_profile", "time_bands"]
DEFAULT_SELECTION = {"last_dates": 12, "case_type": ["Outpatient", "Day Case"], "age_profile": ["65+"]}


def date_key(c: str = "archive_date") -> F.Column:
    """The date as the integer yyyymmdd."""
    return F.date_format(c, "yyyyMMdd").cast("int")


def date_dimension(f: DataFrame) -> DataFrame:
    """One row per snapshot date with calendar attributes and its row count."""
    d = F.col("archive_date")
    return (f.groupBy("archive_date").agg(F.count(F.lit(1)).alias("snapshot_rows"))
             .select(date_key().alias("date_key"), "archive_date", F.year(d).cast("int").alias("year"),
                     F.month(d).cast("int").alias("month"), F.date_format(d, "MMM").alias("month_name"),
                     F.date_format(d, "yyyy-MM").alias("year_month"), (F.last_day(d) == d).alias("is_month_end"),
                     "snapshot_rows"))


def _keyed(labels: DataFrame, label: str, key: str) -> DataFrame:
    return labels.withColumn(key, F.row_number().over(Window.orderBy(F.col(label).asc_nulls_first())).cast("long"))


def specialty_dimension(f: DataFrame) -> DataFrame:
    """One row per specialty: surrogate key, the group most of its rows carry, and its group count.

    Ties between groups go to the smaller group in binary order; null groups
    are ignored.
    """
    pairs = f.groupBy("specialty_name", "specialty_group").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.when(F.col("specialty_group").isNotNull(),
                        F.struct((-F.col("_n")).alias("neg"), F.col("specialty_group").alias("grp"))))
    per = pairs.groupBy("specialty_name").agg(best["grp"].alias("specialty_group"),
                                              F.count("specialty_group").alias("n_groups"))
    return _keyed(per, "specialty_name", "specialty_key").select(
        "specialty_key", "specialty_name", "specialty_group", "n_groups")


def label_dimension(f: DataFrame, label: str, key: str) -> DataFrame:
    """Distinct values of one label column with a surrogate key in binary order."""
    return _keyed(f.select(label).distinct(), label, key).select(key, label)


def star_schema(f: DataFrame) -> dict[str, DataFrame]:
    """Split the fact into date, case type, specialty, age and band dimensions plus a keyed fact."""
    dims = {
        "date": date_dimension(f),
        "case_type": label_dimension(f, "case_type", "case_type_key"),
        "specialty": specialty_dimension(f),
        "age_profile": label_dimension(f, "age_profile", "age_key"),
        "time_bands": label_dimension(f, "time_bands", "band_key").withColumn(
            "band_order", band_sort_key("time_bands")),
    }
    keyed = f.withColumn("date_key", date_key())
    for name, label, key in [("case_type", "case_type", "case_type_key"),
                             ("specialty", "specialty_name", "specialty_key"),
                             ("age_profile", "age_profile", "age_key"),
                             ("time_bands", "time_bands", "band_key")]:
        lookup = F.broadcast(dims[name].select(F.col(label).alias("_label"), key))
        keyed = keyed.join(lookup, keyed[label].eqNullSafe(F.col("_label")), "left").drop("_label")
    dims["fact"] = keyed.select("id", "date_key", "case_type_key", "specialty_key", "age_key", "band_key",
                                "total", "specialty_group")
    return dims


def join_back(star: dict[str, DataFrame]) -> DataFrame:
    """Rebuild fact rows from the star: the inverse of :func:`star_schema`."""
    fact = star["fact"]
    d = star["date"].select("date_key", "archive_date", "year", "month")
    out = fact.join(d, "date_key", "left")
    for name, key, label in [("case_type", "case_type_key", "case_type"), ("specialty", "specialty_key", "specialty_name"),
                             ("age_profile", "age_key", "age_profile"), ("time_bands", "band_key", "time_bands")]:
        out = out.join(star[name].select(key, label), key, "left")
    return out.select("id", "archive_date", "case_type", "specialty_name", "age_profile", "time_bands", "total",
                      "specialty_group", "year", "month")


def drilldown_matrix(f: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Latest-snapshot subtotals down the given levels; level 0 is the grand total.

    ``level`` counts the leading keys grouped, so a null label in the data is
    told apart from a rolled-up key.
    """
    levels = levels or DRILL_LEVELS
    rolled = F.lit(len(levels)) - reduce(lambda a, b: a + b, [F.grouping(c).cast("int") for c in levels])
    return (latest_snapshot(f).rollup(*levels)
            .agg(F.sum("total").alias("total_patients"), rolled.alias("level"))
            .select(F.col("level").cast("int"), *levels, "total_patients"))


def apply_selection(f: DataFrame, selection: dict | None = None) -> DataFrame:
    """Apply a slicer selection: ``last_dates`` (the most recent n snapshot dates) plus allowed values."""
    selection = DEFAULT_SELECTION if selection is None else selection
    out = f
    n = selection.get("last_dates")
    if n:
        cutoff = (f.select("archive_date").distinct().orderBy(F.col("archive_date").desc()).limit(n)
                  .select(F.min("archive_date")).scalar())
        out = out.where(F.col("archive_date") >= cutoff)
    for c, allowed in selection.items():
        if c != "last_dates":
            out = out.where(F.col(c).isin(*allowed))
    return out


def cross_filter_totals(f: DataFrame, selection: dict | None = None,
                        dimensions: list[str] | None = None) -> DataFrame:
    """Totals of every member of every dimension over the selected rows (one grouping set each)."""
    dims = dimensions or FILTER_DIMENSIONS
    sel = apply_selection(f, selection)
    grouped = sel.groupingSets([[c] for c in dims], *dims).agg(
        F.sum("total").alias("total_patients"), *[F.grouping(c).alias(f"_g_{c}") for c in dims])
    dimension = F.coalesce(*[F.when(F.col(f"_g_{c}") == 0, F.lit(c)) for c in dims])
    member = F.coalesce(*[F.when(F.col(f"_g_{c}") == 0, F.col(c).cast("string")) for c in dims])
    return grouped.select(dimension.alias("dimension"), member.alias("member"), "total_patients")


DATE_DIMENSION_SQL = """
SELECT CAST(strftime(archive_date, '%Y%m%d') AS INTEGER) AS date_key, archive_date,
       CAST(year(archive_date) AS INTEGER) AS year, CAST(month(archive_date) AS INTEGER) AS month,
       strftime(archive_date, '%b') AS month_name, strftime(archive_date, '%Y-%m') AS year_month,
       last_day(archive_date) = archive_date AS is_month_end, count(*) AS snapshot_rows
FROM waitlist_fact GROUP BY archive_date
"""
SPECIALTY_DIMENSION_SQL = """
WITH p AS (SELECT specialty_name, specialty_group, count(*) AS n FROM waitlist_fact GROUP BY ALL),
best AS (SELECT specialty_name, specialty_group FROM (
           SELECT *, row_number() OVER (PARTITION BY specialty_name ORDER BY n DESC, specialty_group ASC) AS r
           FROM p WHERE specialty_group IS NOT NULL) WHERE r = 1),
s AS (SELECT specialty_name, count(specialty_group) AS n_groups FROM p GROUP BY specialty_name)
SELECT row_number() OVER (ORDER BY s.specialty_name) AS specialty_key, s.specialty_name,
       best.specialty_group, s.n_groups
FROM s LEFT JOIN best USING (specialty_name)
"""
DRILLDOWN_MATRIX_SQL = f"""
SELECT CAST(4 - (grouping(specialty_name) + grouping(age_profile) + grouping(time_bands) + grouping(case_type))
            AS INTEGER) AS level,
       specialty_name, age_profile, time_bands, case_type, CAST(sum(total) AS BIGINT) AS total_patients
FROM waitlist_fact WHERE archive_date = {LATEST}
GROUP BY ROLLUP (specialty_name, age_profile, time_bands, case_type)
"""
CROSS_FILTER_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT archive_date FROM waitlist_fact ORDER BY archive_date DESC LIMIT 12),
s AS (SELECT * FROM waitlist_fact
      WHERE archive_date IN (SELECT archive_date FROM d) AND case_type IN ('Outpatient', 'Day Case')
        AND age_profile IN ('65+'))
SELECT 'archive_date' AS dimension, CAST(archive_date AS VARCHAR) AS member, CAST(sum(total) AS BIGINT) AS total_patients
FROM s GROUP BY archive_date
UNION ALL SELECT 'case_type', case_type, CAST(sum(total) AS BIGINT) FROM s GROUP BY case_type
UNION ALL SELECT 'specialty_name', specialty_name, CAST(sum(total) AS BIGINT) FROM s GROUP BY specialty_name
UNION ALL SELECT 'age_profile', age_profile, CAST(sum(total) AS BIGINT) FROM s GROUP BY age_profile
UNION ALL SELECT 'time_bands', time_bands, CAST(sum(total) AS BIGINT) FROM s GROUP BY time_bands
"""
