"""Table profile and headline KPIs of the snapshot fact.

Totals are stocks: adding them across snapshots counts patient-snapshots, not
patients. All-time and yearly figures do exactly that, as the dashboard does.

Shares divide a group's sum by the sum over all groups. The denominator is a
window over the already aggregated rows (a handful of labels), so the fact is
scanned once and no extra join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog_analytics.functions import ratio
from backlog_analytics.functions.folding import fold_case_accents
from backlog_analytics.operators.snapshots import latest_snapshot
from backlog_analytics.operators.sqltext import LATEST, ratio_sql

LOADED_COLUMNS = ["archive_date", "case_type", "specialty_name", "age_profile", "time_bands", "total",
                  "specialty_group"]


def share_of_all(value_col: str, scale: int = 2) -> "F.Column":
    """Percentage of ``value_col`` in the sum of ``value_col`` over the (small) grouped result."""
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ratio(F.col(value_col), F.sum(value_col).over(whole), scale=scale, factor=100)


def row_count(f: DataFrame) -> DataFrame:
    """Number of rows, repeated rows included."""
    return f.agg(F.count(F.lit(1)).alias("total_rows"))


def date_range(f: DataFrame, date_col: str = "archive_date") -> DataFrame:
    """First and last snapshot and the days between them (all null on an empty table)."""
    return f.agg(F.min(date_col).alias("earliest_date"), F.max(date_col).alias("latest_date")).select(
        "earliest_date", "latest_date",
        F.datediff("latest_date", "earliest_date").cast("int").alias("date_span_days"))


def distinct_counts(f: DataFrame) -> DataFrame:
    """Six exact counts of distinct non-null values."""
    return f.agg(
        F.count_distinct("case_type").alias("distinct_case_types"),
        F.count_distinct("specialty_name").alias("distinct_specialties"),
        F.count_distinct("age_profile").alias("distinct_age_profiles"),
        F.count_distinct("time_bands").alias("distinct_time_bands"),
        F.count_distinct("specialty_group").alias("distinct_specialty_groups"),
        F.count_distinct("year").alias("distinct_years"))


def null_counts(f: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One wide row: ``null_<column>`` counts per loaded column (empty strings are not null)."""
    cols = columns or LOADED_COLUMNS
    return f.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols])


def yearly_profile(f: DataFrame) -> DataFrame:
    """Rows, summed patients and mean patients per row for each calendar year."""
    return (f.groupBy("year")
             .agg(F.count(F.lit(1)).alias("row_count"), F.sum("total").alias("total_patients"))
             .withColumn("avg_per_row", ratio("total_patients", "row_count")))


def distinct_values(f: DataFrame, col: str = "case_type") -> DataFrame:
    """The distinct values of one column, exact comparison."""
    return f.select(col).distinct()


def value_counts(f: DataFrame, col: str = "time_bands") -> DataFrame:
    """Rows per distinct value of one column, over all snapshots."""
    return f.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))


def overall_kpis(f: DataFrame) -> DataFrame:
    """Grand total, the two means (non-null rows / all rows), minimum and maximum of total."""
    return (f.agg(F.sum("total").alias("grand_total_patients"),
                  F.count("total").alias("_n_values"), F.count(F.lit(1)).alias("_n_rows"),
                  F.min("total").alias("min_patients"), F.max("total").alias("max_patients"))
             .select("grand_total_patients",
                     ratio("grand_total_patients", "_n_values").alias("avg_per_row"),
                     ratio("grand_total_patients", "_n_rows").alias("mean_wait_list"),
                     "min_patients", "max_patients"))


def latest_total(f: DataFrame) -> DataFrame:
    """Current list size: patients summed over the latest snapshot; no row on empty input."""
    return (latest_snapshot(f).groupBy(F.col("archive_date").alias("latest_snapshot"))
            .agg(F.sum("total").alias("latest_total_wait_list")))


def case_type_share(f: DataFrame) -> DataFrame:
    """All-time summed patients per case type and its percentage share."""
    return (f.groupBy("case_type").agg(F.sum("total").alias("total_patients"))
             .withColumn("pct_share", share_of_all("total_patients")))


def yearly_totals(f: DataFrame) -> DataFrame:
    """Summed patients per calendar year (all snapshots of the year added)."""
    return f.groupBy("year").agg(F.sum("total").alias("total_wait_list"))


def specialty_group_summary(f: DataFrame) -> DataFrame:
    """Per group (null its own group): distinct specialties, summed patients, mean per row."""
    return (f.groupBy("specialty_group")
             .agg(F.count_distinct("specialty_name").alias("num_specialties"),
                  F.sum("total").alias("total_patients"), F.count(F.lit(1)).alias("_rows"))
             .select("specialty_group", "num_specialties", "total_patients",
                     ratio("total_patients", "_rows").alias("avg_wait_list")))


def _ranked_top(grouped: DataFrame, value_col: str, key_col: str, n: int) -> DataFrame:
    """Top ``n`` by value descending, ties by key ascending, with a 1-based rank.

    The sort and limit plan as a per-partition top-k (TakeOrderedAndProject);
    only ``n`` rows reach the final window.
    """
    top = grouped.orderBy(F.col(value_col).desc(), F.col(key_col).asc()).limit(n)
    order = Window.orderBy(F.col(value_col).desc(), F.col(key_col).asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def case_type_pivot(f: DataFrame, n: int = 20) -> DataFrame:
    """Latest snapshot pivoted by case type for the ``n`` specialties with the largest grand total.

    Conditional sums (not ``pivot``) so empty cells are 0 and one pass suffices.
    """
    def only(ct: str) -> "F.Column":
        return F.sum(F.when(F.col("case_type") == ct, F.col("total")).otherwise(F.lit(0)))

    grouped = (latest_snapshot(f).groupBy("specialty_name")
               .agg(only("Outpatient").alias("outpatient"), only("Day Case").alias("day_case"),
                    only("Inpatient").alias("inpatient"), F.sum("total").alias("grand_total")))
    return _ranked_top(grouped, "grand_total", "specialty_name", n).select(
        "rank", "specialty_name", "outpatient", "day_case", "inpatient", "grand_total")


def top_specialties_latest(f: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` specialties with the most patients at the latest snapshot."""
    grouped = latest_snapshot(f).groupBy("specialty_name").agg(F.sum("total").alias("total_patients"))
    return _ranked_top(grouped, "total_patients", "specialty_name", n).select(
        "rank", "specialty_name", "total_patients")


def top_specialties_all_time(f: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` specialties with the most summed patients over all snapshots.

    ``avg_per_snapshot`` is a mean per row, as the dashboard names it.
    """
    grouped = (f.groupBy("specialty_name")
               .agg(F.sum("total").alias("total_patients"), F.count(F.lit(1)).alias("_rows"))
               .withColumn("avg_per_snapshot", ratio("total_patients", "_rows")))
    return _ranked_top(grouped, "total_patients", "specialty_name", n).select(
        "rank", "specialty_name", "total_patients", "avg_per_snapshot")


def specialty_totals_case_insensitive(f: DataFrame) -> DataFrame:
    """All-time totals per specialty, comparing labels without regard to letter case or accents.

    The original database grouped text under a case- and accent-insensitive
    collation, so ``Orthopaedics`` and ``orthopaedics`` were one group there.
    Exact labels are aggregated first (one row per label, partially aggregated
    before the shuffle), the folding helper then runs once per distinct label,
    and a second small aggregation merges labels that share a folded key.
    ``specialty_name`` is the spelling with the most rows (ties: the smallest
    in binary order) and ``spellings`` counts the labels merged.
    """
    labels = (f.groupBy("specialty_name")
               .agg(F.sum("total").alias("_patients"), F.count(F.lit(1)).alias("_rows"))
               .withColumn("specialty_key", fold_case_accents("specialty_name")))
    most_rows_first = F.struct((-F.col("_rows")).alias("r"), F.col("specialty_name").alias("s"))
    return (labels.groupBy("specialty_key")
                  .agg(F.min_by("specialty_name", most_rows_first).alias("specialty_name"),
                       F.count(F.lit(1)).alias("spellings"), F.sum("_rows").alias("row_count"),
                       F.sum("_patients").alias("total_patients")))


ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM waitlist_fact"
DATE_RANGE_SQL = """
SELECT min(archive_date) AS earliest_date, max(archive_date) AS latest_date,
       CAST(max(archive_date) - min(archive_date) AS INTEGER) AS date_span_days
FROM waitlist_fact
"""
DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT case_type) AS distinct_case_types, count(DISTINCT specialty_name) AS distinct_specialties,
       count(DISTINCT age_profile) AS distinct_age_profiles, count(DISTINCT time_bands) AS distinct_time_bands,
       count(DISTINCT specialty_group) AS distinct_specialty_groups, count(DISTINCT year) AS distinct_years
FROM waitlist_fact
"""
NULL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE archive_date IS NULL) AS null_archive_date,
       count(*) FILTER (WHERE case_type IS NULL) AS null_case_type,
       count(*) FILTER (WHERE specialty_name IS NULL) AS null_specialty_name,
       count(*) FILTER (WHERE age_profile IS NULL) AS null_age_profile,
       count(*) FILTER (WHERE time_bands IS NULL) AS null_time_bands,
       count(*) FILTER (WHERE total IS NULL) AS null_total,
       count(*) FILTER (WHERE specialty_group IS NULL) AS null_specialty_group
FROM waitlist_fact
"""
YEARLY_PROFILE_SQL = f"""
SELECT year, count(*) AS row_count, CAST(sum(total) AS BIGINT) AS total_patients,
       {ratio_sql('sum(total)', 'count(*)')} AS avg_per_row
FROM waitlist_fact GROUP BY year
"""
DISTINCT_CASE_TYPES_SQL = "SELECT DISTINCT case_type FROM waitlist_fact"
BAND_VALUE_COUNTS_SQL = "SELECT time_bands, count(*) AS row_count FROM waitlist_fact GROUP BY time_bands"
OVERALL_KPIS_SQL = f"""
SELECT CAST(sum(total) AS BIGINT) AS grand_total_patients,
       {ratio_sql('sum(total)', 'count(total)')} AS avg_per_row,
       {ratio_sql('sum(total)', 'count(*)')} AS mean_wait_list,
       min(total) AS min_patients, max(total) AS max_patients
FROM waitlist_fact
"""
LATEST_TOTAL_SQL = f"""
SELECT archive_date AS latest_snapshot, CAST(sum(total) AS BIGINT) AS latest_total_wait_list
FROM waitlist_fact WHERE archive_date = {LATEST} GROUP BY archive_date
"""
CASE_TYPE_SHARE_SQL = f"""
SELECT case_type, CAST(sum(total) AS BIGINT) AS total_patients,
       {ratio_sql('sum(total)', '(SELECT sum(total) FROM waitlist_fact)', factor=100)} AS pct_share
FROM waitlist_fact GROUP BY case_type
"""
YEARLY_TOTALS_SQL = "SELECT year, CAST(sum(total) AS BIGINT) AS total_wait_list FROM waitlist_fact GROUP BY year"
SPECIALTY_GROUP_SUMMARY_SQL = f"""
SELECT specialty_group, count(DISTINCT specialty_name) AS num_specialties, CAST(sum(total) AS BIGINT) AS total_patients,
       {ratio_sql('sum(total)', 'count(*)')} AS avg_wait_list
FROM waitlist_fact GROUP BY specialty_group
"""
CASE_TYPE_PIVOT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY grand_total DESC, specialty_name ASC) AS INTEGER) AS rank, *
FROM (
  SELECT specialty_name,
         CAST(sum(CASE WHEN case_type = 'Outpatient' THEN total ELSE 0 END) AS BIGINT) AS outpatient,
         CAST(sum(CASE WHEN case_type = 'Day Case' THEN total ELSE 0 END) AS BIGINT) AS day_case,
         CAST(sum(CASE WHEN case_type = 'Inpatient' THEN total ELSE 0 END) AS BIGINT) AS inpatient,
         CAST(sum(total) AS BIGINT) AS grand_total
  FROM waitlist_fact WHERE archive_date = {LATEST} GROUP BY specialty_name)
ORDER BY grand_total DESC, specialty_name ASC LIMIT 20
"""
TOP_SPECIALTIES_LATEST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_patients DESC, specialty_name ASC) AS INTEGER) AS rank, *
FROM (SELECT specialty_name, CAST(sum(total) AS BIGINT) AS total_patients
      FROM waitlist_fact WHERE archive_date = {LATEST} GROUP BY specialty_name)
ORDER BY total_patients DESC, specialty_name ASC LIMIT 10
"""
TOP_SPECIALTIES_ALL_TIME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_patients DESC, specialty_name ASC) AS INTEGER) AS rank, *
FROM (SELECT specialty_name, CAST(sum(total) AS BIGINT) AS total_patients,
             {ratio_sql('sum(total)', 'count(*)')} AS avg_per_snapshot
      FROM waitlist_fact GROUP BY specialty_name)
ORDER BY total_patients DESC, specialty_name ASC LIMIT 10
"""
SPECIALTY_TOTALS_CASE_INSENSITIVE_SQL = """
WITH agg AS (SELECT specialty_name, sum(total) AS p, count(*) AS n FROM waitlist_fact GROUP BY specialty_name),
k AS (SELECT strip_accents(lower(specialty_name)) AS specialty_key, specialty_name, p, n FROM agg)
SELECT specialty_key, first(specialty_name ORDER BY n DESC, specialty_name ASC) AS specialty_name,
       count(*) AS spellings, CAST(sum(n) AS BIGINT) AS row_count, CAST(sum(p) AS BIGINT) AS total_patients
FROM k GROUP BY specialty_key
"""
