"""Reports over the snapshot fact table ``waitlist_fact``.

Each function reads the fact from ``data_dir`` and returns the report as a
lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backlog_analytics.operators import cohorts, kpis, profiling, snapshots, trends, waiting
from backlog_analytics.sources.tables import read_fact


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the latest snapshot."""
    return snapshots.latest_snapshot(read_fact(spark, data_dir))


def prior_year_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row dated exactly twelve months before the latest snapshot."""
    return snapshots.prior_year_snapshot(read_fact(spark, data_dir))


def latest_year_rows(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Rows of the latest calendar year (``offset=1``: the year before)."""
    return snapshots.latest_year(read_fact(spark, data_dir), offset)


def cohort_filter(spark: SparkSession, data_dir: str, values: dict | None = None) -> DataFrame:
    """Rows of a cohort; by default patients aged 65+ in the bands from twelve months up."""
    return snapshots.filter_cohort(read_fact(spark, data_dir), values)


def cohort_filter_case_insensitive(spark: SparkSession, data_dir: str, values: dict | None = None) -> DataFrame:
    """Rows of a cohort with labels compared ignoring letter case and accents, as the
    original database's collation compared them; by default the cohort of :func:`cohort_filter`."""
    return snapshots.filter_cohort(read_fact(spark, data_dir), values, collation=snapshots.CASE_ACCENT_INSENSITIVE)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of fact rows."""
    return kpis.row_count(read_fact(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last snapshot and the days between."""
    return kpis.date_range(read_fact(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts of the six dimensions."""
    return kpis.distinct_counts(read_fact(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the seven loaded columns."""
    return kpis.null_counts(read_fact(spark, data_dir))


def yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, patients and mean per row per year."""
    return kpis.yearly_profile(read_fact(spark, data_dir))


def distinct_case_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct case types."""
    return kpis.distinct_values(read_fact(spark, data_dir), "case_type")


def band_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per band label."""
    return kpis.value_counts(read_fact(spark, data_dir), "time_bands")


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total, means, minimum and maximum."""
    return kpis.overall_kpis(read_fact(spark, data_dir))


def latest_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current list size."""
    return kpis.latest_total(read_fact(spark, data_dir))


def case_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time share per case type."""
    return kpis.case_type_share(read_fact(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed patients per year."""
    return kpis.yearly_totals(read_fact(spark, data_dir))


def specialty_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-group specialties, patients and mean."""
    return kpis.specialty_group_summary(read_fact(spark, data_dir))


def case_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshot pivoted by case type, top 20 specialties."""
    return kpis.case_type_pivot(read_fact(spark, data_dir))


def top_specialties_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest specialties now."""
    return kpis.top_specialties_latest(read_fact(spark, data_dir))


def top_specialties_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest specialties over all snapshots."""
    return kpis.top_specialties_all_time(read_fact(spark, data_dir))


def specialty_totals_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time specialty totals with labels grouped ignoring letter case and accents."""
    return kpis.specialty_totals_case_insensitive(read_fact(spark, data_dir))


def band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest share per band."""
    return cohorts.band_share(read_fact(spark, data_dir))


def long_wait_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """18+ month waiters per snapshot."""
    return cohorts.long_wait_trend(read_fact(spark, data_dir))


def age_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest share per age bracket."""
    return cohorts.age_share(read_fact(spark, data_dir))


def age_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest age-by-band cross-tab."""
    return cohorts.age_by_band(read_fact(spark, data_dir))


def elderly_long_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """65+ patients waiting a year or more, per date and band."""
    return cohorts.elderly_long_waits(read_fact(spark, data_dir))


def age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per date and age bracket."""
    return cohorts.age_trend(read_fact(spark, data_dir))


def latest_case_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest split by case type with one-decimal shares."""
    return cohorts.latest_case_type_split(read_fact(spark, data_dir))


def known_band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest totals of the recognised bands."""
    return cohorts.known_band_totals(read_fact(spark, data_dir))


def case_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series per case type."""
    return cohorts.case_type_trend(read_fact(spark, data_dir))


def band_share_by_case_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest band mix within each case type."""
    return cohorts.band_share_by_case_type(read_fact(spark, data_dir))


def long_wait_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share waiting 18+ months per age bracket and overall."""
    return cohorts.long_wait_share_by_age(read_fact(spark, data_dir))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per snapshot and their cumulative sum."""
    return trends.running_total(read_fact(spark, data_dir))


def avg_and_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and lower median per case type."""
    return trends.avg_and_median(read_fact(spark, data_dir))


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year against previous year present."""
    return trends.yoy_change(read_fact(spark, data_dir))


def same_month_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month against the same month a year earlier."""
    return trends.same_month_yoy(read_fact(spark, data_dir))


def case_type_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly change within each case type."""
    return trends.case_type_yoy(read_fact(spark, data_dir))


def case_type_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-type shares of each year."""
    return trends.case_type_share_by_year(read_fact(spark, data_dir))


def latest_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest size against the snapshot a year earlier."""
    return trends.latest_vs_prior_year(read_fact(spark, data_dir))


def specialty_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten fastest-growing specialties, previous year to latest."""
    return trends.specialty_growth(read_fact(spark, data_dir))


def iqr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and outlier share of total."""
    return profiling.iqr_summary(read_fact(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows outside the 1.5 IQR fences."""
    return profiling.outlier_rows(read_fact(spark, data_dir))


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of total."""
    return profiling.box_plot_stats(read_fact(spark, data_dir))


def total_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin histogram of total."""
    return profiling.histogram(read_fact(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts."""
    return profiling.approx_distinct_counts(read_fact(spark, data_dir))


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of total."""
    return profiling.approx_total_quantiles(read_fact(spark, data_dir))


def approx_specialty_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median per specialty."""
    return profiling.approx_specialty_medians(read_fact(spark, data_dir))


def metric_toggle(spark: SparkSession, data_dir: str, by: str = "case_type", metric: str | None = None) -> DataFrame:
    """Mean and median of total per dimension member."""
    return profiling.metric_toggle(read_fact(spark, data_dir), by, metric)


def rank_specialties(spark: SparkSession, data_dir: str, metric: str = "median", n: int = 10) -> DataFrame:
    """Specialties ranked by median patients per row."""
    return profiling.rank_specialties(read_fact(spark, data_dir), metric, n)


def band_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each waiting-time band that still waits three months later, to see where the backlog doesn't clear."""
    return waiting.band_progression(read_fact(spark, data_dir))


def patient_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who joined and left each list per quarter and the months to clear it, to see where capacity falls short."""
    return waiting.patient_flow(read_fact(spark, data_dir))


def waiting_time_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper quartile of the months that patients have been waiting."""
    return waiting.waiting_time_quartiles(read_fact(spark, data_dir))
